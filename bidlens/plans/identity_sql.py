"""Reference SQL for the identity graph and user counts, for checking them in tests (DuckDB).

Users are found by a recursive reachability closure over identifiers that
share a row; each identifier's user is the least identifier it reaches. This
is quadratic in component size, fine for checking, not for production.
"""

from bidlens.schema import IDENTITY_COLUMNS

_IDS = ", ".join(IDENTITY_COLUMNS)

_GRAPH = f"""
rows_ids AS (
  SELECT row_number() OVER () AS r, provincename, appid,
         list_distinct(list_filter([{_IDS}], lambda x: x IS NOT NULL AND x <> '')) AS ids
  FROM ad_events
),
ids AS (SELECT r, unnest(ids) AS id FROM rows_ids),
edges AS (SELECT DISTINCT x.id AS a, y.id AS b FROM ids x JOIN ids y ON x.r = y.r),
reach(node, label) AS (
  SELECT DISTINCT id, id FROM ids
  UNION
  SELECT e.b, reach.label FROM reach JOIN edges e ON reach.node = e.a
),
users AS (SELECT node AS id_value, min(label) AS user_id FROM reach GROUP BY node)
"""

IDENTITY_GRAPH_SQL = f"WITH RECURSIVE {_GRAPH} SELECT id_value, user_id FROM users"

USERS_BY_PROVINCE_SQL = f"""
WITH RECURSIVE {_GRAPH}
SELECT rows_ids.provincename, count(DISTINCT users.user_id) AS users
FROM rows_ids LEFT JOIN users ON users.id_value = list_min(rows_ids.ids)
GROUP BY rows_ids.provincename
"""

USERS_BY_APP_SQL = f"""
WITH RECURSIVE {_GRAPH}
SELECT rows_ids.appid, count(DISTINCT users.user_id) AS users
FROM rows_ids LEFT JOIN users ON users.id_value = list_min(rows_ids.ids)
GROUP BY rows_ids.appid
"""
