"""Reference SQL for the audience jobs, for checking them in tests (DuckDB)."""

from bidlens.plans.identity_sql import IDENTITY_GRAPH_SQL
from bidlens.schema import IDENTITY_COLUMNS

_ROWS = f"""
graph AS ({IDENTITY_GRAPH_SQL}),
seen AS (
  SELECT graph.user_id, e.*
  FROM (SELECT *, list_min(list_filter([{", ".join(IDENTITY_COLUMNS)}], lambda x: x <> '')) AS id_value FROM ad_events) e
  JOIN graph USING (id_value)
)
"""

TAG_PROFILES_SQL = f"""
WITH {_ROWS}
SELECT user_id, tag_type, tag, count(*) AS events FROM (
  SELECT user_id, 'app' AS tag_type, appid AS tag FROM seen
  UNION ALL SELECT user_id, 'province', provincename FROM seen
  UNION ALL SELECT user_id, 'city', cityname FROM seen
  UNION ALL SELECT user_id, 'isp', ispname FROM seen
  UNION ALL SELECT user_id, 'network', networkmannername FROM seen
  UNION ALL SELECT user_id, 'keyword', unnest(list_distinct(string_split(keywords, '|'))) FROM seen
) WHERE tag <> '' GROUP BY ALL
"""

SIMILAR_APPS_SQL = f"""
WITH {_ROWS},
has AS (SELECT DISTINCT user_id, appid FROM seen WHERE appid <> ''),
sizes AS (SELECT appid, count(*) AS n FROM has GROUP BY appid),
shared AS (
  SELECT a.appid, b.appid AS similar_appid, count(*) AS shared_users
  FROM has a JOIN has b ON a.user_id = b.user_id AND a.appid <> b.appid GROUP BY ALL
),
compared AS (
  SELECT s.*, shared_users / (x.n + y.n - shared_users) AS similarity
  FROM shared s JOIN sizes x ON x.appid = s.appid JOIN sizes y ON y.appid = s.similar_appid
)
SELECT appid, CAST(row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, similar_appid) AS INT) AS rank,
       similar_appid, shared_users, similarity
FROM compared QUALIFY rank <= 10
"""
