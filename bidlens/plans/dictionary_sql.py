"""Reference SQL for the dictionary jobs (DuckDB)."""

from bidlens.plans.reports_sql import APP_DICTIONARY_SQL

FILLED_NAMES_SQL = f"""
SELECT e.sessionid, e.appid, e.appname,
  CASE WHEN e.appname IS NULL OR e.appname = '' THEN coalesce(d.appname, '其他') ELSE e.appname END
    AS resolved_appname
FROM ad_events e LEFT JOIN ({APP_DICTIONARY_SQL}) d ON e.appid = d.appid
"""

NAME_COVERAGE_SQL = f"""
SELECT s.source, count(e.source) AS rows
FROM (VALUES ('own'), ('dictionary'), ('fallback')) s(source)
LEFT JOIN (
  SELECT CASE WHEN e.appname IS NOT NULL AND e.appname <> '' THEN 'own'
              WHEN d.appid IS NOT NULL THEN 'dictionary' ELSE 'fallback' END AS source
  FROM ad_events e LEFT JOIN ({APP_DICTIONARY_SQL}) d ON e.appid = d.appid
) e ON e.source = s.source
GROUP BY s.source
"""

APP_TABLE_SQL = """
SELECT appid, arg_max(appname, line_no) AS appname, CAST(arg_max(batch, line_no) AS INTEGER) AS batch
FROM (
  SELECT line_no, batch, f[5] AS appid, f[2] AS appname
  FROM (SELECT line_no, batch, string_split(value, chr(9)) AS f FROM app_dict)
  WHERE len(f) >= 5
)
GROUP BY appid
"""
