"""Reference SQL for the building-block jobs, for checking them in tests (DuckDB)."""

from bidlens.plans.ingest_sql import FIELD_COUNT_SQL
from bidlens.plans.reports_sql import SCORED_EVENTS_SQL

SCAN_EVENTS_SQL = "SELECT * FROM ad_events"

# Fields of a line split at commas with the line length as the limit: when
# there are more pieces than characters, the last field keeps the rest.
SPLIT_FIELDS_SQL = """
SELECT line_no,
  CASE WHEN len(p) > length(value) AND length(value) > 0
       THEN list_concat(p[1:length(value) - 1], [array_to_string(p[length(value):], ',')])
       ELSE p END AS fields
FROM (SELECT line_no, value, string_split(value, ',') AS p FROM ad_lines)
"""

KEPT_LINES_SQL = f"SELECT line_no, value FROM ad_lines WHERE {FIELD_COUNT_SQL} >= 85"

METRIC_INPUTS_SQL = """
SELECT provincename, cityname, coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
  coalesce(iseffective, 0) AS iseffective, coalesce(isbilling, 0) AS isbilling, coalesce(isbid, 0) AS isbid,
  coalesce(iswin, 0) AS iswin, coalesce(adorderid, 0) AS adorderid,
  coalesce(winprice, 0.0) AS winprice, coalesce(adpayment, 0.0) AS adpayment
FROM ad_events
"""

REQUEST_FLAGS_SQL = f"""
SELECT sessionid, CAST(is_original AS INT) AS original_requests, CAST(is_effective AS INT) AS effective_requests,
  CAST(is_ad_request AS INT) AS ad_requests FROM ({SCORED_EVENTS_SQL})
"""

EXPOSURE_FLAGS_SQL = f"""
SELECT sessionid, CAST(is_impression AS INT) AS impressions, CAST(is_click AS INT) AS clicks FROM ({SCORED_EVENTS_SQL})
"""

AUCTION_FLAGS_SQL = f"""
SELECT sessionid, CAST(is_bid_checked AS INT) AS bids, CAST(is_win_checked AS INT) AS wins,
  CASE WHEN is_win_checked THEN win_price / 1000 ELSE 0.0 END AS ad_spend,
  CASE WHEN is_win_checked THEN payment / 1000 ELSE 0.0 END AS ad_cost
FROM ({SCORED_EVENTS_SQL})
"""

ISP_LABEL_SQL = "SELECT sessionid, ispname, CASE WHEN ispname = '未知' THEN '其他' ELSE ispname END AS isp_label FROM ad_events"
DEVICE_LABEL_SQL = """
SELECT sessionid, devicetype, CASE coalesce(devicetype, 0) WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_label
FROM ad_events
"""
OS_LABEL_SQL = """
SELECT sessionid, client, CASE coalesce(client, 0) WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os_label
FROM ad_events
"""

DICT_LINES_SQL = """
SELECT line_no, value FROM app_dict
WHERE least(len(string_split(value, chr(9))), greatest(length(value), 1)) >= 5
"""

REGION_COUNTS_TWICE_SQL = """
SELECT provincename, cityname, count(*) AS ct FROM ad_events GROUP BY provincename, cityname
UNION ALL
SELECT provincename, cityname, count(*) AS ct FROM ad_events GROUP BY provincename, cityname
"""

TEXT_LINES_SQL = "SELECT value FROM ad_lines"
