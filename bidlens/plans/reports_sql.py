"""Reference SQL for the metric reports, for checking them in tests.

Each constant is a DuckDB query over the tables registered as views under
their names (``ad_events``, ``app_dict``). They state the report rules
directly: NULL numbers as 0, counts with ``FILTER``, plain sums of money
and an error for an undefined auction.
"""

# The event table with each row's metric flags and win prices, NULL read as 0.
SCORED_EVENTS_SQL = """
SELECT *,
  coalesce(requestmode, 0) = 1 AS is_original,
  coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) <> 1 AS is_effective,
  coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) NOT IN (1, 2) AS is_ad_request,
  coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) IN (2, 3) AS is_impression,
  coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 3 AS is_click,
  CASE WHEN is_undefined THEN error('undefined auction outcome') ELSE is_bid END AS is_bid_checked,
  CASE WHEN is_undefined THEN error('undefined auction outcome') ELSE is_win END AS is_win_checked,
  coalesce(winprice, 0.0) AS win_price,
  coalesce(adpayment, 0.0) AS payment
FROM (
  SELECT *,
    coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AS is_bid,
    coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
      AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) = 1 AS is_win,
    coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
      AND (coalesce(iswin, 0) NOT IN (0, 1) OR (coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 1))
      AS is_undefined
  FROM ad_events
) flagged
"""

# The nine metric aggregates over scored rows.
METRICS_SQL = """
  count(*) FILTER (WHERE is_original) AS original_requests,
  count(*) FILTER (WHERE is_effective) AS effective_requests,
  count(*) FILTER (WHERE is_ad_request) AS ad_requests,
  count(*) FILTER (WHERE is_impression) AS impressions,
  count(*) FILTER (WHERE is_click) AS clicks,
  count(*) FILTER (WHERE is_bid_checked) AS bids,
  count(*) FILTER (WHERE is_win_checked) AS wins,
  coalesce(sum(CASE WHEN is_win_checked THEN win_price END), 0.0) / 1000 AS ad_spend,
  coalesce(sum(CASE WHEN is_win_checked THEN payment END), 0.0) / 1000 AS ad_cost
"""

_FROM = f"FROM ({SCORED_EVENTS_SQL}) scored"

LOCATION_REPORT_SQL = f"""
SELECT provincename, cityname, {METRICS_SQL} {_FROM}
GROUP BY provincename, cityname
ORDER BY original_requests DESC, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST
"""

# Scored events with the carrier label in place of ispname and channel and
# advertiser ids with NULL read as 0.
_LABELLED = f"""FROM (
  SELECT * REPLACE (CASE WHEN ispname = '未知' THEN '其他' ELSE ispname END AS ispname,
                    coalesce(adplatformproviderid, 0) AS adplatformproviderid,
                    coalesce(advertisersid, 0) AS advertisersid)
  FROM ({SCORED_EVENTS_SQL})
) scored"""

ISP_REPORT_SQL = f"""
SELECT ispname, {METRICS_SQL} {_LABELLED}
GROUP BY ispname ORDER BY original_requests DESC, ispname ASC NULLS FIRST
"""

ISP_PREVIEW_SQL = ISP_REPORT_SQL + "LIMIT 20"

NETWORK_REPORT_SQL = f"""
SELECT networkmannername, {METRICS_SQL} {_FROM}
GROUP BY networkmannername ORDER BY original_requests DESC, networkmannername ASC NULLS FIRST
"""

DEVICE_REPORT_SQL = f"""
SELECT CASE coalesce(devicetype, 0) WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_label,
  {METRICS_SQL} {_FROM}
GROUP BY device_label ORDER BY original_requests DESC, device_label ASC NULLS FIRST
"""

OS_REPORT_SQL = f"""
SELECT CASE coalesce(client, 0) WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os_label,
  {METRICS_SQL} {_FROM}
GROUP BY os_label ORDER BY original_requests DESC, os_label ASC NULLS FIRST
"""

CHANNEL_REPORT_SQL = f"""
SELECT adplatformproviderid, {METRICS_SQL} {_LABELLED}
GROUP BY adplatformproviderid ORDER BY original_requests DESC, adplatformproviderid ASC NULLS FIRST
"""

ADVERTISER_REPORT_SQL = f"""
SELECT advertisersid, {METRICS_SQL} {_LABELLED}
GROUP BY advertisersid ORDER BY original_requests DESC, advertisersid ASC NULLS FIRST
"""

APP_ID_REPORT_SQL = f"""
SELECT appid, {METRICS_SQL} {_FROM}
GROUP BY appid ORDER BY original_requests DESC, appid ASC NULLS FIRST
"""

AD_SLOT_TYPE_REPORT_SQL = f"""
SELECT CASE coalesce(adspacetype, 0) WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS label,
  {METRICS_SQL} {_FROM}
GROUP BY label ORDER BY original_requests DESC, label ASC NULLS FIRST
"""

AD_SLOT_TYPE_NAME_REPORT_SQL = f"""
SELECT adspacetypename, {METRICS_SQL} {_FROM}
GROUP BY adspacetypename ORDER BY original_requests DESC, adspacetypename ASC NULLS FIRST
"""

# One name per app id: the last dictionary line with at least five tab-separated fields.
APP_DICTIONARY_SQL = """
SELECT appid, arg_max(appname, line_no) AS appname
FROM (
  SELECT line_no, f[5] AS appid, f[2] AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict)
  WHERE len(f) >= 5
)
GROUP BY appid
"""

# Events with their resolved app name.
NAMED_EVENTS_SQL = f"""
SELECT s.*, CASE WHEN s.appname IS NULL OR s.appname = '' THEN coalesce(d.appname, '其他')
                 ELSE s.appname END AS resolved_appname,
       d.appid IS NOT NULL AS in_dictionary
FROM ({SCORED_EVENTS_SQL}) s LEFT JOIN ({APP_DICTIONARY_SQL}) d ON s.appid = d.appid
"""

MEDIA_REPORT_SQL = f"""
SELECT resolved_appname AS appname, {METRICS_SQL} FROM ({NAMED_EVENTS_SQL}) scored
GROUP BY resolved_appname ORDER BY original_requests DESC, appname ASC
"""

MEDIA_BY_LOCATION_REPORT_SQL = f"""
SELECT provincename, resolved_appname AS appname, {METRICS_SQL} FROM ({NAMED_EVENTS_SQL}) scored
GROUP BY provincename, resolved_appname
"""

METRIC_TOTALS_SQL = f"SELECT {METRICS_SQL} {_FROM}"

EVENT_METRICS_SQL = f"""
SELECT sessionid,
  CAST(is_original AS INT) AS original_requests, CAST(is_effective AS INT) AS effective_requests,
  CAST(is_ad_request AS INT) AS ad_requests, CAST(is_impression AS INT) AS impressions,
  CAST(is_click AS INT) AS clicks, CAST(is_bid_checked AS INT) AS bids, CAST(is_win_checked AS INT) AS wins,
  CASE WHEN is_win_checked THEN win_price / 1000 ELSE 0.0 END AS ad_spend,
  CASE WHEN is_win_checked THEN payment / 1000 ELSE 0.0 END AS ad_cost
{_FROM}
"""

LOCATION_ROLLUP_SQL = f"""
SELECT 0 AS level, provincename, cityname, {METRICS_SQL} {_FROM} GROUP BY provincename, cityname
UNION ALL
SELECT 1, provincename, NULL, {METRICS_SQL} {_FROM} GROUP BY provincename
UNION ALL
SELECT 2, NULL, NULL, {METRICS_SQL} {_FROM}
"""

# Date in the first ten characters of requestdate, when valid.
EVENT_DAY_SQL = """CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
  THEN try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d')::DATE END"""

# Event time of requestdate, when valid.
EVENT_TIME_SQL = """CASE WHEN regexp_full_match(requestdate, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(replace(substr(requestdate, 1, 10), '/', '-') || substr(requestdate, 11), '%Y-%m-%d %H:%M:%S') END"""

LOCATION_BY_DAY_REPORT_SQL = f"""
SELECT day, provincename, cityname, {METRICS_SQL}
FROM (SELECT *, {EVENT_DAY_SQL} AS day FROM ({SCORED_EVENTS_SQL})) scored
GROUP BY day, provincename, cityname
"""

HOURLY_REPORT_SQL = f"""
SELECT CAST(t AS DATE) AS day, CAST(hour(t) AS INT) AS hour, {METRICS_SQL}
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM ({SCORED_EVENTS_SQL})) scored
GROUP BY day, hour
"""

DEVICE_OS_REPORT_SQL = f"""
SELECT CASE coalesce(devicetype, 0) WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_label,
       CASE coalesce(client, 0) WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE '其他' END AS os_label,
       {METRICS_SQL} {_FROM}
GROUP BY device_label, os_label
"""

ISP_NETWORK_REPORT_SQL = f"""
SELECT ispname, networkmannername, {METRICS_SQL} {_LABELLED}
GROUP BY ispname, networkmannername
"""

CHANNEL_BY_DAY_REPORT_SQL = f"""
SELECT adplatformproviderid, day, {METRICS_SQL}
FROM (SELECT *, {EVENT_DAY_SQL} AS day {_LABELLED}) scored
GROUP BY adplatformproviderid, day
"""

LOCATION_DEDUPED_REPORT_SQL = LOCATION_REPORT_SQL.replace(
    "FROM ad_events", "FROM (SELECT DISTINCT * FROM ad_events)"
)
