"""Reference SQL for the exact device counts, for checking them in tests (DuckDB)."""

_DEVICE_KEY = "coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(openudid, ''), nullif(androidid, ''))"
_DAY = """CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
  THEN try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d')::DATE END"""

DEVICES_BY_PROVINCE_SQL = f"SELECT provincename, count(DISTINCT {_DEVICE_KEY}) AS devices FROM ad_events GROUP BY 1"
DEVICES_BY_APP_SQL = f"SELECT appid, count(DISTINCT {_DEVICE_KEY}) AS devices FROM ad_events GROUP BY 1"
DEVICES_BY_DAY_SQL = f"SELECT {_DAY} AS day, count(DISTINCT {_DEVICE_KEY}) AS devices FROM ad_events GROUP BY 1"

IPS_BY_ISP_SQL = """
SELECT CASE WHEN ispname = '未知' THEN '其他' ELSE ispname END AS ispname, count(DISTINCT nullif(ip, '')) AS ips
FROM ad_events GROUP BY 1
"""

APP_REQUESTS_SQL = """
SELECT appid, count(*) FILTER (WHERE coalesce(requestmode, 0) = 1) AS original_requests,
       sum(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1)) OVER () AS total
FROM ad_events GROUP BY appid
"""

# The exact answer the heavy-hitter job returns: app ids with at least 1% of all
# original requests, with their exact counts.
TOP_APPS_SQL = """
SELECT appid, original_requests FROM (
  SELECT appid, count(*) FILTER (WHERE coalesce(requestmode, 0) = 1) AS original_requests,
         sum(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1)) OVER () AS total
  FROM ad_events GROUP BY appid
) WHERE original_requests >= 0.01 * total
"""
