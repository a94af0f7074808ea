"""Reference SQL for the rates, for checking them in tests (DuckDB)."""

from bidlens.plans.reports_sql import EVENT_TIME_SQL, NAMED_EVENTS_SQL, SCORED_EVENTS_SQL

WIN_RATE_SQL = f"""
SELECT coalesce(adplatformproviderid, 0) AS adplatformproviderid,
       count(*) FILTER (WHERE is_bid_checked) AS bids, count(*) FILTER (WHERE is_win_checked) AS wins,
       count(*) FILTER (WHERE is_win_checked) / nullif(count(*) FILTER (WHERE is_bid_checked), 0) AS win_rate
FROM ({SCORED_EVENTS_SQL}) GROUP BY 1
"""

CLICK_RATE_SQL = f"""
SELECT resolved_appname AS appname, count(*) FILTER (WHERE is_impression) AS impressions, count(*) FILTER (WHERE is_click) AS clicks,
       count(*) FILTER (WHERE is_click) / nullif(count(*) FILTER (WHERE is_impression), 0) AS ctr
FROM ({NAMED_EVENTS_SQL}) GROUP BY 1
"""

CLICKS_WITH_IMPRESSIONS_SQL = f"""
WITH shown AS (
  SELECT row_number() OVER () AS n, sessionid, advertisersid, appid, requestmode, {EVENT_TIME_SQL} AS happened
  FROM ad_events WHERE iseffective = 1 AND requestmode IN (2, 3)
)
SELECT c.sessionid, c.advertisersid, c.appid, c.happened AS click_time, max(i.happened) AS impression_time,
       CAST(epoch(c.happened) - epoch(max(i.happened)) AS BIGINT) AS seconds_to_click
FROM shown c LEFT JOIN shown i ON i.requestmode = 2 AND i.sessionid = c.sessionid AND i.happened <= c.happened
WHERE c.requestmode = 3 GROUP BY c.n, c.sessionid, c.advertisersid, c.appid, c.happened
"""
