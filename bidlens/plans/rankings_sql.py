"""Reference SQL for the rankings, for checking them in tests (DuckDB)."""

from bidlens.plans.reports_sql import NAMED_EVENTS_SQL, SCORED_EVENTS_SQL

_SPEND = "coalesce(sum(CASE WHEN is_win_checked THEN win_price END), 0.0) / 1000"
_COST = _SPEND.replace("win_price", "payment")

TOP_MEDIA_BY_SPEND_SQL = f"""
SELECT provincename, rank, appname, ad_spend FROM (
  SELECT provincename, appname, ad_spend,
    CAST(row_number() OVER (PARTITION BY provincename ORDER BY ad_spend DESC, appname ASC) AS INTEGER) AS rank
  FROM (SELECT provincename, resolved_appname AS appname, {_SPEND} AS ad_spend
        FROM ({NAMED_EVENTS_SQL}) n GROUP BY provincename, resolved_appname)
) WHERE rank <= 5
"""

TOP_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY original_requests DESC, provincename ASC NULLS FIRST,
                                cityname ASC NULLS FIRST) AS INTEGER) AS rank,
       provincename, cityname, original_requests
FROM (SELECT provincename, cityname, count(*) FILTER (WHERE is_original) AS original_requests
      FROM ({SCORED_EVENTS_SQL}) s GROUP BY provincename, cityname)
ORDER BY rank LIMIT 10
"""

TOP_ADVERTISERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ad_spend DESC, advertisersid ASC) AS INTEGER) AS rank,
       advertisersid, wins, ad_spend, ad_cost
FROM (SELECT coalesce(advertisersid, 0) AS advertisersid, count(*) FILTER (WHERE is_win_checked) AS wins,
             {_SPEND} AS ad_spend, {_COST} AS ad_cost
      FROM ({SCORED_EVENTS_SQL}) s GROUP BY 1)
ORDER BY rank LIMIT 20
"""

PRICE_STATS_SQL = f"""
SELECT coalesce(adplatformproviderid, 0) AS adplatformproviderid, count(*) AS wins,
       min(win_price) AS min_winprice, max(win_price) AS max_winprice, avg(win_price) AS avg_winprice
FROM ({SCORED_EVENTS_SQL}) s WHERE is_win_checked GROUP BY 1
"""

SESSION_FUNNEL_SQL = f"""
SELECT sessionid, count(*) AS rows, count(*) FILTER (WHERE is_original) AS requests,
       count(*) FILTER (WHERE is_impression) AS impressions, count(*) FILTER (WHERE is_click) AS clicks
FROM ({SCORED_EVENTS_SQL}) s GROUP BY sessionid
"""
