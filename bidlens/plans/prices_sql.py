"""Reference SQL (DuckDB) for the price jobs."""

from bidlens.plans.reports_sql import EVENT_TIME_SQL

_BIDS_SQL = f"""
SELECT *, coalesce(iswin, 0) = 1 AS won, {EVENT_TIME_SQL} AS bid_time FROM ad_events
WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
"""

WIN_CHANCES_SQL = f"""
WITH bids AS (
  SELECT coalesce(adplatformproviderid, 0) AS channel, won,
         CASE WHEN won THEN coalesce(winprice, 0) ELSE coalesce(bidprice, 0) END AS price
  FROM ({_BIDS_SQL})
), steps AS (
  SELECT channel, price, count(*) FILTER (won) AS wins,
         sum(count(*)) OVER (PARTITION BY channel ORDER BY price DESC) AS at_risk
  FROM bids WHERE isfinite(price) GROUP BY channel, price
)
SELECT channel, price, wins, at_risk::BIGINT,
       1 - product(1 - wins / at_risk) OVER (PARTITION BY channel ORDER BY price)
FROM steps WHERE wins > 0
"""

PRICES_BEFORE_BIDS_SQL = f"""
WITH bids AS ({_BIDS_SQL}),
market AS (
  SELECT coalesce(adspacetype, 0) AS type, bid_time AS won_at, max(coalesce(winprice, 0)) AS price
  FROM bids WHERE won AND bid_time IS NOT NULL GROUP BY ALL
)
SELECT sessionid, adspacetype, bidprice, bid_time,
       CASE WHEN bid_time - won_at <= INTERVAL 1 HOUR THEN won_at END,
       CASE WHEN bid_time - won_at <= INTERVAL 1 HOUR THEN price END
FROM bids ASOF LEFT JOIN market ON coalesce(adspacetype, 0) = type AND bid_time > won_at
"""
