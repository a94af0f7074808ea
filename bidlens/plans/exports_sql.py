"""Reference SQL for the exports, upserts and the all-dimensions report (DuckDB)."""

from bidlens.plans.reports_sql import (
    CHANNEL_REPORT_SQL,
    DEVICE_REPORT_SQL,
    ISP_REPORT_SQL,
    LOCATION_REPORT_SQL,
    MEDIA_REPORT_SQL,
    NETWORK_REPORT_SQL,
    OS_REPORT_SQL,
)

REGION_COUNTS_SQL = "SELECT provincename, cityname, count(*) AS ct FROM ad_events GROUP BY provincename, cityname"

_METRICS = "original_requests, effective_requests, ad_requests, impressions, clicks, bids, wins, ad_spend, ad_cost"

ALL_DIMENSIONS_SQL = f"""
SELECT 'location' AS dimension, provincename AS key1, cityname AS key2, {_METRICS} FROM ({LOCATION_REPORT_SQL})
UNION ALL SELECT 'isp', ispname, NULL, {_METRICS} FROM ({ISP_REPORT_SQL})
UNION ALL SELECT 'network', networkmannername, NULL, {_METRICS} FROM ({NETWORK_REPORT_SQL})
UNION ALL SELECT 'device', device_label, NULL, {_METRICS} FROM ({DEVICE_REPORT_SQL})
UNION ALL SELECT 'os', os_label, NULL, {_METRICS} FROM ({OS_REPORT_SQL})
UNION ALL SELECT 'channel', CAST(adplatformproviderid AS VARCHAR), NULL, {_METRICS} FROM ({CHANNEL_REPORT_SQL})
UNION ALL SELECT 'media', appname, NULL, {_METRICS} FROM ({MEDIA_REPORT_SQL})
"""

METRIC_REPORT_ROW_COUNTS_SQL = f"""
SELECT 'report_location' AS report, count(*) AS row_count FROM ({LOCATION_REPORT_SQL})
UNION ALL SELECT 'report_isp', count(*) FROM ({ISP_REPORT_SQL})
UNION ALL SELECT 'report_network', count(*) FROM ({NETWORK_REPORT_SQL})
UNION ALL SELECT 'report_device', count(*) FROM ({DEVICE_REPORT_SQL})
UNION ALL SELECT 'report_os', count(*) FROM ({OS_REPORT_SQL})
UNION ALL SELECT 'report_channel', count(*) FROM ({CHANNEL_REPORT_SQL})
UNION ALL SELECT 'report_media', count(*) FROM ({MEDIA_REPORT_SQL})
"""
