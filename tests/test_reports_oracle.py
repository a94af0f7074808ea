import pytest

from bidlens.plans import reports
from bidlens.plans import reports_sql as sql
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (reports.report_location, sql.LOCATION_REPORT_SQL, True),
    (reports.report_isp, sql.ISP_REPORT_SQL, True),
    (reports.report_isp_preview, sql.ISP_PREVIEW_SQL, True),
    (reports.report_network, sql.NETWORK_REPORT_SQL, True),
    (reports.report_device, sql.DEVICE_REPORT_SQL, True),
    (reports.report_os, sql.OS_REPORT_SQL, True),
    (reports.report_channel, sql.CHANNEL_REPORT_SQL, True),
    (reports.report_advertiser, sql.ADVERTISER_REPORT_SQL, True),
    (reports.report_app_id, sql.APP_ID_REPORT_SQL, True),
    (reports.report_by_column, sql.AD_SLOT_TYPE_REPORT_SQL, True),
    (reports.report_by_raw_column, sql.AD_SLOT_TYPE_NAME_REPORT_SQL, True),
    (reports.report_media, sql.MEDIA_REPORT_SQL, True),
    (reports.report_media_by_location, sql.MEDIA_BY_LOCATION_REPORT_SQL, False),
    (reports.report_totals, sql.METRIC_TOTALS_SQL, False),
    (reports.event_metric_flags, sql.EVENT_METRICS_SQL, False),
    (reports.report_location_rollup, sql.LOCATION_ROLLUP_SQL, False),
    (reports.report_location_by_day, sql.LOCATION_BY_DAY_REPORT_SQL, False),
    (reports.report_hourly, sql.HOURLY_REPORT_SQL, False),
    (reports.report_device_os, sql.DEVICE_OS_REPORT_SQL, False),
    (reports.report_isp_network, sql.ISP_NETWORK_REPORT_SQL, False),
    (reports.report_channel_by_day, sql.CHANNEL_BY_DAY_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, query, ordered):
    folder = sf_dir("sf0.01")
    assert_same(job(spark, folder), duck(folder), query, ordered=ordered)
