"""Physical plan checks: pruned scans, no Python evaluation, a broadcast dictionary, one scan for all reports."""

import contextlib
import io
import re

from bidlens.plans import rankings, reports
from tests.conftest import sf_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_location_report_reads_only_its_columns(spark):
    plan = _plan(reports.report_location(spark, sf_dir("sf0.01")))
    (schema,) = _read_schemas(plan)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {"provincename", "cityname", "requestmode", "processnode", "iseffective",
                       "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"}
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_media_report_broadcasts_dictionary(spark):
    plan = _plan(reports.report_media(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_per_province_limits_before_the_shuffle(spark):
    plan = _plan(rankings.top_media_by_spend_per_province(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_dedup_shuffles_the_digest_not_the_row(spark):
    df = reports.report_location_deduped(spark, sf_dir("sf0.01"))
    plan = _plan(df)
    dedup = [int(n) for n, cols in re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]: \[([^\]]*)\]", plan)
             if "_row" in cols]
    assert dedup == [12]  # the digest and the 11 columns the report reads
    assert "sha2" in plan
