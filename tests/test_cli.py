import pytest

from bidlens.__main__ import find_job
from bidlens.plans import ingest, reports


def test_find_job():
    assert find_job("report_location") is reports.report_location
    assert find_job("ingest_coercion_audit") is ingest.ingest_coercion_audit


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("location_report")  # takes a DataFrame, not (spark, folder)
