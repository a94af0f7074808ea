import pytest

from bidlens.plans import ingest
from bidlens.plans import ingest_sql as sql
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

CASES = [
    (ingest.ingest_rejected_lines, sql.REJECTED_LINES_SQL),
    (ingest.ingest_summary_by_file, sql.SUMMARY_BY_FILE_SQL),
    (ingest.ingest_coercion_audit, sql.COERCION_AUDIT_SQL),
    (ingest.validate_ingested_auctions, sql.UNDEFINED_AUCTIONS_SQL),
    (ingest.late_lines_report, sql.LATE_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, job, query, scale):
    folder = sf_dir(scale)
    assert_same(job(spark, folder), duck(folder), query)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", [
    (ingest.ingest_lines, sql.TYPED_LINES_SQL),
], ids=["typed_lines"])
def test_typed_lines_match_sql(spark, job, query, scale):
    folder = sf_dir(scale)
    assert_same(job(spark, folder), duck(folder), query)
