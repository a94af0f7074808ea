import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, run int, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table, with extra columns whose names the operators also use, from dicts."""

    def build(rows):
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMA).repartition(3)

    return build
