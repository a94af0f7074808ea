"""Removing exact repeated rows.

Rows are repeats when every column is equal, NULL equal to NULL and NaN equal
to NaN. Two ways are offered:

* :func:`drop_exact_repeats` groups on the full rows (``dropDuplicates`` over
  all columns). Tasks drop their own repeats first, then every remaining row
  is shuffled whole. Exact by comparison, but the shuffle carries every column
  of every row, long text included.
* :func:`distinct_rows` groups on a SHA-256 digest of each row's canonical
  JSON encoding and carries only the columns the caller needs, so the shuffle
  moves 32 bytes plus those columns per row. Rows with equal content have
  equal encodings; rows with different content collide only if SHA-256 does.
  Both return the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def drop_exact_repeats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of each group of rows equal in ``columns`` (all columns by default)."""
    return df.dropDuplicates(columns or df.columns)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's canonical JSON encoding: field names, exact values, NULLs omitted.

    Negative zero is normalised to zero, so digests agree with Spark's own
    equality for grouping; NaN encodes as "NaN", so NaN equals NaN.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, _FLOATING):
            c = c + F.lit(0.0)
        fields.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of one copy of each distinct full row of ``df``."""
    # Equal digests mean equal rows, so grouping on the digest and the kept
    # columns together forms the same groups and needs no per-column buffers.
    return df.select(row_digest(df).alias("_row"), *keep).distinct().drop("_row")
