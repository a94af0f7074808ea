"""Device keys and identifiers carried on event rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.schema import DEVICE_ID_COLUMNS, IDENTITY_COLUMNS


def device_key(columns: list[str] | None = None) -> Column:
    """First non-empty identifier among imei, mac, idfa, openudid, androidid; NULL counts as empty."""
    cols = columns or DEVICE_ID_COLUMNS
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in cols])


def row_identifiers(columns: list[str] | None = None) -> Column:
    """Distinct non-empty, non-NULL identifier values of a row, as an array."""
    cols = columns or IDENTITY_COLUMNS
    values = F.array(*[F.nullif(F.col(c), F.lit("")) for c in cols])
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))
