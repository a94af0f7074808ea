"""The app dictionary: tab-separated lines mapping app ids to app names.

Each line is split at tabs (with the line length as the limit); field 4
(from 0) is the app id and field 1 the name, both verbatim. Lines with fewer
than five fields (blank lines, junk, partial headers) are ignored; a full
header line counts as data. For an id on several lines, the last line wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.text import split_fields

MIN_FIELDS = 5


def read_app_dict_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Dictionary lines from text files, with their position in file order.

    ``position`` orders lines by file path, then split offset, then line within
    the split, which is file order for any split of the files.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("position"),
        "value",
    )


def parse_app_dict(lines: DataFrame, order: str = "line_no", carry: list[str] | None = None) -> DataFrame:
    """Dictionary entries ``(order, *carry, appid, appname)`` from lines with at least five fields."""
    carry = carry or []
    f = F.col("_f")
    return (
        lines.select(order, *carry, split_fields("value", "\t").alias("_f"))
        .where(F.size(f) >= MIN_FIELDS)
        .select(order, *carry, F.get(f, 4).alias("appid"), F.get(f, 1).alias("appname"))
    )


def last_wins(entries: DataFrame, order: str = "line_no", carry: list[str] | None = None) -> DataFrame:
    """One row per app id, taken from its last entry by ``order``.

    A grouped ``max_by`` rather than a sort: it aggregates partially before the
    shuffle, so a catalogue of any size resolves without ordering whole lines.
    """
    carry = carry or []
    latest: Column = F.max_by(F.struct("appname", *carry), F.col(order))
    return entries.groupBy("appid").agg(latest.alias("_w")).select(
        "appid", "_w.appname", *[F.col(f"_w.{c}") for c in carry]
    )


def resolve_app_dict(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """``(appid, appname)``: one name per app id, the last line winning."""
    return last_wins(parse_app_dict(lines, order), order)
