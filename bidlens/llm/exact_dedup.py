"""Exact deduplication by a tree merge of digest runs.

Every input partition yields one run of text digests, sorted, with the
identifier that stays for each digest. Runs then merge in rounds: in each, up
to ``fan_in`` neighbouring runs meet, their equal digests collapse into one
entry, and the identifier that stays is chosen anew, until one run is left.
A round is partitioned by digest and merged run together, so no task holds a
whole run, and a text repeated in a third of all rows brings at most
``fan_in`` entries to any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.common import WHITE_SPACE_PATTERN, numbered, stored

FAN_IN = 4


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest from rows of ``run, digest, bytes, keep, size``.

    The least ``keep`` wins and sizes add up. Entries merge only if the number
    of digested bytes agrees too, which guards against equal digests of unequal texts.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // fan_in)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("digest", "bytes", "run")
            .agg(F.min("keep").alias("keep"), F.sum("size").alias("size"))
        )
        if left <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group documents (``doc_id, text``) whose texts agree apart from ASCII white space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.
    The row with the longest original text stays, then the smallest ``doc_id``;
    a null id counts as the smallest. A null text is an empty one. Of rows that
    repeat an id and its text one is ``kept``; all count in ``group_size``.
    Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, WHITE_SPACE_PATTERN, "")
    digests = numbered(
        docs.select("doc_id", F.length(text).alias("length"), plain.alias("plain"))
        .select(
            "doc_id",
            "length",
            F.unhex(F.sha2("plain", 256)).alias("digest"),
            F.octet_length("plain").alias("bytes"),
            F.spark_partition_id().alias("run"),
        )
        .sortWithinPartitions("digest"),
        "exact-dedup-runs",
    )
    runs = digests.groupBy("digest", "bytes", "run").agg(
        F.min(F.struct((-F.col("length")).alias("shortness"), "doc_id", "_row")).alias("keep"), F.count("*").alias("size")
    )
    groups = stored(merge_runs(runs, fan_in), "exact-dedup-groups")
    return digests.join(groups, ["digest", "bytes"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("_row") == F.col("keep._row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
