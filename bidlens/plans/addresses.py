"""Which address blocks belong to one province, and placing rows by their address.

A block is as large as it can be without touching another province. For an address
that is decided by its nearest neighbours, in numeric order, that name another province: the
block must be smaller than what the address has in common with either of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators.ordered import Ordered
from bidlens.session import run_folder
from bidlens.sinks.files import write_parquet
from bidlens.sources.tables import read_events

UNKNOWN_PROVINCE = "未知"
_ADDRESS = r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.(?!$)|$)){4}\z"


def address_number(ip: Column) -> Column:
    """A dotted address as a number from 0 to 2^32 - 1; NULL if it isn't four numbers up to 255 without leading zeros."""
    parts = F.split(ip, r"\.")
    number = F.lit(0).cast("bigint")
    for i in range(4):
        number = number * 256 + F.get(parts, i).try_cast("bigint")
    return F.when(ip.rlike(_ADDRESS), number)


def dotted(number: Column) -> Column:
    """The inverse of :func:`address_number`."""
    return F.concat_ws(".", *[F.shiftright(number, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)])


def is_placed() -> Column:
    """Whether a row names its province."""
    return F.coalesce(~F.col("provincename").isin("", UNKNOWN_PROVINCE), F.lit(False))


def _differing_bits(neighbour: str) -> Column:
    """How many low bits an address and its neighbour don't share; 33 without a neighbour."""
    return F.coalesce(F.length(F.bin(F.col("address").bitwiseXOR(F.col(neighbour)))), F.lit(33))


def province_blocks(events: DataFrame) -> DataFrame:
    """The largest address blocks in which all placed rows name one province.

    Returns ``first, last, bits, provincename, addresses``: the block's range, its common
    leading bits and the distinct addresses of placed rows in it. An address seen
    with two provinces lies in no block. All addresses are sorted, in slices.
    """
    seen = events.where(is_placed()).select(address_number(F.col("ip")).alias("address"), "provincename").where("address is not null")
    named = seen.groupBy("address").agg(F.min("provincename").alias("low"), F.max("provincename").alias("high"))
    labelled = named.select(F.lit(0).alias("all"), "address", F.when(F.col("low") == F.col("high"), F.col("low")).alias("label"))
    this = F.struct("address", "label")
    rows = Ordered(labelled, ["all"], ["address"]).with_last_before("left", this).with_first_after("right", this)

    def other(neighbour: str) -> Column:
        """The neighbour's address if it names another province, wrapped so that "no neighbour" isn't NULL."""
        same = F.coalesce(F.col("label") == F.col(f"{neighbour}.label"), F.lit(False))
        return F.when(~same, F.struct(F.col(f"{neighbour}.address").alias("address")))

    rows = rows.with_column("left", other("left")).with_column("right", other("right")).stored()
    rows = rows.with_last_before("_earlier", F.col("left")).with_first_after("_later", F.col("right"))
    near = rows.rows.where("label is not null").select(
        "address", "label", F.coalesce("left", "_earlier").getField("address").alias("left"), F.coalesce("right", "_later").getField("address").alias("right")
    )
    free = F.least(_differing_bits("left"), _differing_bits("right")) - 1
    blocks = near.withColumn("free", free).withColumn("size", F.expr("shiftleft(1L, free)"))
    return (
        blocks.withColumn("first", F.col("address") - F.col("address") % F.col("size"))
        .groupBy("first", "size", "free")
        .agg(F.first("label").alias("provincename"), F.count("*").alias("addresses"))
        .select("first", (F.col("first") + F.col("size") - 1).alias("last"), (32 - F.col("free")).alias("bits"), "provincename", "addresses")
    )


def addresses_in_blocks(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """The rows of ``addresses`` (``address``) that lie in a block, with its ``first`` and ``provincename``.

    Blocks never overlap, so the last one that starts up to an address is the only one that can hold it.
    """
    starts = blocks.select(F.lit(0).alias("all"), F.col("first").alias("address"), F.lit(0).alias("kind"), F.struct("first", "last", "provincename").alias("block"))
    asked = addresses.withColumn("all", F.lit(0)).withColumn("kind", F.lit(1))
    together = Ordered(asked.unionByName(starts, allowMissingColumns=True), ["all"], ["address", "kind"])
    found = together.with_last_before("_block", F.col("block")).rows.where("kind = 1 and address <= _block.last")
    return found.select(*addresses.columns, "_block.first", "_block.provincename")


def with_provinces(events: DataFrame, found: DataFrame) -> DataFrame:
    """``events`` with missing provinces taken from ``found`` (``ip, provincename``, an ip at most once).

    Only rows without a province but with an address are shuffled for the lookup; all others pass as they are read.
    """
    missing = ~is_placed() & address_number(F.col("ip")).isNotNull()
    known = found.select("ip", F.col("provincename").alias("_province"))
    looked_up = events.where(missing).join(known, "ip", "left").withColumn("provincename", F.coalesce("_province", "provincename"))
    return events.where(~missing).unionByName(looked_up.select(events.columns))


def fill_provinces(events: DataFrame, target: str) -> DataFrame:
    """Write ``events`` to a new table, missing provinces filled by address; returns the blocks with ``filled_rows``."""
    blocks = province_blocks(events).checkpoint()
    unplaced = events.where(~is_placed()).select("ip", address_number(F.col("ip")).alias("address")).where("address is not null")
    counted = unplaced.groupBy("ip", "address").agg(F.count("*").alias("rows"))
    found = addresses_in_blocks(counted, blocks).checkpoint()
    write_parquet(with_provinces(events, found), target)
    filled_rows = found.groupBy("first").agg(F.sum("rows").alias("filled_rows"))
    return blocks.join(filled_rows, "first", "left").fillna(0, ["filled_rows"])


def ip_prefix_regions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The address blocks of each province; also writes the event table with missing provinces filled from them."""
    blocks = fill_provinces(read_events(spark, folder), target or run_folder(spark, "placed_events"))
    return blocks.select(
        F.concat(dotted(F.col("first")), F.lit("/"), F.col("bits").cast("string")).alias("block"), "provincename", "addresses", "filled_rows"
    )
