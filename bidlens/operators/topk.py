"""Top-k rows, overall and per group.

Overall top-k is ``orderBy(...).limit(k)``, which Spark plans as a
take-ordered: each task keeps its own best k and only those are merged, so
no full sort or single-task funnel happens. Per-group top-k is a
``row_number`` window with a ``<= k`` filter, which Spark plans with a group
limit before the shuffle; it runs over already-aggregated rows, one per
(group, item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank, ties broken by the order itself."""
    best = df.orderBy(*order).limit(k)
    # After the limit at most k rows remain, so a global window over them is cheap.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
