"""Approximate aggregates that stay small and mergeable at any scale.

* distinct counts use HyperLogLog++ (``approx_count_distinct``): a few KB of
  registers per group, merged after the shuffle;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters count per key with partial aggregation, then keep the keys at
  or above a share of the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.session import shared_root

# Relative standard deviation of the distinct-count estimates; a 10% error is
# five standard deviations away, with 4,096 registers per group.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: rank error at most n / accuracy,
# a tenth of the 1% that the quantile reports allow.
QUANTILE_ACCURACY = 1_000


def approx_distinct(df: DataFrame, group: list[Column | str], value: Column, name: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group; a group with none gets exactly 0."""
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles(df: DataFrame, group: list[Column | str], value: Column,
                     quantiles: dict[str, float], count_name: str = "n",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count and approximate quantiles of ``value`` per group."""
    probs = list(quantiles.values())
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    keys = [c for c in agg.columns if c not in (count_name, "_q")]
    return agg.select(*keys, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: Column | str, weight: Column, share: float, name: str) -> DataFrame:
    """Keys whose summed ``weight`` is at least ``share`` of the total, with their sums.

    The per-key sums aggregate partially before the shuffle, so a hot key costs
    one partial row per task. They are checkpointed once, so the total (a
    scalar subquery over the per-key sums) and the filter read the log in one scan,
    and no row is joined or funnelled to compute the total.
    """
    shared_root(df.sparkSession)
    per_key = df.groupBy(key).agg(F.sum(weight).alias(name)).checkpoint()
    total = per_key.select(F.sum(name)).scalar()
    return per_key.where(F.col(name) >= F.lit(share) * total)
