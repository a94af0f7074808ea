"""Out-of-sample scores for every row, by cross-fitting.

Groups of rows are dealt whole into folds by a hash of their key, and each
fold is scored by a model trained on the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.session import shared_root


def cross_fitted(rows: DataFrame, key: str, score: Callable[[DataFrame, DataFrame], DataFrame], folds: int) -> DataFrame:
    """All ``rows`` scored by ``score(training, fold)``, where no ``key`` value is on both sides.

    The rows are checkpointed, as every fit passes over them many times.
    """
    shared_root(rows.sparkSession)
    dealt = rows.withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(folds))).checkpoint()
    scored = None
    for fold in range(folds):
        part = score(dealt.where(F.col("_fold") != fold), dealt.where(F.col("_fold") == fold))
        scored = part if scored is None else scored.unionByName(part)
    return scored.drop("_fold")
