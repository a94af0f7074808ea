"""Click propensity: the chance that an impression is clicked, learned from
its app, place, carrier, network and device.

Examples are the rows the reports count as impressions (``iseffective = 1``
and ``requestmode`` 2 or 3); the label is whether the row is a click
(``requestmode = 3``), so the model's mean prediction tracks the reports'
clicks / impressions. Features are the app id, province, city, carrier
label, network name and device label, one-hot encoded by feature hashing (no
dictionary pass, any cardinality), feeding an L2-regularised logistic
regression trained with Spark ML's distributed optimiser.

Scores are cross-fitted: sessions are split, whole, into three folds by a
hash of ``sessionid``, and each fold is scored by a model trained on the
other two. Every impression row gets an out-of-sample probability, and no
ad's rows sit on both sides of a fit.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import labels
from bidlens.functions.metrics import exposure_flags
from bidlens.operators.crossfit import cross_fitted
from bidlens.sources.tables import read_events

FEATURES = ["appid", "provincename", "cityname", "ispname", "networkmannername", "device_label"]
FOLDS = 3
HASH_BITS = 18


def impressions(events: DataFrame) -> DataFrame:
    """Impression rows with their features and label ``clicked``."""
    flags = exposure_flags()
    return events.where(flags["impressions"]).select(
        "sessionid",
        F.coalesce(F.col("appid"), F.lit("")).alias("appid"),
        F.coalesce(F.col("provincename"), F.lit("")).alias("provincename"),
        F.coalesce(F.col("cityname"), F.lit("")).alias("cityname"),
        F.coalesce(labels.isp_label(), F.lit("")).alias("ispname"),
        F.coalesce(F.col("networkmannername"), F.lit("")).alias("networkmannername"),
        labels.device_label().alias("device_label"),
        F.when(flags["clicks"], 1.0).otherwise(0.0).alias("clicked"),
    )


def fit(training: DataFrame, reg_param: float = 0.05, max_iter: int = 30) -> PipelineModel:
    """Fit the hashed-feature logistic regression on labelled impression rows."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << HASH_BITS,
                           categoricalCols=FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="clicked", regParam=reg_param,
                               elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    return Pipeline(stages=[hasher, model]).fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``click_probability``, the model's chance of a click."""
    scored = model.transform(rows)
    return scored.withColumn("click_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def cross_fitted_scores(events: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every impression row scored by a model that did not see its session."""
    return cross_fitted(impressions(events), "sessionid", lambda training, rows: score(fit(training), rows), folds)


def evaluate(scored: DataFrame) -> dict[str, float]:
    """Area under the ROC curve, log loss, and the log loss of always predicting the base rate."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="click_probability", labelCol="clicked").evaluate(scored)
    eps = 1e-15
    p = F.least(F.greatest(F.col("click_probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("clicked")
    row = scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(y).alias("rate"),
    ).first()
    rate = min(max(row["rate"], eps), 1 - eps)
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    return {"auc": auc, "log_loss": row["log_loss"], "base_rate_log_loss": base}


def click_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression with its cross-fitted click probability."""
    return cross_fitted_scores(read_events(spark, folder))
