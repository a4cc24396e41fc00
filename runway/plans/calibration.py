"""Probabilities that mean what they say: classifier scores corrected by what really happened."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.sources import tables as T

SCORED = ["score_id", "model_name", "label", "probability"]


def calibrate(scores: DataFrame, learn: str = "dev", apply: str = "test") -> DataFrame:
    """The ``apply`` rows with ``calibrated``, a probability learned from the ``learn`` rows of the same model.

    Per model it is the rising function of the probability with the least squared error; between two
    learned probabilities it runs straight, beyond them it is level. A model without rows to learn
    from yields null. One regression is fitted for each model, over its distinct probabilities.
    """
    points = (scores.filter(F.col("split") == learn).groupBy("model_name", "probability")
              .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
    given = scores.filter(F.col("split") == apply).select(*SCORED)
    regression = IsotonicRegression(featuresCol="probability", weightCol="weight", predictionCol="calibrated")
    learned = [r.model_name for r in points.select("model_name").distinct().collect()]
    parts = [regression.fit(points.filter(F.col("model_name") == name)).transform(given.filter(F.col("model_name") == name))
             for name in learned]
    unknown = given.filter(~F.col("model_name").isin(learned)).withColumn("calibrated", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, parts, unknown)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate(T.delay_scores(spark, data_dir))
