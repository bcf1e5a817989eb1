"""Learned churn: which customers will stop buying, from how they bought before a date."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import hashed_uniform
from tillroll.functions.times import ntz

WINDOWS = (30, 90, 180)
FEATURES = ["recency", "tenure", "days", "spend", "pace", "silence", *[f"days_{n}" for n in WINDOWS]]


def behaviour(sales: DataFrame, cutoff: datetime) -> DataFrame:
    """One row per customer with a sale before ``cutoff``, from those sales alone.

    ``pace`` is the mean number of days between purchase days and ``silence``
    how many such gaps have passed since the last one. Amounts and counts are
    logarithms, so that a few very large customers don't set the scale.
    """
    age = F.datediff(F.lit(cutoff.date()), F.to_date("purchase_timestamp"))
    per_day = sales.where(F.col("purchase_timestamp") < ntz(cutoff)).groupBy("customer_id", age.alias("age")).agg(
        F.sum(F.greatest("final_total", F.lit(0.0))).alias("spend"))
    seen = per_day.groupBy("customer_id").agg(
        F.min("age").alias("last"), F.max("age").alias("first"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total"),
        *[F.log1p(F.count_if(F.col("age") <= n)).alias(f"days_{n}") for n in WINDOWS])
    gap = (F.col("first") - F.col("last") + 30) / F.col("n")
    return seen.select(
        "customer_id", F.log1p("last").alias("recency"), F.log1p("first").alias("tenure"), F.log1p("n").alias("days"),
        F.log1p("total").alias("spend"), F.log1p(gap).alias("pace"), F.log1p(F.col("last") / gap).alias("silence"),
        *[f"days_{n}" for n in WINDOWS])


def churn_examples(sales: DataFrame, cutoff: datetime, days: int = 90, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``behaviour`` before the cutoff with ``churned`` (no sale in the ``days`` from it on) and ``held_out``."""
    time = F.col("purchase_timestamp")
    later = sales.where((time >= ntz(cutoff)) & (time < ntz(cutoff + timedelta(days=days)))) \
        .select("customer_id").distinct().withColumn("_stayed", F.lit(True))
    return behaviour(sales, cutoff).join(later, "customer_id", "left") \
        .withColumn("churned", F.col("_stayed").isNull()).drop("_stayed") \
        .withColumn("held_out", hashed_uniform(F.col("customer_id"), seed, "churn") < fraction)


def fit_churn(examples: DataFrame) -> PipelineModel:
    """A logistic model of ``churned``, fitted on the examples that aren't held out."""
    training = examples.where("NOT held_out").withColumn("_label", F.col("churned").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, probabilityCol="_probability",
                           rawPredictionCol="_margin", predictionCol="_prediction"),
    ]).fit(training)


def score_churn(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Every example's probability of ``churned``."""
    chance = vector_to_array("_probability")
    return model.transform(examples).select(
        "customer_id", "held_out", "churned",
        F.when(F.size(chance) > 1, F.get(chance, F.lit(1))).otherwise(0.0).alias("churn_probability"))
