"""Customer segment classification with Spark MLlib.

The model is a pipeline of label indexing, feature assembly (rows with a
NULL feature are skipped) and a random forest. The holdout is chosen by a
hashed uniform of the customer id, so it is repeatable and the same under any
partitioning, and no held-out customer is seen in fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import hashed_uniform

FEATURES = ["age", "annual_income", "total_orders", "total_spent", "avg_order_value",
            "customer_tenure_days", "churn_probability", "is_web", "is_mobile", "is_highly_engaged"]


def split_holdout(features: DataFrame, fraction: float = 0.2, seed: int = 42,
                  key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows), split by a hashed uniform of ``key``."""
    u = hashed_uniform(F.col(key), seed, "holdout")
    return features.where(u >= fraction), features.where(u < fraction)


def complete_rows(features: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Rows without a NULL feature (the rows the model can score)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def train_classifier(training: DataFrame, label: str = "customer_segment",
                     columns: list[str] = FEATURES, seed: int = 42, trees: int = 60,
                     depth: int = 8) -> PipelineModel:
    """Fits the segment pipeline on ``training`` (label column ``label``)."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=columns, outputCol="_features", handleInvalid="skip")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees,
                                    maxDepth=depth, seed=seed, predictionCol="_prediction",
                                    probabilityCol="_probability", rawPredictionCol="_raw")
    return Pipeline(stages=[indexer, assembler, forest]).fit(training)


def _labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labelsArray[0])


def score(model: PipelineModel, rows: DataFrame, decimals: int | None = None) -> DataFrame:
    """Adds ``predicted_segment`` and ``confidence`` (probability of the
    prediction) to each scorable row of ``rows``."""
    assembled = model.stages[1].transform(complete_rows(rows))
    scored = model.stages[2].transform(assembled)
    named = IndexToString(inputCol="_prediction", outputCol="predicted_segment",
                          labels=_labels(model)).transform(scored)
    confidence = F.array_max(vector_to_array("_probability"))
    if decimals is not None:
        confidence = F.round(confidence, decimals)
    return named.withColumn("confidence", confidence).drop("_features", "_raw", "_probability", "_prediction")


def holdout_predictions(model: PipelineModel, holdout: DataFrame, label: str = "customer_segment") -> DataFrame:
    return score(model, holdout).select("customer_id", F.col(label).alias("actual_segment"),
                                        "predicted_segment", "confidence")


def classifier_metrics(scored: DataFrame) -> DataFrame:
    """Per label: precision, recall, F1 and support of (actual, predicted) pairs."""
    actual = scored.groupBy(F.col("actual_segment").alias("label")).agg(F.count(F.lit(1)).alias("support"))
    predicted = scored.groupBy(F.col("predicted_segment").alias("label")).agg(
        F.count(F.lit(1)).alias("_predicted"))
    hits = scored.where(F.col("actual_segment") == F.col("predicted_segment")) \
                 .groupBy(F.col("actual_segment").alias("label")).agg(F.count(F.lit(1)).alias("_hits"))
    table = actual.join(predicted, "label", "full_outer").join(hits, "label", "left")
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    hits_n = F.coalesce("_hits", F.lit(0))
    precision = F.when(F.col("_predicted") > 0, hits_n / F.col("_predicted"))
    recall = F.when(support > 0, hits_n / support)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return table.select("label", precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.alias("support"))


def classifier_summary(scored: DataFrame) -> DataFrame:
    """Overall scores of (actual, predicted) pairs in one row: accuracy, the
    share of the most common label, and means of the per-label scores, plain
    (macro) and weighted by support; undefined scores count as 0."""
    labels = classifier_metrics(scored).na.fill(0.0)
    n = F.sum("support")
    means = []
    for score_name in ("precision", "recall", "f1"):
        means.append(F.avg(score_name).alias(f"macro_{score_name}"))
    for score_name in ("precision", "recall", "f1"):
        means.append((F.sum(F.col(score_name) * F.col("support")) / F.nullif(n, F.lit(0)))
                     .alias(f"weighted_{score_name}"))
    return labels.agg(
        F.coalesce(n, F.lit(0)).alias("customers"),
        (F.sum(F.round(F.col("recall") * F.col("support"))) / F.nullif(n, F.lit(0))).alias("accuracy"),
        (F.max("support") / F.nullif(n, F.lit(0))).alias("baseline_accuracy"), *means)


def predict_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted segment and confidence (3 places) beside the true segment."""
    return score(model, features, decimals=3).select(
        "customer_id", "predicted_segment", "confidence", F.col("customer_segment").alias("actual_segment"))


def prediction_accuracy(scored: DataFrame) -> DataFrame:
    """Rows scored and the percentage predicted correctly."""
    n = F.count(F.lit(1))
    return scored.agg(n.alias("scored"),
                      F.when(n > 0, 100.0 * F.count_if(F.col("predicted_segment") == F.col("actual_segment")) / n)
                       .alias("accuracy_pct"))
