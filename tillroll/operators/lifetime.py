"""Customer lifetime value from a model of repeat purchases and dropout.

While a customer is active, purchase days come at the customer's own rate;
after each one the customer may stop for good. Rates follow a gamma and
dropout chances a beta distribution over all customers. Its four parameters
are fitted to counts of customers with the same history, so the model is fitted
to a table whose size doesn't depend on the number of customers.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date
from math import lgamma

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7


@dataclass(frozen=True)
class PurchaseModel:
    """``rate`` and ``scale`` of the gamma distribution, ``stop`` and ``stay`` of the beta distribution."""

    rate: float
    scale: float
    stop: float
    stay: float

    def likelihood(self, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Log-likelihood of ``repeats`` purchase days after the first, the last ``recency`` days after it."""
        r, scale, a, b = astuple(self)
        kinds, at = np.unique(repeats, return_inverse=True)
        own = np.array([lgamma(r + x) - lgamma(r) + lgamma(a + b) - lgamma(b) + lgamma(b + x) - lgamma(a + b + x) for x in kinds])
        active = -(r + repeats) * np.log(scale + age)
        gone = np.where(repeats > 0, np.log(a / (b + np.maximum(repeats, 1) - 1)) - (r + repeats) * np.log(scale + recency), -np.inf)
        return own[at] + r * np.log(scale) + np.logaddexp(active, gone)


def purchase_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Per customer: repeat purchase days, days from first to last and from first to ``cutoff``, and spend."""
    before = sales.where((F.col("purchase_date") < F.lit(cutoff)) & (F.col("purchase_date") != F.lit(date(1970, 1, 1))))
    days = before.groupBy("customer_id", "purchase_date").agg(F.coalesce(F.sum("final_total"), F.lit(0.0)).alias("spend"))
    first, last = F.min("purchase_date"), F.max("purchase_date")
    return days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_days"), F.datediff(last, first).cast("bigint").alias("recency_days"),
        F.datediff(F.lit(cutoff), first).cast("bigint").alias("age_days"), F.sum("spend").alias("spend"))


def fit_purchases(histories: DataFrame) -> PurchaseModel:
    """The most likely parameters, found by a pattern search.

    Only the number of customers per repeat days, weeks of recency and weeks of
    age reaches the driver.
    """
    def weeks(column: str):
        return F.round(F.col(column) / WEEK).cast("int")

    table = histories.groupBy("repeat_days", weeks("recency_days").alias("recency"), weeks("age_days").alias("age")) \
        .agg(F.count(F.lit(1)).alias("n")).toPandas()
    repeats, n = table["repeat_days"].to_numpy(), table["n"].to_numpy()
    recency, age = WEEK * table["recency"].to_numpy(float), WEEK * table["age"].to_numpy(float)

    def fit(at: np.ndarray) -> float:
        return float((n * PurchaseModel(*np.exp(at)).likelihood(repeats, recency, age)).sum())

    moves = np.vstack([np.eye(4), [1, 1, 0, 0], [0, 0, 1, 1]])
    moves = np.vstack([moves, -moves])
    at, step = np.log([0.5, 50.0, 0.5, 2.0]), 1.0
    best = fit(at)
    while step > 0.01:
        tried = [at + step * move for move in moves if np.abs(at + step * move).max() < 12]
        found = [fit(t) for t in tried]
        if max(found, default=best) > best + 1e-9:
            at, best = tried[int(np.argmax(found))], max(found)
        else:
            step /= 2
    return PurchaseModel(*map(float, np.exp(at)))


def predict_value(histories: DataFrame, model: PurchaseModel, days: int = 180, prior_days: float = 2.0) -> DataFrame:
    """Each customer's chance to be active, and expected purchase days and revenue of the next ``days``.

    Revenue per purchase day is the customer's own mean, drawn to that of all
    customers as if it had been seen on ``prior_days`` more days.
    """
    r, scale, a, b = map(F.lit, astuple(model))
    repeats, recency, age = F.col("repeat_days"), F.col("recency_days"), F.col("age_days")
    odds = F.when(repeats > 0, a / (b + repeats - 1) * F.exp((r + repeats) * F.log((scale + age) / (scale + recency)))).otherwise(0.0)
    stop = a / (a + b + repeats)
    coming = (1 - F.exp((r + repeats) * F.log((scale + age) / (scale + age + stop * days)))) / stop
    mean = histories.agg(F.sum("spend") / F.sum(F.col("repeat_days") + 1)).first()[0] or 0.0
    per_day = (F.col("spend") + prior_days * mean) / (repeats + 1 + prior_days)
    return histories.withColumn("active_probability", 1 / (1 + odds)) \
        .withColumn("expected_days", F.col("active_probability") * coming) \
        .withColumn("expected_revenue", F.greatest(F.col("expected_days") * per_day, F.lit(0.0))) \
        .drop("spend")
