"""Dated versions of customer profiles.

What is kept between loads is one profile per customer and instant. That
choice is a maximum, so batches can be merged in any order and in any split,
and late profiles fall into their place. The history is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["customer_segment", "state", "city", "zip_code", "primary_category", "communication_channel"]


def profile_instants(profiles: DataFrame) -> DataFrame:
    """One row per customer and update time: the greatest event id, then the greatest tracked values."""
    dated = profiles.where("last_profile_update IS NOT NULL")
    return dated.groupBy("customer_id", "last_profile_update").agg(F.max(F.struct("event_id", *TRACKED)).alias("_best")) \
        .select("customer_id", "last_profile_update", "_best.*")


def merge_instants(stored: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """``stored`` instants with those of ``arriving`` profiles."""
    rows = arriving.select("customer_id", "last_profile_update", "event_id", *TRACKED)
    return profile_instants(rows if stored is None else stored.unionByName(rows))


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring rows of equal ``values`` within ``keys``, in order of ``start``, as one row each."""
    order = Window.partitionBy(*keys).orderBy("start")
    changed = F.when(F.equal_null("values", F.lag("values").over(order)), 0).otherwise(1)
    return rows.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(order)) \
        .groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.first("values").alias("values"), F.sum("n").alias("n")) \
        .drop("_run")


def customer_history(instants: DataFrame) -> DataFrame:
    """Periods in which a customer's tracked values stayed the same, the last one open.

    Profiles are joined into runs within each month first, so that only what
    changed is ordered as a whole for a customer with very many profiles.
    """
    rows = instants.select("customer_id", F.trunc("last_profile_update", "month").alias("_month"),
                           F.col("last_profile_update").alias("start"), F.struct(*TRACKED).alias("values"),
                           F.lit(1).cast("bigint").alias("n"))
    runs = _runs(_runs(rows, ["customer_id", "_month"]).drop("_month"), ["customer_id"])
    following = F.lead("start").over(Window.partitionBy("customer_id").orderBy("start"))
    return runs.withColumn("valid_to", following).select(
        "customer_id", F.col("start").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "values.*", F.col("n").alias("profile_count"))
