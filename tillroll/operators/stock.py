"""Stock per warehouse and product, from counts and the sales after them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.payload import Field, PathReader, parse_object
from tillroll.functions.times import ntz

COUNT_FIELDS = [
    Field("event_type", "$.event_type"),
    Field("counted_at", "$.timestamp", "timestamp"),
    Field("warehouse_id", "$.data.warehouse_id"),
    Field("product_id", "$.data.product_id"),
    Field("counted_units", "$.data.quantity_on_hand", "bigint"),
]
PLACE = ["warehouse_id", "product_id"]


def stock_counts(raw: DataFrame) -> DataFrame:
    """Readable stock counts of the raw log."""
    reader = PathReader(COUNT_FIELDS)
    read = reader.generate(raw.select(parse_object(F.col("raw_data")).alias("_doc")), "_doc")
    return read.select(*[reader.value(f).alias(f.name) for f in COUNT_FIELDS]) \
        .where("event_type = 'inventory_update'").drop("event_type").dropna()


def stock_cover(counts: DataFrame, purchases: DataFrame, as_of: datetime, days: int = 28) -> DataFrame:
    """Units on hand at ``as_of`` and for how many days they last, per place with a count.

    Of counts at the latest time the smallest counts. Purchases that are equal
    in every column are one sale, so one that was sent again reduces the stock
    once. Daily units are those of the ``days`` before ``as_of``.
    """
    latest = counts.where(F.col("counted_at") < ntz(as_of)).groupBy(*PLACE).agg(
        F.max(F.struct("counted_at", (-F.col("counted_units")).alias("less"))).alias("_last")) \
        .select(*PLACE, "_last.counted_at", (-F.col("_last.less")).alias("counted_units"))
    sold = purchases.where(F.col("purchase_timestamp") < ntz(as_of)).dropna(subset=PLACE).distinct() \
        .select(*PLACE, "purchase_timestamp", "quantity")
    units, time = F.coalesce("quantity", F.lit(0)), F.col("purchase_timestamp")
    moved = latest.join(sold, PLACE, "left").groupBy(*PLACE, "counted_at", "counted_units").agg(
        F.sum(F.when(time > F.col("counted_at"), units).otherwise(0)).alias("sold"),
        F.sum(F.when(time >= ntz(as_of - timedelta(days=days)), units).otherwise(0)).alias("recent"))
    return moved.withColumn("on_hand", F.col("counted_units") - F.col("sold")) \
        .withColumn("daily_units", F.col("recent") / F.lit(float(days))) \
        .select(*PLACE, "counted_at", "counted_units", "on_hand", "daily_units",
                F.when(F.col("daily_units") != 0, F.greatest("on_hand", F.lit(0)) / F.col("daily_units")).alias("days_of_cover"))
