"""Stateful streams: the customer status merge and per-customer purchase state.

Both keep their running state in Spark's state store (checkpointed with the
query, so it survives restarts and a replayed batch recomputes from the
previous committed state) and emit, per micro-batch, the full current state
of the keys that changed. A sink writes those rows into the folder of the
batch id; the current table is the newest row per key over all batches,
laid over the starting table. Writes per batch are proportional to the keys
that changed, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import bronze, status
from tillroll.plans.refresh import table_exists
from tillroll.streaming.refresh import utc_now
from tillroll.streaming.sources import batch_folder


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           trigger: str | None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode("update").foreachBatch(handler)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger or "1 minute")
    return writer.start()


def latest_per_batch(table: DataFrame, key: str = "customer_id") -> DataFrame:
    """The row of the greatest ``batch_id`` per key."""
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return table.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def overlay(base: DataFrame, updates: DataFrame, key: str = "customer_id") -> DataFrame:
    """``base`` with every key present in ``updates`` replaced by its update."""
    untouched = base.join(updates.select(key), key, "left_anti")
    return untouched.unionByName(updates.select(*base.columns))


# Status merge -----------------------------------------------------------------

def stream_status_merge(changes: DataFrame, base_status: DataFrame, out: str, checkpoint: str,
                        clock: Callable[[], datetime] = utc_now, available_now: bool = True,
                        trigger: str | None = None) -> StreamingQuery:
    """Merges a stream of status changes into ``base_status``.

    The running fold of each customer's changes (last change, latest
    activation, first change) is kept as streaming aggregation state; it is
    order-independent, so batch boundaries and late, older changes give the
    same final table as the batch merge, and a repeated change id adds
    nothing.
    """
    folds = status.fold_changes(changes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{checkpoint}-folds", batch_id)
        batch.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.parquet(folder)
        touched = base_status.join(written.select("customer_id"), "customer_id", "left_semi")
        status.apply_folds(touched, written, clock()) \
            .write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return _start(folds, handle, checkpoint, available_now, trigger)


def current_status(spark: SparkSession, base_status: DataFrame, out: str) -> DataFrame:
    """The status table after all merged batches so far."""
    if not table_exists(spark, out):
        return base_status.select(*status.STATUS_COLUMNS)
    return overlay(base_status.select(*status.STATUS_COLUMNS), latest_per_batch(spark.read.parquet(out)))


# Customer purchase state ---------------------------------------------------------

STATE_COLUMNS = ["customer_id", "total_orders", "total_spent", "last_purchase_timestamp"]


def purchase_state(purchases: DataFrame) -> DataFrame:
    """Running per-customer aggregates of bronze purchase rows."""
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("final_total").alias("_spent"),
        F.max("purchase_timestamp").alias("last_purchase_timestamp"),
        F.min("purchase_timestamp").alias("_first_purchase"))


def activation_folds(state: DataFrame) -> DataFrame:
    """Status folds treating every purchase as an activation at its time."""
    return state.select(
        "customer_id",
        F.struct(F.col("last_purchase_timestamp").alias("changed_at"),
                 F.lit(None).cast("bigint").alias("change_id"),
                 F.lit(status.ACTIVATE).alias("change_type")).alias("last"),
        F.col("last_purchase_timestamp").alias("last_activation"),
        F.struct(F.col("_first_purchase").alias("changed_at"),
                 F.lit(None).cast("bigint").alias("change_id"),
                 F.lit(None).cast("string").alias("customer_type")).alias("first"))


def stream_customer_state(raw: DataFrame, base_status: DataFrame, out: str, status_out: str,
                          checkpoint: str, clock: Callable[[], datetime] = utc_now,
                          available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
    """Order count, spend and latest purchase per customer from a raw event
    stream routed as bronze purchases; each purchase also activates its
    customer in the status table."""
    state = purchase_state(bronze.bronze_purchases(raw, datetime(1970, 1, 1)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))
        rows = batch.sparkSession.read.parquet(batch_folder(out, batch_id))
        touched = base_status.join(rows.select("customer_id"), "customer_id", "left_semi")
        status.apply_folds(touched, activation_folds(rows), clock()) \
            .write.mode("overwrite").parquet(batch_folder(status_out, batch_id))

    return _start(state, handle, checkpoint, available_now, trigger)


def current_customer_state(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_batch(spark.read.parquet(out))
    return latest.withColumn("total_spent", F.coalesce(F.col("_spent"), F.lit(0.0))).select(*STATE_COLUMNS)
