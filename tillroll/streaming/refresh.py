"""Streaming refresh: raw events to bronze, and on to the gold tables.

Every micro-batch is parsed once and written to both bronze tables (and the
quarantine) with one write, partitioned by route, into the folder of its
batch id; later steps read that written copy. Gold
rows of a batch are those whose ids no *earlier* batch has loaded, so
replaying a batch after a failure reproduces the same rows instead of
filtering out its own. The loaded ids are kept in a table of their own, laid
out in blocks of neighbouring ids: a batch reads only the blocks that its own
ids fall into, not all ids ever loaded. The checkpoint commits a batch only
after all of its writes have succeeded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import bronze, gold
from tillroll.plans.refresh import table_exists, write_bronze
from tillroll.streaming.sources import batch_folder

ID_BLOCKS = 1024


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class StreamLayout:
    """Folders of a streaming deployment below ``root``."""

    root: str

    @property
    def delivered(self) -> str:
        return f"{self.root}/delivered"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def counts(self) -> str:
        return f"{self.root}/batch_counts"

    @property
    def dim(self) -> str:
        return f"{self.root}/gold/dim_customers"

    @property
    def fct(self) -> str:
        return f"{self.root}/gold/fct_sales"

    def loaded_ids(self, key: str) -> str:
        return f"{self.root}/loaded_ids/{key}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _start(stream: DataFrame, handler, checkpoint: str, trigger: str | None,
           available_now: bool) -> StreamingQuery:
    leaf = checkpoint.rstrip("/").rsplit("/", 1)[-1]
    name = f"tillroll_{leaf}_{hashlib.md5(checkpoint.encode()).hexdigest()[:6]}"
    writer = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                    .queryName(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def deliver_events(stream: DataFrame, layout: StreamLayout, available_now: bool = True,
                   trigger: str | None = None) -> StreamingQuery:
    """Hands each appended raw row to downstream consumers exactly once: every
    batch lands in its own folder, overwritten if the batch is replayed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(layout.delivered, batch_id))
    return _start(stream, handle, layout.checkpoint("delivered"), trigger, available_now)


def read_delivered(spark: SparkSession, layout: StreamLayout, columns: list[str]) -> DataFrame:
    return spark.read.parquet(layout.delivered).select(*columns)


def _write_bronze_batch(batch: DataFrame, batch_id: int, layout: StreamLayout, now: datetime) -> DataFrame:
    written = write_bronze(batch, batch_folder(layout.bronze, batch_id), now, mode="overwrite")
    (written.groupBy("route").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").parquet(batch_folder(layout.counts, batch_id)))
    return written


def stream_to_bronze(stream: DataFrame, layout: StreamLayout, clock: Callable[[], datetime] = utc_now,
                     available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
    """Routes each raw micro-batch into both bronze tables and the quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_bronze_batch(batch, batch_id, layout, clock())
    return _start(stream, handle, layout.checkpoint("bronze"), trigger, available_now)


def read_stream_bronze(spark: SparkSession, layout: StreamLayout, route: str) -> DataFrame:
    return bronze.routed_table(spark.read.parquet(layout.bronze), route)


def id_block(key: str) -> Column:
    """The block of an id. Ids that differ only in their last six characters share one.

    Producers number their events, so new ids fall into few blocks. Ids
    without such an order spread over all blocks.
    """
    stem = F.substring(F.col(key), F.lit(1), F.length(key) - 6)
    return F.pmod(F.xxhash64(stem), F.lit(ID_BLOCKS)).cast("int")


def save_ids(rows: DataFrame, key: str, path: str, batch_id: int) -> None:
    """Records the ids that a batch has loaded."""
    (rows.select(key, id_block(key).alias("id_block")).hint("rebalance", "id_block")
         .write.mode("overwrite").partitionBy("id_block").parquet(batch_folder(path, batch_id)))


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str = "batch_id bigint") -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote to the table at ``path``, None if there is no table."""
    if not table_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


def earlier_ids(offered: DataFrame, key: str, path: str, batch_id: int) -> DataFrame | None:
    """Ids loaded before ``batch_id``, from the blocks that the offered rows fall into."""
    earlier = _earlier(offered.sparkSession, path, batch_id, f"{key} string, id_block int, batch_id bigint")
    if earlier is None:
        return None
    blocks = [row[0] for row in offered.select(id_block(key)).distinct().collect()]
    return earlier.where(F.col("id_block").isin(blocks))


def stream_to_gold(stream: DataFrame, layout: StreamLayout, clock: Callable[[], datetime] = utc_now,
                   available_now: bool = False, trigger: str | None = "30 minutes") -> StreamingQuery:
    """Bronze, then the insert-only gold tables, per micro-batch.

    Scheduled with a processing-time trigger (every 30 minutes by default) or
    run on demand with ``available_now``; ``stop()`` on the returned query
    stops it, and a later start resumes from the checkpoint.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        now = clock()
        written = _write_bronze_batch(batch, batch_id, layout, now)
        for route, key, table, load in ((bronze.CUSTOMERS, "customer_id", layout.dim, gold.refresh_dim),
                                        (bronze.PURCHASES, "event_id", layout.fct, gold.refresh_fct)):
            offered, ids = bronze.routed_table(written, route), layout.loaded_ids(key)
            folder = batch_folder(table, batch_id)
            load(offered, earlier_ids(offered, key, ids, batch_id), now).write.mode("overwrite").parquet(folder)
            save_ids(batch.sparkSession.read.parquet(folder), key, ids, batch_id)
    return _start(stream, handle, layout.checkpoint("gold"), trigger, available_now)


def read_gold(spark: SparkSession, layout: StreamLayout) -> tuple[DataFrame, DataFrame]:
    """(dimension, fact) as loaded by the streaming refresh so far."""
    return (spark.read.parquet(layout.dim).select(*gold.DIM_COLUMNS),
            spark.read.parquet(layout.fct).select(*gold.FACT_COLUMNS))


def pipeline_status(spark: SparkSession) -> DataFrame:
    """One row per active streaming query of this session: name, id, whether
    new input is waiting, the last batch id and its input and processing rates."""
    rows = []
    for q in spark.streams.active:
        progress = q.lastProgress or {}
        status = q.status or {}
        rows.append((q.name, str(q.id), bool(status.get("isDataAvailable", False)),
                     bool(status.get("isTriggerActive", False)), progress.get("batchId"),
                     float(progress.get("inputRowsPerSecond") or 0.0),
                     float(progress.get("processedRowsPerSecond") or 0.0)))
    return spark.createDataFrame(rows, "name string, id string, data_waiting boolean, trigger_active boolean, "
                                       "last_batch_id bigint, input_rows_per_second double, "
                                       "processed_rows_per_second double")
