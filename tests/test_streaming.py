"""Streams: several micro-batches, stops and restarts, and replayed batches."""

import os
import shutil
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import bronze
from tillroll.streaming import refresh as stream_refresh
from tillroll.streaming import state as stream_state
from tillroll.streaming.sources import table_stream

NOW = datetime(2026, 1, 1)
RAW_COLUMNS = ["event_id", "event_type", "timestamp", "raw_data", "created_at"]


def _write_parts(df, folder, parts, order_by):
    """Writes ``df`` as ``parts`` files in ``folder``, split by ``order_by``."""
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    for i in range(1, parts + 1):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _stage(tmp, name, i):
    """Moves prepared part ``i`` into the watched source folder."""
    src = os.path.join(tmp, "prepared", f"part{i}")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, f), os.path.join(tmp, name, f"part{i}-{f}"))


def _forget_last_commit(checkpoint):
    """Drops the newest commit record, as if the query died after writing
    its output but before committing: the batch is replayed on restart."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_delivery_survives_restart_and_replay(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    tmp = str(tmp_path)
    os.makedirs(os.path.join(tmp, "source"))
    _write_parts(raw, os.path.join(tmp, "prepared"), 4, ["created_at", "event_id"])
    layout = stream_refresh.StreamLayout(os.path.join(tmp, "out"))
    schema = raw.schema
    for i in (1, 2):
        _stage(tmp, "source", i)
    q = stream_refresh.deliver_events(table_stream(spark, os.path.join(tmp, "source"), schema, 1), layout)
    q.awaitTermination()
    for i in (3, 4):
        _stage(tmp, "source", i)
    _forget_last_commit(layout.checkpoint("delivered"))
    q = stream_refresh.deliver_events(table_stream(spark, os.path.join(tmp, "source"), schema, 1), layout)
    q.awaitTermination()
    delivered = stream_refresh.read_delivered(spark, layout, RAW_COLUMNS)
    assert _multiset(delivered) == _multiset(raw)


def test_bronze_and_gold_streams_match_batch(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_events.parquet"))
    tmp = str(tmp_path)
    os.makedirs(os.path.join(tmp, "source"))
    _write_parts(raw, os.path.join(tmp, "prepared"), 3, ["created_at", "event_id"])
    layout = stream_refresh.StreamLayout(os.path.join(tmp, "out"))
    for i in (1, 2):
        _stage(tmp, "source", i)
    stream = table_stream(spark, os.path.join(tmp, "source"), raw.schema, 1)
    stream_refresh.stream_to_gold(stream, layout, clock=lambda: NOW, available_now=True).awaitTermination()
    _stage(tmp, "source", 3)
    _forget_last_commit(layout.checkpoint("gold"))
    stream = table_stream(spark, os.path.join(tmp, "source"), raw.schema, 1)
    stream_refresh.stream_to_gold(stream, layout, clock=lambda: NOW, available_now=True).awaitTermination()

    for route, expected in ((bronze.CUSTOMERS, bronze.bronze_customers(raw, NOW)),
                            (bronze.PURCHASES, bronze.bronze_purchases(raw, NOW))):
        got = stream_refresh.read_stream_bronze(spark, layout, route)
        assert _multiset(got) == _multiset(expected)
    dim, fct = stream_refresh.read_gold(spark, layout)
    batch_purchases = bronze.bronze_purchases(raw, NOW)
    assert fct.select("event_id").distinct().count() == batch_purchases.select("event_id").distinct().count()
    assert dim.count() == dim.select("customer_id").distinct().count()
    assert dim.count() == bronze.bronze_customers(raw, NOW).select("customer_id").distinct().count()


def test_gold_stream_takes_batches_without_bronze_rows(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    purchases = raw.where("event_type = 'purchase'").orderBy("event_id").limit(5)
    others = raw.where("event_type NOT IN ('purchase', 'customer_profile')")
    source, layout = str(tmp_path / "source"), stream_refresh.StreamLayout(str(tmp_path / "out"))
    for rows in (others, purchases, purchases):
        rows.coalesce(1).write.mode("append").parquet(source)
        stream = table_stream(spark, source, raw.schema, 1)
        stream_refresh.stream_to_gold(stream, layout, clock=lambda: NOW, available_now=True).awaitTermination()
    dim, fct = stream_refresh.read_gold(spark, layout)
    assert dim.count() == 0
    assert _multiset(fct.select("event_id")) == _multiset(purchases.select("event_id"))


def test_batch_reads_only_ids_near_its_own(spark, tmp_path):
    def numbered(numbers):
        return spark.createDataFrame([(f"PURCH_EVT_{n:012d}",) for n in numbers], "event_id string")

    path = str(tmp_path / "ids")
    assert stream_refresh.earlier_ids(numbered([1]), "event_id", path, 0) is None
    for batch_id in range(6):
        start = batch_id * 1_000_000
        stream_refresh.save_ids(numbered(range(start, start + 50)), "event_id", path, batch_id)
    sent_again = numbered([1_000_007, 6_000_000, 6_000_001])
    found = stream_refresh.earlier_ids(sent_again, "event_id", path, 6)
    assert found.count() == 50
    assert _multiset(sent_again.join(found, "event_id", "left_semi")) == [("PURCH_EVT_000001000007",)]
    assert stream_refresh.earlier_ids(sent_again, "event_id", path, 1).count() == 0
    assert stream_refresh.earlier_ids(numbered([]), "event_id", path, 6).count() == 0
    odd = spark.createDataFrame([("",), ("x",), ("é" * 9,)], "event_id string")
    stream_refresh.save_ids(odd, "event_id", path, 6)
    assert _multiset(odd.join(stream_refresh.earlier_ids(odd, "event_id", path, 7), "event_id", "left_anti")) == []


def test_customer_state_counts_each_row_once(spark, data_root, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    base = spark.read.parquet(os.path.join(data_root, "sf0.001", "customer_status.parquet"))
    tmp = str(tmp_path)
    os.makedirs(os.path.join(tmp, "source"))
    _write_parts(raw, os.path.join(tmp, "prepared"), 3, ["created_at", "event_id"])
    out, status_out, cp = (os.path.join(tmp, x) for x in ("state", "status", "cp"))
    for i in (1, 2, 3):
        _stage(tmp, "source", i)
        stream = table_stream(spark, os.path.join(tmp, "source"), raw.schema, 1)
        stream_state.stream_customer_state(stream, base, out, status_out, cp, clock=lambda: NOW).awaitTermination()
        if i == 2:
            _forget_last_commit(cp)
    got = stream_state.current_customer_state(spark, out)
    purchases = bronze.bronze_purchases(raw, NOW)
    expected = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("final_total"), F.lit(0.0)).alias("total_spent"),
        F.max("purchase_timestamp").alias("last_purchase_timestamp"))
    g = {r.customer_id: r for r in got.collect()}
    e = {r.customer_id: r for r in expected.collect()}
    assert set(g) == set(e)
    for k in e:
        assert g[k].total_orders == e[k].total_orders
        assert abs(g[k].total_spent - e[k].total_spent) < 1e-6
        assert g[k].last_purchase_timestamp == e[k].last_purchase_timestamp
    merged = stream_state.current_status(spark, base, status_out)
    active = {r.customer_id: r.is_active_in_generator for r in merged.collect()}
    assert all(active[c] for c in e)
