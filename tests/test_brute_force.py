"""Queries without an exact statement, checked against brute-force computations."""

import json
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tillroll.plans import jobs
from tillroll.plans.reference_sql import GOLD, _with
from tillroll.sources.tables import CONFIG_TABLES


def test_approx_daily_customers_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    _, exact = duckdb_rows(_with(GOLD, "SELECT purchase_date, count(DISTINCT customer_id) FROM fct_sales GROUP BY 1"),
                           root)
    truth = {d: n for d, n in exact}
    got = {r.purchase_date: r.approx_unique_customers for r in jobs.approx_daily_customers(spark, root).collect()}
    assert set(got) == set(truth)
    for d, n in truth.items():
        assert abs(got[d] - n) <= 0.05 * max(n, 1)


def test_order_value_quantiles_near_nearest_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    _, rows = duckdb_rows(_with(GOLD, "SELECT product_category, final_total FROM fct_sales WHERE final_total IS NOT NULL"),
                          root)
    values = defaultdict(list)
    for cat, v in rows:
        values[cat].append(v)
    got = {r.product_category: r for r in jobs.order_value_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = max(1, math.ceil(q * n))
            exact = vs[rank - 1]
            est = got[cat][name]
            near = vs[max(0, rank - 1 - math.ceil(0.01 * n)): rank + math.ceil(0.01 * n)]
            assert abs(est - exact) <= 0.05 * abs(exact) or est in near


def test_sample_is_exact_size_distinct_and_repeatable(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    first = jobs.sample_customers(spark, root).collect()
    again = jobs.sample_customers(spark, root).collect()
    dim = {r.customer_id: r for r in jobs.customer_dimension(spark, root).collect()}
    assert len(first) == min(100, len(dim))
    assert len({r.customer_id for r in first}) == len(first)
    assert sorted(first) == sorted(again)
    for r in first:
        assert dim[r.customer_id].total_spent == r.total_spent


def test_config_report_lists_every_row(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    report = jobs.config_report(spark, root).collect()
    sizes = {t: spark.read.parquet(os.path.join(root, f"{t}.parquet")).count() for t in CONFIG_TABLES}
    assert len(report) == sum(sizes.values()) + 6
    headers = [r for r in report if r.value is None]
    assert len(headers) == 6 and all(r.name == "" and r.description == "" for r in headers)
    params = {r.parameter_name: r for r in spark.read.parquet(os.path.join(root, "generation_parameters.parquet"))
              .collect()}
    for r in report:
        if r.section == "PARAMETER":
            value = json.loads(r.value)
            assert value["type"] == params[r.name].parameter_type
            assert value["value"] == json.loads(params[r.name].parameter_value)
    assert [(r.section, r.name) for r in report] == sorted((r.section, r.name) for r in report)


def test_audit_row_records_counts_and_fingerprints(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    row = jobs.audit_generation_run(spark, root).first()
    raw = spark.read.parquet(os.path.join(root, "raw_events.parquet")).count()
    assert row.events_generated == raw and row.execution_status == "SUCCESS" and row.error_message is None
    assert row.execution_time_seconds >= 0 and round(row.execution_time_seconds, 3) == row.execution_time_seconds
    prints = {r.table_name: r for r in jobs.table_fingerprints(spark, root).collect()}
    for t in CONFIG_TABLES:
        assert row[f"{t}_checksum"] == prints[t].checksum
        assert len(json.loads(row[f"{t}_snapshot"])) == prints[t].row_count


def test_fingerprints_change_with_any_value(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    from tillroll.operators import audit
    segments = spark.read.parquet(os.path.join(root, "customer_segments.parquet"))
    before = audit.fingerprint(segments, "customer_segments").first()
    shuffled = audit.fingerprint(segments.orderBy(F.rand(3)).withColumn("updated_at", F.current_timestamp()),
                                 "customer_segments").first()
    edited = audit.fingerprint(segments.withColumn("weight", F.col("weight") + 0.01), "customer_segments").first()
    fewer = audit.fingerprint(segments.limit(1), "customer_segments").first()
    assert before.checksum == shuffled.checksum
    assert len({before.checksum, edited.checksum, fewer.checksum}) == 3


def test_large_table_digest_is_order_free_and_sensitive(spark, data_root):
    from tillroll.operators import audit
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    a = audit.table_digest(raw, "raw_events").first()
    b = audit.table_digest(raw.repartition(7).orderBy(F.rand(1)), "raw_events").first()
    c = audit.table_digest(raw.withColumn("event_type", F.upper("event_type")), "raw_events").first()
    d = audit.table_digest(raw.limit(raw.count() - 1), "raw_events").first()
    assert a.checksum == b.checksum and a.row_count == raw.count()
    assert len({a.checksum, c.checksum, d.checksum}) == 3
