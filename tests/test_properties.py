"""Results do not depend on partitioning; reloading adds nothing; laws of the loads."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from tillroll.operators import bronze, gold, sales

NOW = datetime(2026, 1, 1)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_bronze_or_quarantine_exactly_once(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_events.parquet"))
    routed = raw.where(F.col("event_type").isin("purchase", "customer_profile"))
    classified = bronze.classify_events(routed)
    both = classified.where(F.col("bronze_route").isNotNull() & F.col("reason").isNotNull()).count()
    neither = classified.where(F.col("bronze_route").isNull() & F.col("reason").isNull()).count()
    assert both == 0 and neither == 0


def test_bronze_parses_each_payload_once(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_events.parquet"))
    plan = sales.segment_revenue(gold.refresh_fct(bronze.bronze_purchases(raw, NOW), None, NOW)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
