"""Skew: one account holding about a third of all purchases gives exact results."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.plans import jobs
from tillroll.plans.reference_sql import all_queries

HOT = "CUST_1000000000"
SKEW_SENSITIVE = ["running_customer_stats", "customer_totals", "daily_sales", "cohort_retention",
                  "repeat_purchase_rate_monthly", "customer_lookup", "refresh_dim_customers", "customer_360"]


@pytest.fixture(scope="module")
def skewed_root(spark, data_root, tmp_path_factory):
    """A copy of the small tables where a third of the purchases move to one account."""
    src = os.path.join(data_root, "sf0.001")
    root = str(tmp_path_factory.mktemp("skewed"))
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "raw_events.parquet":
            shutil.copy(os.path.join(src, name), os.path.join(root, name))
    raw = spark.read.parquet(os.path.join(src, "raw_events.parquet"))
    third = (F.col("event_type") == "purchase") & (F.abs(F.hash("event_id", "created_at")) % 3 == 0)
    moved = F.when(third, F.regexp_replace("raw_data", r'"customer_id": "[^"]*"', f'"customer_id": "{HOT}"')) \
        .otherwise(F.col("raw_data"))
    raw.withColumn("raw_data", moved).coalesce(1).write.parquet(os.path.join(root, "raw_events.parquet"))
    return root


def test_hot_account_really_is_hot(spark, skewed_root):
    fct = jobs.sales_fact(spark, skewed_root)
    share = fct.where(F.col("customer_id") == HOT).count() / fct.count()
    assert share > 0.3


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_skewed_results_match_reference(spark, skewed_root, name):
    assert_same_rows(getattr(jobs, name)(spark, skewed_root), all_queries()[name], skewed_root)
