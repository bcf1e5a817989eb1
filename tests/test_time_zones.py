"""Results do not depend on the session time zone: event times are naive UTC."""

import os

import pytest

from tests.compare import assert_same_rows
from tillroll.plans import jobs
from tillroll.plans.reference_sql import all_queries

TIME_SENSITIVE = ["late_arrival_report", "historical_patterns", "running_customer_stats", "daily_sales",
                  "incremental_fct_refresh", "compare_runs", "upsert_customer_status", "active_as_of",
                  "customer_totals"]


@pytest.mark.parametrize("zone", ["America/New_York"])
def test_jobs_match_reference_in_other_session_zones(spark, data_root, zone):
    root = os.path.join(data_root, "odd")
    statements = all_queries()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in TIME_SENSITIVE:
            assert_same_rows(getattr(jobs, name)(spark, root), statements[name], root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
