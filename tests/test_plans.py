"""Plan shapes: pruned scans, no Python in report paths, combining before shuffles."""

import os

import pytest

from tillroll.plans import jobs

REPORTS = ["segment_revenue", "daily_sales", "customer_totals", "running_customer_stats", "churn_score",
           "customer_360", "layer_summary", "historical_patterns", "cohort_retention", "order_summary"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm_and_prune_columns(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "raw_events.parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema: ")[1]
            assert "created_at" not in schema or name in ("historical_patterns", "layer_summary")


def test_latest_profile_combines_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.customer_dimension(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_max(struct(" in plan


def test_top_sellers_limit_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.product_top_sellers(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("rows, other", [(jobs.bronze_purchase_rows, "customer_profile"), (jobs.bronze_customer_rows, "purchase")])
def test_payloads_of_other_types_are_dropped_before_they_are_parsed(spark, tmp_path, rows, other):
    # Payloads made up for the test; the last spells its type with an escape.
    wanted = "purchase" if other == "customer_profile" else "customer_profile"
    payload = '{{"event_id": "{}", "event_type": "{}", "customer_id": "C", "data": {{"order_id": "O"}}}}'
    texts = [payload.format("a", wanted), payload.format("b", other), payload.format("c", f"\\u{ord(wanted[0]):04x}{wanted[1:]}"), None]
    spark.createDataFrame([(t,) for t in texts], "raw_data string").write.parquet(str(tmp_path / "raw_events.parquet"))
    loaded = rows(spark, str(tmp_path))
    assert sorted(r["event_id"] for r in loaded.collect()) == ["a", "c"]
    scan = next(line for line in _plan(loaded).splitlines() if "PushedFilters" in line)
    assert f'StringContains(raw_data,"{wanted}")' in scan
