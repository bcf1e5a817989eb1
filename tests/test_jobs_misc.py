"""Audit outcomes, keyed forecasts, scheduled streams and partition pruning."""

import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tillroll.operators import audit, events, forecast
from tillroll.sources.tables import read_config
from tillroll.streaming import refresh as stream_refresh
from tillroll.streaming.sources import table_stream

NOW = datetime(2026, 1, 1)


def test_failed_run_is_audited_and_audit_errors_do_not_raise(spark, data_root, tmp_path):
    def broken():
        raise RuntimeError("source unavailable")

    outcome = audit.run_timed(broken)
    assert outcome.execution_status == "FAILED" and "source unavailable" in outcome.error_message
    assert audit.run_timed(lambda: 0).execution_status == "PARTIAL"
    assert audit.run_timed(lambda: 5).execution_status == "SUCCESS"
    config = read_config(spark, os.path.join(data_root, "sf0.001"))
    row = audit.audit_row(spark, audit.RunRequest("r1", NOW), outcome, audit.table_fingerprints(config), NOW)
    assert row.first().events_generated is None
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("x")
    assert audit.append_audit(row, str(blocker / "audit")) is False
    assert audit.append_audit(row, str(tmp_path / "audit")) is True
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 1


def test_forecast_fits_one_model_per_series(spark):
    rows = []
    for store, level in (("a", 100.0), ("b", 1000.0)):
        for i in range(120):
            rows.append((store, date(2025, 1, 1) + timedelta(days=i), level + i))
    series = spark.createDataFrame(rows, "store string, d date, revenue double")
    model = forecast.fit_forecast(series, "d", "revenue", keys=("store",))
    assert model.count() == 2
    out = forecast.forecast_from_model(model, 10, keys=("store",))
    first = {r.store: r.predicted_revenue for r in out.where(F.col("forecast_date") == date(2025, 5, 1)).collect()}
    assert abs(first["a"] - 220.0) < 1.0 and abs(first["b"] - 1120.0) < 1.0


def test_scheduled_gold_stream_starts_and_stops(spark, data_root, tmp_path):
    raw_path = os.path.join(data_root, "sf0.001", "raw_events.parquet")
    layout = stream_refresh.StreamLayout(str(tmp_path / "stream"))
    query = stream_refresh.stream_to_gold(table_stream(spark, raw_path), layout, clock=lambda: NOW,
                                          trigger="1 second")
    query.processAllAvailable()
    assert query.isActive
    status = stream_refresh.pipeline_status(spark).collect()
    assert len(status) == 1 and status[0].name.startswith("tillroll_gold_")
    assert status[0].last_batch_id is not None
    query.stop()
    assert not query.isActive
    dim, fct = stream_refresh.read_gold(spark, layout)
    assert dim.count() > 0 and fct.count() > 0
