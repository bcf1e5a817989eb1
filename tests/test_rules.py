"""Edge cases of the business rules, on small rows built here."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions import bands
from tillroll.operators import audit, bronze, config, events, gold, sales

NOW = datetime(2026, 1, 1)


def _one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_age_and_income_band_edges(spark):
    ages = _one_col(spark, [17, 18, 25, 26, 65, 66, None], "bigint")
    got = [r[0] for r in ages.select(bands.age_group(F.col("v"))).collect()]
    assert got == ["65+", "18-25", "18-25", "26-35", "56-65", "65+", "65+"]
    incomes = _one_col(spark, [29999, 30000, 60000, 60001, 100000, 100001, None], "bigint")
    got = [r[0] for r in incomes.select(bands.income_bracket(F.col("v"))).collect()]
    assert got == ["Low Income", "Middle Income", "Middle Income", "Upper Middle Income",
                   "Upper Middle Income", "High Income", "High Income"]


def test_revenue_tier_and_high_value_flag(spark):
    totals = _one_col(spark, [99.99, 100.0, 200.0, None], "double")
    got = totals.select(bands.revenue_tier(F.col("v")), bands.high_value_order(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("Standard Value", False), ("Medium Value", True),
                                       ("High Value", True), ("Standard Value", False)]


def test_reprice_example(spark):
    rows = [("e1", 75.0, 2, 15.0, 5.0, 150.80), ("e2", None, 2, 0.0, 0.0, 10.0),
            ("e3", 10.0, 1, None, None, 10.80)]
    df = spark.createDataFrame(rows, "event_id string, unit_price double, quantity bigint, "
                                     "discount_amount double, shipping_cost double, final_total double")
    got = {r.event_id: r for r in sales.reprice_purchases(df).collect()}
    assert (got["e1"].subtotal, got["e1"].tax_amount, got["e1"].final_total) == (150.0, 10.8, 150.8)
    assert got["e1"].mismatch is False
    assert got["e2"].final_total is None and got["e2"].mismatch is True
    assert got["e3"].final_total == 10.8 and got["e3"].mismatch is False


def _raw(spark, docs):
    rows = []
    for i, (env_type, doc) in enumerate(docs):
        text = doc if isinstance(doc, str) else json.dumps(doc)
        rows.append((f"E{i}", env_type, datetime(2025, 1, 1), text, datetime(2025, 1, 2)))
    return spark.createDataFrame(rows, "event_id string, event_type string, timestamp timestamp_ntz, "
                                       "raw_data string, created_at timestamp_ntz")


def _purchase(event_id, quantity=1, **extra):
    doc = {"event_id": event_id, "customer_id": "CUST_1000000001", "event_type": "purchase",
           "timestamp": "2025-01-01 10:00:00",
           "data": {"order_id": "O1", "product_details": {"quantity": quantity, "unit_price": 10.0},
                    "pricing": {"final_total": 10.8}}}
    doc.update(extra)
    return doc


def test_bronze_and_quarantine_split_every_routed_row(spark):
    # Made-up event documents, including broken ones, for this test.
    docs = [
        ("purchase", _purchase("P1")),
        ("purchase", _purchase("P2", quantity="3")),
        ("purchase", _purchase("P3", quantity="N/A")),
        ("purchase", _purchase("P4", event_type="PURCHASE")),
        ("purchase", '{"event_id": "P5", "customer_id": "CUST_1'),
        ("purchase", _purchase("P6", customer_id=None)),
        ("purchase", _purchase("P7", timestamp="not a time")),
        ("customer_profile", {"event_id": "C1", "customer_id": "CUST_1000000002",
                              "event_type": "customer_profile", "timestamp": "2025-01-01T10:00:00.5",
                              "data": {"age": None, "location": {"zip_code": "01234"}}}),
        ("marketing_interaction", {"event_id": "M1", "event_type": "marketing_interaction"}),
    ]
    raw = _raw(spark, docs)
    purchases = {r.event_id: r for r in bronze.bronze_purchases(raw, NOW).collect()}
    assert set(purchases) == {"P1", "P2"}
    assert purchases["P2"].quantity == 3
    assert purchases["P1"].purchase_timestamp == datetime(2025, 1, 1, 10, 0)
    profiles = bronze.bronze_customers(raw, NOW).collect()
    assert [(p.event_id, p.age, p.zip_code) for p in profiles] == [("C1", None, "01234")]
    reasons = {r.event_id: r.reason for r in bronze.quarantine_events(raw).collect()}
    assert reasons == {"E2": "bad_value", "E3": "type_mismatch", "E4": "unparseable_json",
                       "E5": "missing_customer_id", "E6": "bad_value"}
    routed = bronze.route_events(raw, NOW)
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert counts == {"stg_purchases": 2, "stg_customers": 1, "quarantine": 5}


def test_latest_profile_ties_and_nulls(spark):
    rows = [("CUST_1", "e1", datetime(2025, 1, 1), "premium"),
            ("CUST_1", "e2", datetime(2025, 1, 1), "regular"),
            ("CUST_1", "e0", None, "occasional"),
            ("CUST_2", "e3", None, "regular")]
    df = spark.createDataFrame(rows, "customer_id string, event_id string, last_profile_update timestamp_ntz, "
                                     "customer_segment string")
    got = {r.customer_id: r.customer_segment for r in gold.latest_profiles(df).collect()}
    assert got == {"CUST_1": "regular", "CUST_2": "regular"}


def test_new_rows_keeps_batch_duplicates_and_skips_loaded(spark):
    source = spark.createDataFrame([("k1", 1), ("k1", 2), ("k2", 3)], "event_id string, v int")
    target = spark.createDataFrame([("k2",)], "event_id string")
    assert sorted(r.v for r in gold.new_rows(source, target, "event_id").collect()) == [1, 2]
    assert gold.new_rows(source, source, "event_id").count() == 0


CHANGE_SCHEMA = "change_id bigint, customer_id string, change_type string, changed_at timestamp_ntz, " \
                "customer_type string"
STATUS_SCHEMA = "customer_id string, customer_type string, is_active_in_generator boolean, " \
                "last_activity_date timestamp_ntz, churn_date timestamp_ntz, created_at timestamp_ntz, " \
                "updated_at timestamp_ntz"


def test_fingerprint_ignores_order_and_bookkeeping(spark):
    rows = [("premium", 0.15, NOW), ("regular", 0.6, NOW)]
    a = spark.createDataFrame(rows, "segment_name string, weight double, updated_at timestamp_ntz")
    b = spark.createDataFrame([(r[0], r[1], datetime(2020, 1, 1)) for r in reversed(rows)],
                              "segment_name string, weight double, updated_at timestamp_ntz")
    c = spark.createDataFrame([("premium", 0.16, NOW), ("regular", 0.6, NOW)],
                              "segment_name string, weight double, updated_at timestamp_ntz")
    fa, fb, fc = (audit.fingerprint(x, "customer_segments").first() for x in (a, b, c))
    assert fa.checksum == fb.checksum and fa.snapshot == fb.snapshot
    assert fa.checksum != fc.checksum
    assert json.loads(fa.snapshot) == [{"segment_name": "premium", "weight": 0.15},
                                       {"segment_name": "regular", "weight": 0.6}]


def test_compare_runs_unknown_id_and_null_checksum(spark):
    cols = ["run_id", "run_timestamp"] + [f"{t}_checksum" for t in
                                          ("customer_segments", "product_categories", "generation_parameters")]
    runs = spark.createDataFrame([("r1", datetime(2025, 1, 1), "a", "b", None),
                                  ("r2", datetime(2025, 2, 1), "a", "c", "d")],
                                 "run_id string, run_timestamp timestamp_ntz, customer_segments_checksum string, "
                                 "product_categories_checksum string, generation_parameters_checksum string")
    assert runs.columns == cols
    assert audit.compare_runs(runs, "r1", "nope").count() == 0
    got = {r.component: (r.status, r.details) for r in audit.compare_runs(runs, "r1", "r2").collect()}
    assert got["Customer Segments"] == ("UNCHANGED", "No changes detected")
    assert got["Product Categories"] == ("CHANGED", "Checksum changed: b → c")
    assert got["Generation Parameters"] == ("CHANGED", None)
    assert got["Run Info"][1] == "Run 1: 2025-01-01 00:00:00.000000 | Run 2: 2025-02-01 00:00:00.000000"


def test_typed_parameters(spark):
    rows = [("n1", '"20000"', "NUMBER"), ("n2", '" 14.5 "', "NUMBER"), ("n3", "41", "NUMBER"),
            ("n4", '"x"', "NUMBER"), ("b1", '"Yes"', "BOOLEAN"), ("b2", "1", "BOOLEAN"), ("b3", '"FALSE"', "BOOLEAN"),
            ("a1", '["a", "b"]', "ARRAY"), ("a2", "[0.08, 0.12]", "array"), ("o1", '{"k": 1, "j": [2]}', "OBJECT"),
            ("s1", '"nightly"', "STRING")]
    df = spark.createDataFrame(rows, "parameter_name string, parameter_value string, parameter_type string")
    got = {r.parameter_name: r for r in config.typed_parameters(df).collect()}
    assert (got["n1"].number_value, got["n2"].number_value, got["n3"].number_value) == (20000.0, 14.5, 41.0)
    assert got["n4"].number_value is None
    assert (got["b1"].boolean_value, got["b2"].boolean_value, got["b3"].boolean_value) == (True, True, False)
    assert got["a1"].array_value == ["a", "b"] and got["a1"].string_value is None
    assert got["a2"].array_value is None and got["a2"].string_value == "[0.08, 0.12]"
    assert json.loads(got["o1"].object_value) == {"k": 1, "j": [2]}
    assert got["s1"].string_value == "nightly"


def test_lateness_bands(spark):
    t = datetime(2025, 1, 1)
    rows = [("x", t, datetime(2024, 12, 31)), ("x", t, datetime(2025, 1, 1, 0, 59)),
            ("x", t, datetime(2025, 1, 1, 1)), ("x", t, datetime(2025, 1, 8)), ("x", t, None),
            ("x", t, datetime(2025, 3, 1))]
    df = spark.createDataFrame(rows, "event_type string, timestamp timestamp_ntz, created_at timestamp_ntz")
    got = {r.band: (r.events, r.max_lateness_seconds) for r in events.late_arrival_report(df).collect()}
    assert got == {"negative": (1, -86400), "<1h": (1, 3540), "1h-1d": (1, 3600), "7d-30d": (1, 604800),
                   "unknown": (1, None), ">30d": (1, 59 * 86400)}


def test_config_validation_counts(spark):
    cats = spark.createDataFrame([("a", "[1, 12]", 0.1, 0.1), ("a", "[2]", 0.1, 0.1), ("b", "[13]", 0.1, 0.1),
                                  ("c", "[1,", 0.1, 0.1), (None, "[1]", 0.1, 0.1), ("d", "[ 1,2 ,12 ]", None, 0.1),
                                  ("e", "[ 1,2 ,12 ]", 0.2, 0.1)],
                                 "category_name string, seasonal_peak_months string, margin_rate double, "
                                 "return_rate double")
    checked = config.check_config_table(cats, "product_categories")
    assert checked.where(F.col("reason").isNull()).count() == 2
    assert checked.where(F.col("reason").isNotNull()).count() == 5


def test_config_report_keeps_headers_of_empty_tables(spark, data_root):
    import os
    from tillroll.sources.tables import read_config
    tables = read_config(spark, os.path.join(data_root, "sf0.001"))
    tables["warehouses"] = tables["warehouses"].where(F.lit(False))
    report = config.config_report(tables).collect()
    assert any(r.section == "Warehouses" and r.value is None for r in report)
    assert not any(r.section == "WAREHOUSE" for r in report)
