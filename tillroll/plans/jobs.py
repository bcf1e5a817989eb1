"""Ready-made jobs over a data folder: each takes ``(spark, root)``.

``root`` holds one Parquet dataset per table (``raw_events``,
``customer_status``, ``status_changes``, ``reviews``, ``generation_runs``,
``image_catalog`` and the six configuration tables). Report jobs derive the
bronze and gold tables from the raw event log in the same plan, so Catalyst
prunes every payload field a report does not need; jobs whose purpose is to
write tables (landing, bronze, gold, audit, streams) write below the shared
checkpoint folder and return what they wrote, read back.

Processing time and report date are fixed at ``REPORT_CLOCK`` so that reruns
give the same rows; pass another ``now`` to the operators for live runs.
"""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import ntz
from tillroll.operators import (affinity, assign, audit, bronze, churn, classifier, closing, clusters, config, customers, elasticity,
                                events, files, forecast, gold, history, lifetime, marketing, profit, recommend, reviews, sales, sentiment, status, stock)
from tillroll.plans import refresh, replay
from tillroll.session import fresh_folder
from tillroll.sources import landing, loading
from tillroll.sources.tables import CONFIG_TABLES, read_config, read_table, spread, table_path
from tillroll.streaming import refresh as stream_refresh
from tillroll.streaming import sources as streaming_sources
from tillroll.streaming import state as stream_state

REPORT_CLOCK = datetime(2026, 1, 1)
REPORT_DATE = date(2026, 1, 1)


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event log, spread over the cluster before payloads are parsed."""
    return spread(read_table(spark, root, "raw_events"))


def bronze_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    return bronze.bronze_customers(raw_events(spark, root), REPORT_CLOCK)


def bronze_purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    return bronze.bronze_purchases(raw_events(spark, root), REPORT_CLOCK)


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact of one refresh over the raw log."""
    return gold.refresh_fct(bronze_purchase_rows(spark, root), None, REPORT_CLOCK)


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension of one refresh over the raw log."""
    return gold.refresh_dim(bronze_customer_rows(spark, root), None, REPORT_CLOCK)


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back, for steps that read it more than once."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


# Sales reports -------------------------------------------------------------

def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.segment_revenue(sales_fact(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales(sales_fact(spark, root))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_daily_customers(sales_fact(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_performance(sales_fact(spark, root))


def revenue_pivot(spark: SparkSession, root: str) -> DataFrame:
    segments = read_table(spark, root, "customer_segments")
    # The configuration table is small and fixed in size; its names become
    # columns, highest configured order value first.
    names = [r.segment_name for r in segments.where(F.col("segment_name").isNotNull())
             .orderBy(F.col("avg_order_value").desc_nulls_last(), "segment_name")
             .select("segment_name").collect()]
    return sales.revenue_pivot(sales_fact(spark, root), names)


def most_recent_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.most_recent_sales(sales_fact(spark, root), k=10)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_totals(sales_fact(spark, root), REPORT_DATE)


def running_customer_stats(spark: SparkSession, root: str) -> DataFrame:
    fct = sales_fact(spark, root).select("event_id", "customer_id", "purchase_timestamp", "final_total")
    return sales.running_customer_stats(_kept(fct, "customer-sales"))


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_value_quantiles(sales_fact(spark, root))


def product_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_top_sellers(sales_fact(spark, root), k=10)


def calendar_factors(spark: SparkSession, root: str) -> DataFrame:
    return sales.calendar_factors(sales_fact(spark, root), read_table(spark, root, "product_categories"))


def monthly_segment_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_segment_category_revenue(
        sales_fact(spark, root), read_table(spark, root, "product_categories"))


def channel_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sales.channel_mix_monthly(bronze_purchase_rows(spark, root))


def warehouse_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return sales.warehouse_daily_load(bronze_purchase_rows(spark, root),
                                      read_table(spark, root, "warehouses"))


def discount_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return sales.discount_rate_by_segment(sales_fact(spark, root))


def repeat_purchase_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sales.repeat_purchase_rate_monthly(sales_fact(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sales.cohort_retention(sales_fact(spark, root))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_summary(bronze_purchase_rows(spark, root))


# Raw event log --------------------------------------------------------------

def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    return events.dedupe_events(raw_events(spark, root))


def event_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return events.event_id_collisions(raw_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return events.late_arrival_report(read_table(spark, root, "raw_events"))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    return events.data_freshness(read_table(spark, root, "raw_events"))


def historical_patterns(spark: SparkSession, root: str) -> DataFrame:
    return events.historical_patterns(read_table(spark, root, "raw_events"), REPORT_DATE, days=30)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.data_quality_summary(raw_events(spark, root))


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.layer_summary(events.layer_counts(raw_events(spark, root)))


def land_events(spark: SparkSession, root: str) -> DataFrame:
    """Lands every raw document in a new envelope table and reads it back."""
    out = fresh_folder(spark, "landing")
    return landing.land_events(raw_events(spark, root).select("raw_data"), f"{out}/raw_events",
                               f"{out}/quarantine", REPORT_CLOCK)


def _write_bronze(spark: SparkSession, root: str) -> str:
    out = fresh_folder(spark, "bronze")
    refresh.write_bronze(raw_events(spark, root), out, REPORT_CLOCK)
    return out


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    """Writes bronze (both tables and quarantine) in one pass; returns stg_customers."""
    return refresh.read_bronze(spark, _write_bronze(spark, root), bronze.CUSTOMERS)


def bronze_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Writes bronze (both tables and quarantine) in one pass; returns stg_purchases."""
    return refresh.read_bronze(spark, _write_bronze(spark, root), bronze.PURCHASES)


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined rows (with their raw payloads) to a new quarantine
    folder; returns their envelope and reason."""
    out = fresh_folder(spark, "quarantine")
    routed = bronze.route_events(raw_events(spark, root), REPORT_CLOCK)
    bronze.routed_table(routed, bronze.QUARANTINE).write.parquet(out)
    return spark.read.parquet(out).select(*bronze.QUARANTINE_COLUMNS)


def refresh_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes an empty dimension table from the raw log; returns the table."""
    layout = refresh.Layout(fresh_folder(spark, "gold"))
    refresh.append_dim(spark, bronze_customer_rows(spark, root), layout.dim, REPORT_CLOCK)
    return spark.read.parquet(layout.dim).select(*gold.DIM_COLUMNS)


def refresh_fct_sales(spark: SparkSession, root: str) -> DataFrame:
    """Refreshes an empty fact table from the raw log; returns the table."""
    layout = refresh.Layout(fresh_folder(spark, "gold"))
    refresh.append_fct(spark, bronze_purchase_rows(spark, root), layout.fct, REPORT_CLOCK)
    return refresh.read_fct(spark, layout.fct)


# Raw rows ingested before this instant form the first of two load batches.
BATCH_SPLIT = datetime(2025, 7, 1)


def _batches(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = F.col("created_at") < ntz(BATCH_SPLIT)
    return raw.where(first), raw.where(~F.coalesce(first, F.lit(False)))


def incremental_dim_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two successive dimension loads; each row tagged with the load that inserted it."""
    layout = refresh.Layout(fresh_folder(spark, "gold"))
    for number, part in enumerate(_batches(raw_events(spark, root)), start=1):
        profiles = bronze.bronze_customers(part, REPORT_CLOCK)
        refresh.append_dim(spark, profiles, layout.dim, REPORT_CLOCK,
                           extra={"batch": F.lit(number).cast("int")})
    return spark.read.parquet(layout.dim).select(
        "customer_id", "batch", "customer_segment", "total_orders", "avg_order_value",
        "churn_probability", "loyalty_tier")


def incremental_fct_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two successive fact loads; rows loaded and skipped per load."""
    layout = refresh.Layout(fresh_folder(spark, "gold"))
    rows = []
    for number, part in enumerate(_batches(raw_events(spark, root)), start=1):
        written = refresh.write_bronze(part, f"{layout.bronze}/load={number}", REPORT_CLOCK)
        purchases = bronze.routed_table(written, bronze.PURCHASES)
        counts = refresh.append_fct(spark, purchases, layout.fct, REPORT_CLOCK)
        rows.append((number, counts.loaded, counts.skipped))
    return spark.createDataFrame(rows, "batch int, rows_loaded bigint, rows_skipped bigint")


# Customers ------------------------------------------------------------------

def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_profile(customer_dimension(spark, root))


def id_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.id_cohorts(customer_dimension(spark, root))


def at_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.at_risk_customers(customer_dimension(spark, root), k=20)


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return customers.value_at_risk(customers.at_risk_customers(customer_dimension(spark, root), k=20))


def sample_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.sample_customers(customer_dimension(spark, root), n=100, seed=42)


def churn_score(spark: SparkSession, root: str) -> DataFrame:
    return customers.churn_score(customer_dimension(spark, root),
                                 read_table(spark, root, "customer_segments"))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_features(customer_dimension(spark, root))


def customer_lookup(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lookup(bronze_customer_rows(spark, root),
                                     read_table(spark, root, "customer_status"))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.active_customers(bronze_customer_rows(spark, root),
                                      read_table(spark, root, "customer_status"), segment="premium")


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Profiles and purchase totals come from one parse and one aggregation
    of the raw log (``bronze.customer_rollup``)."""
    rollup = bronze.rollup_profiles(bronze.customer_rollup(raw_events(spark, root)), REPORT_CLOCK)
    dim = gold.dim_customers(rollup, REPORT_CLOCK, keep=("_orders", "_spend", "_last"))
    return customers.customer_360(dim, read_table(spark, root, "customer_segments"), None,
                                  read_table(spark, root, "customer_status"))


# Status ---------------------------------------------------------------------

def upsert_customer_status(spark: SparkSession, root: str) -> DataFrame:
    """Merges the change log and writes the result as a new status version."""
    merged = status.upsert_status(read_table(spark, root, "customer_status"),
                                  read_table(spark, root, "status_changes"), REPORT_CLOCK)
    out = fresh_folder(spark, "customer_status")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def classify_customer_type(spark: SparkSession, root: str) -> DataFrame:
    return status.classify_customer_type(read_table(spark, root, "customer_status"))


def lifecycle_counts(spark: SparkSession, root: str) -> DataFrame:
    return status.lifecycle_counts(read_table(spark, root, "customer_status"))


def active_as_of(spark: SparkSession, root: str) -> DataFrame:
    return status.active_as_of(read_table(spark, root, "customer_status"),
                               date(2023, 1, 1), date(2025, 12, 1))


# Configuration and audit -----------------------------------------------------

def typed_parameters(spark: SparkSession, root: str) -> DataFrame:
    return config.typed_parameters(read_table(spark, root, "generation_parameters"))


def config_report(spark: SparkSession, root: str) -> DataFrame:
    return config.config_report(read_config(spark, root))


def update_segment_config(spark: SparkSession, root: str) -> DataFrame:
    """Sets premium's order value to 200 and writes the table as a new version."""
    edited = config.update_segment_value(read_table(spark, root, "customer_segments"),
                                         "premium", 200.0, REPORT_CLOCK)
    out = fresh_folder(spark, "customer_segments")
    edited.write.parquet(out)
    return spark.read.parquet(out)


def validate_config_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validates the six tables, writing loaded and rejected rows per table."""
    tables = read_config(spark, root)
    out = fresh_folder(spark, "config")
    for name in CONFIG_TABLES:
        checked = config.check_config_table(tables[name], name)
        checked.where(F.col("reason").isNull()).drop("reason") \
            .write.parquet(f"{out}/{name}")
        checked.where(F.col("reason").isNotNull()) \
            .write.parquet(f"{out}/quarantine/{name}")
    return config.validate_config_tables(tables)


def table_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return audit.table_fingerprints(read_config(spark, root))


def audit_generation_run(spark: SparkSession, root: str) -> DataFrame:
    """Audits a run whose landed events are the raw table; appends and reads back."""
    request = audit.RunRequest("run-0001", REPORT_CLOCK, 10, 25, 0, 0)
    outcome = audit.run_timed(lambda: raw_events(spark, root).count())
    row = audit.audit_row(spark, request, outcome, audit.table_fingerprints(read_config(spark, root)),
                          REPORT_CLOCK)
    out = fresh_folder(spark, "generation_runs")
    audit.append_audit(row, out)
    return spark.read.parquet(out)


def _run_bounds(runs: DataFrame) -> tuple[str | None, str | None]:
    order = F.struct("run_timestamp", "run_id")
    r = runs.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    return (r.lo.run_id if r.lo else None, r.hi.run_id if r.hi else None)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "generation_runs")
    first, last = _run_bounds(runs)
    return audit.compare_runs(runs, first, last)


def run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "generation_runs")
    _, last = _run_bounds(runs)
    return audit.run_snapshot(runs, last, "ALL")


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_history(read_table(spark, root, "generation_runs"), k=20)


# Reviews --------------------------------------------------------------------

def loaded_reviews(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_reviews(read_table(spark, root, "reviews"))


def load_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Loads reviews into a new table (rejects to quarantine) and reads it back."""
    out = fresh_folder(spark, "reviews")
    loading.load_table(read_table(spark, root, "reviews"), loading.REVIEWS,
                       f"{out}/reviews", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reviews")


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_summary(loaded_reviews(spark, root))


def review_rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_rating_by_category(loaded_reviews(spark, root))


def reprice_purchases(spark: SparkSession, root: str) -> DataFrame:
    return sales.reprice_purchases(bronze_purchase_rows(spark, root))


def trailing_history(spark: SparkSession, root: str) -> DataFrame:
    return sales.trailing_history(_kept(sales.daily_sales(sales_fact(spark, root)), "daily-sales"), days=1000)


# Files ----------------------------------------------------------------------

def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    return landing.file_catalog(read_table(spark, root, "image_catalog"), "*.jpg")


def image_duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    return files.duplicate_files(read_table(spark, root, "image_catalog"))


# Forecast, classifier, sentiment ---------------------------------------------

FORECAST_DAYS = 300


def forecast_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fits the trailing daily revenue series, keeps the model, forecasts 300 days."""
    history = trailing_history(spark, root)
    model_path = f"{fresh_folder(spark, 'forecast_model')}"
    forecast.fit_forecast(history, "purchase_date", "revenue").write.parquet(model_path)
    return forecast.forecast_from_model(spark.read.parquet(model_path), FORECAST_DAYS, level=0.95)


CATEGORY_FORECAST_DAYS = 90


def forecast_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per product category, forecast 90 days past each
    category's last sale with a 95% band; one model per category, fitted in
    parallel, kept for reuse."""
    fct = sales_fact(spark, root).where(F.col("purchase_date").isNotNull()
                                        & F.col("product_category").isNotNull())
    daily = fct.groupBy("product_category", "purchase_date").agg(
        F.coalesce(F.sum("final_total"), F.lit(0.0)).alias("revenue"))
    model_path = fresh_folder(spark, "category_forecast_model")
    forecast.fit_forecast(daily, "purchase_date", "revenue", keys=("product_category",)).write.parquet(model_path)
    return forecast.forecast_from_model(spark.read.parquet(model_path), CATEGORY_FORECAST_DAYS, level=0.95,
                                        keys=("product_category",))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_summary(forecast_daily_revenue(spark, root))


def _segment_model(spark: SparkSession, root: str):
    features = _kept(customers.customer_features(customer_dimension(spark, root)), "customer-features")
    train, holdout = classifier.split_holdout(features, 0.2, seed=42)
    return classifier.train_classifier(train, seed=42), features, holdout


def train_segment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Trains on 80% of customers, saves the model and holdout metrics,
    and returns the holdout predictions."""
    model, _, holdout = _segment_model(spark, root)
    out = fresh_folder(spark, "segment_classifier")
    model.write().overwrite().save(f"{out}/model")
    predictions = classifier.holdout_predictions(model, holdout)
    predictions.write.parquet(f"{out}/holdout")
    scored = spark.read.parquet(f"{out}/holdout")
    classifier.classifier_metrics(scored).write.parquet(f"{out}/metrics")
    return scored


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    return classifier.classifier_metrics(train_segment_classifier(spark, root))


def classifier_summary(spark: SparkSession, root: str) -> DataFrame:
    return classifier.classifier_summary(train_segment_classifier(spark, root))


def predict_segments(spark: SparkSession, root: str) -> DataFrame:
    model, features, _ = _segment_model(spark, root)
    return classifier.predict_segments(model, features)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return classifier.prediction_accuracy(predict_segments(spark, root))


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.review_sentiment(loaded_reviews(spark, root))


# Streams ----------------------------------------------------------------------

RAW_COLUMNS = ["event_id", "event_type", "timestamp", "raw_data", "created_at"]


def _raw_stream(spark: SparkSession, root: str) -> DataFrame:
    return streaming_sources.table_stream(spark, table_path(root, "raw_events"))


def _route_counts(table: DataFrame, names: list[str]) -> DataFrame:
    counts = table.agg(*[F.count_if(F.col("route") == n).alias(n) for n in names])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(n).cast("bigint").alias("rows")) for n in names])))


def stream_new_events(spark: SparkSession, root: str) -> DataFrame:
    """Delivers the raw table as a stream (until caught up); returns what was delivered."""
    layout = stream_refresh.StreamLayout(fresh_folder(spark, "stream"))
    stream_refresh.deliver_events(_raw_stream(spark, root), layout, available_now=True).awaitTermination()
    return stream_refresh.read_delivered(spark, layout, RAW_COLUMNS)


def stream_raw_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Streams the raw table into both bronze tables; returns their row counts."""
    layout = stream_refresh.StreamLayout(fresh_folder(spark, "stream"))
    stream_refresh.stream_to_bronze(_raw_stream(spark, root), layout, available_now=True).awaitTermination()
    return _route_counts(spark.read.parquet(layout.bronze), [bronze.CUSTOMERS, bronze.PURCHASES])


def stream_raw_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Runs the streaming refresh on demand until caught up; returns gold row counts."""
    layout = stream_refresh.StreamLayout(fresh_folder(spark, "stream"))
    stream_refresh.stream_to_gold(_raw_stream(spark, root), layout, available_now=True).awaitTermination()
    dim, fct = stream_refresh.read_gold(spark, layout)
    return (dim.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("dim_customers").alias("table_name"), "rows")
               .unionByName(fct.agg(F.count(F.lit(1)).alias("rows"))
                               .select(F.lit("fct_sales").alias("table_name"), "rows")))


def stream_status_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merges the change log into the status table as a stream; returns the result."""
    out = fresh_folder(spark, "status_stream")
    base = read_table(spark, root, "customer_status")
    changes = streaming_sources.table_stream(spark, table_path(root, "status_changes"))
    stream_state.stream_status_merge(changes, base, f"{out}/updates", f"{out}/_checkpoint",
                                     clock=lambda: REPORT_CLOCK).awaitTermination()
    return stream_state.current_status(spark, base, f"{out}/updates")


def stream_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Keeps per-customer purchase state from the raw stream; returns it."""
    out = fresh_folder(spark, "customer_state")
    base = read_table(spark, root, "customer_status")
    stream_state.stream_customer_state(_raw_stream(spark, root), base, f"{out}/state", f"{out}/status",
                                       f"{out}/_checkpoint", clock=lambda: REPORT_CLOCK).awaitTermination()
    return stream_state.current_customer_state(spark, f"{out}/state")



# Featured categories ---------------------------------------------------------------

def weighted_assign(spark: SparkSession, root: str) -> DataFrame:
    """A featured product category for each customer and month; categories in
    their peak season are twice as likely."""
    peaks = config.peak_months(F.col("seasonal_peak_months"))
    months = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(12).cast("bigint"))).alias("month")
    weights = read_table(spark, root, "product_categories") \
        .select("category_name", peaks.alias("peaks"), months) \
        .select("month", "category_name",
                F.when(F.array_contains("peaks", F.col("month")), 2.0).otherwise(1.0).alias("weight"))
    people = customer_dimension(spark, root).select("customer_id", months)
    return assign.weighted_assign(people, weights, "month", ["customer_id", "month"], 42, label="category_name") \
        .select("customer_id", "month", "category_name")


# Marketing, stock and customer behaviour ----------------------------------------------

BEHAVIOUR_CUTOFF = datetime(2025, 7, 1)


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue, new customers and acquisition cost of each marketing campaign."""
    touches = _kept(marketing.marketing_touches(raw_events(spark, root)), "touches")
    return marketing.campaign_attribution(sales_fact(spark, root), touches, read_table(spark, root, "marketing_channels"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's profile versions with their periods, loaded in two batches."""
    stored = None
    for part in _batches(raw_events(spark, root)):
        stored = _kept(history.merge_instants(stored, bronze.bronze_customers(part, REPORT_CLOCK)), "profile-instants")
    return history.customer_history(stored)


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Stock per warehouse and product, and for how many days it lasts."""
    return stock.stock_cover(stock.stock_counts(raw_events(spark, root)), bronze_purchase_rows(spark, root), REPORT_CLOCK)


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Loads repaired events into a new bronze dataset and reports what became of each."""
    repairs = read_table(spark, root, "event_repairs")
    quarantined = bronze.quarantine_events(raw_events(spark, root))
    judged = _kept(replay.judge_repairs(repairs, quarantined), "judged-repairs")
    replay.apply_repairs(spark, repairs, judged, fresh_folder(spark, "replayed-bronze"), REPORT_CLOCK)
    return judged


def train_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves the churn model; returns every customer's churn probability."""
    examples = _kept(churn.churn_examples(sales_fact(spark, root), BEHAVIOUR_CUTOFF), "churn-examples")
    if examples.where("NOT held_out").isEmpty():
        return examples.select("customer_id", "held_out", "churned", F.lit(0.5).alias("churn_probability"))
    model = churn.fit_churn(examples)
    model.write().save(fresh_folder(spark, "churn-model"))
    return churn.score_churn(model, examples)


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer that the customer hasn't bought, learned from all customers' purchases."""
    sold = sales_fact(spark, root).where((F.col("purchase_timestamp") < ntz(BEHAVIOUR_CUTOFF)) & F.col("product_id").isNotNull())
    pairs = _kept(sold.select("customer_id", "product_id").distinct(), "bought")
    customer = recommend.numbered(pairs.select("customer_id").distinct(), "customer_id", "customer",
                                  fresh_folder(spark, "customer-numbers"))
    product = recommend.numbered(pairs.select("product_id").distinct(), "product_id", "product",
                                 fresh_folder(spark, "product-numbers"))
    bought = _kept(pairs.join(customer, "customer_id").join(product, "product_id").select("customer", "product"), "bought-numbers")
    if bought.isEmpty():
        return pairs.select("customer_id", F.lit(1).cast("bigint").alias("position"), "product_id", F.lit(0.0).alias("score"))
    best = recommend.recommend(recommend.fit_factors(bought), bought)
    return best.join(customer, "customer").join(product, "product").select("customer_id", "position", "product_id", "score")


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How units sold respond to the price paid, per product category."""
    return elasticity.price_elasticity(_kept(elasticity.panel_months(sales_fact(spark, root)), "panel-months"))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products that the same customers buy, as rules with confidence and lift."""
    return affinity.product_affinity(_kept(sales_fact(spark, root).select("customer_id", "product_id"), "baskets"))


def monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Sales per month of the books, where late ones count in the next open month; loaded in two batches."""
    ledger, booked = fresh_folder(spark, "booked-sales"), None
    for number, part in enumerate(_batches(raw_events(spark, root)), start=1):
        closing.book_sales(bronze.purchase_documents(part, closing.SALE_FIELDS), booked) \
            .write.parquet(f"{ledger}/load={number}")
        booked = spark.read.parquet(ledger)
    return _kept(closing.monthly_close(booked), "monthly-close")


def customer_profitability(spark: SparkSession, root: str) -> DataFrame:
    """What each customer earns, and the share of all profit that the best customers bring."""
    purchases = _kept(bronze_purchase_rows(spark, root), "purchases")
    touches = marketing.marketing_touches(raw_events(spark, root))
    won_by = profit.first_channels(gold.refresh_fct(purchases, None, REPORT_CLOCK), touches)
    profits = _kept(profit.customer_profits(purchases, read_table(spark, root, "product_categories"), won_by,
                                            read_table(spark, root, "marketing_channels")), "profits")
    return profit.with_profit_share(_kept(profit.in_ranges(profits), "profit-ranges"))


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves five groups of customers who buy alike; returns every customer's group."""
    totals = _kept(customer_totals(spark, root), "customer-totals")
    points = _kept(clusters.customer_points(totals), "customer-points")
    if points.isEmpty():
        return points.select("customer_id", *clusters.MEASURES, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    model = clusters.fit_clusters(_kept(clusters.point_cells(points), "customer-cells"))
    model.write().save(fresh_folder(spark, "customer-clusters"))
    return clusters.place_customers(model, points)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves the purchase model; returns each customer's outlook for the next 180 days."""
    histories = _kept(lifetime.purchase_histories(sales_fact(spark, root), BEHAVIOUR_CUTOFF.date()), "purchase-histories")
    model = lifetime.fit_purchases(histories)
    spark.createDataFrame([astuple(model)], "rate double, scale double, stop double, stay double") \
        .write.parquet(fresh_folder(spark, "purchase-model"))
    return lifetime.predict_value(histories, model)
