"""Reports over the raw event log: delivery duplicates, id reuse, lateness,
freshness, recent activity and layer sizes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.times import micros_between, ntz
from tillroll.operators import bronze

EVENT_KEY = ["event_id", "event_type", "timestamp", "raw_data"]


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per distinct delivered event, with its earliest ingest time,
    number of deliveries, and whether its id is also used by another event.

    Running it on its own output changes nothing: an existing
    ``delivery_count`` column is summed rather than recounted.
    """
    deliveries = (F.sum("delivery_count") if "delivery_count" in raw.columns
                  else F.count(F.lit(1)))
    # Deliveries are combined inside tasks first, so an id that very many rows
    # share costs one row per version and task.
    distinct = raw.groupBy(*EVENT_KEY).agg(
        F.min("created_at").alias("created_at"),
        deliveries.cast("bigint").alias("delivery_count"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("event_id"))
    return distinct.select(*EVENT_KEY, "created_at", "delivery_count",
                           (versions > 1).alias("id_reused"))


def event_id_collisions(raw: DataFrame) -> DataFrame:
    """Event ids carried by two or more different events.

    Versions are told apart by a SHA-256 digest of the payload text, taken
    before the shuffle so no payload text moves; deliveries of a version are
    combined inside tasks before that.
    """
    slim = raw.select("event_id", "event_type", "timestamp", "created_at",
                      F.sha2("raw_data", 256).alias("_digest"))
    per_version = slim.groupBy("event_id", "event_type", "timestamp", "_digest").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"))
    per_id = per_version.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("deliveries"),
        F.min("_first").alias("first_created"),
        F.max("_last").alias("last_created"))
    return per_id.where(F.col("versions") >= 2)


# Lateness bands: label and exclusive upper bound in seconds.
LATENESS_BANDS = [("<1h", 3600), ("1h-1d", 86400), ("1d-7d", 7 * 86400), ("7d-30d", 30 * 86400)]


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Events per type and lateness band (ingest time minus event time)."""
    late = micros_between(F.col("timestamp"), F.col("created_at"))
    band = F.when(F.col("created_at").isNull(), "unknown").when(late < 0, "negative")
    for label, upper in LATENESS_BANDS:
        band = band.when(late < upper * 1_000_000, label)
    band = band.otherwise(">30d")
    seconds = F.floor(late.cast("decimal(20,0)") / F.lit(1_000_000)).cast("bigint")
    return (raw.select("event_type", band.alias("band"), seconds.alias("_late_s"))
               .groupBy("event_type", "band")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.max("_late_s").alias("max_lateness_seconds")))


def data_freshness(raw: DataFrame) -> DataFrame:
    """The latest ingest time in the raw table."""
    return raw.agg(F.max("created_at").alias("last_update"))


# Metric names and descriptions of the stacked history report.
HISTORY_METRICS = {
    "Daily Events": "Number of events per day",
    "Weekly Revenue": "Total revenue per week",
    "New Customers": "Unique customers per day",
}


def historical_patterns(raw: DataFrame, as_of: date, days: int = 30,
                        profile_type: str = "customer_profile_update") -> DataFrame:
    """Daily event counts, weekly purchase revenue and daily distinct profile
    customers since midnight ``days`` before ``as_of``, stacked as one table.

    When the raw table is laid out by ``event_date``, the same bound is also
    applied to that column so whole partitions are skipped.
    """
    start = datetime.combine(as_of - timedelta(days=days), datetime.min.time())
    recent = raw.where(F.col("timestamp") >= ntz(start))
    if "event_date" in raw.columns:
        recent = recent.where(F.col("event_date") >= F.lit(start.date()))
    day = F.date_format(F.to_date("timestamp"), "yyyy-MM-dd")
    week = F.date_format(F.trunc(F.to_date("timestamp"), "week"), "yyyy-MM-dd")
    is_purchase = F.col("event_type") == "purchase"
    is_profile = F.col("event_type") == profile_type
    doc = F.when(is_purchase | is_profile, F.try_parse_json(F.col("raw_data")))
    # One pass: each recent row contributes to every metric it belongs to.
    entries = F.array(
        F.struct(F.lit("Daily Events").alias("metric"), day.alias("time_period"),
                 F.lit(None).cast("double").alias("_total"), F.lit(None).cast("string").alias("_customer")),
        F.when(is_purchase, F.struct(
            F.lit("Weekly Revenue").alias("metric"), week.alias("time_period"),
            F.try_variant_get(doc, "$.data.pricing.final_total", "double").alias("_total"),
            F.lit(None).cast("string").alias("_customer"))),
        F.when(is_profile, F.struct(
            F.lit("New Customers").alias("metric"), day.alias("time_period"),
            F.lit(None).cast("double").alias("_total"),
            F.try_variant_get(doc, "$.customer_id", "string").alias("_customer"))))
    rows = recent.select(F.inline(F.filter(entries, lambda e: e.isNotNull())))
    agg = rows.groupBy("metric", "time_period").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_total").alias("_sum"),
        F.count_distinct("_customer").alias("_distinct"))
    metric = F.col("metric")
    value = (F.when(metric == "Daily Events", F.col("_n").cast("double"))
              .when(metric == "Weekly Revenue", F.col("_sum"))
              .otherwise(F.col("_distinct").cast("double")))
    descriptions = F.create_map(*[F.lit(x) for kv in HISTORY_METRICS.items() for x in kv])
    return (agg.select("metric", "time_period", value.alias("value"),
                       F.element_at(descriptions, metric).alias("description"))
               .orderBy("metric", "time_period"))


# Layer, table name and the column of ``layer_counts`` holding its size.
LAYER_TABLES = [
    ("Raw", "RAW_RETAIL_EVENTS", "raw"),
    ("Bronze", "STG_CUSTOMERS", "stg_customers"),
    ("Bronze", "STG_PURCHASES", "stg_purchases"),
    ("Gold", "DIM_CUSTOMERS", "dim_customers"),
    ("Gold", "FCT_SALES", "fct_sales"),
]


def layer_counts(raw: DataFrame) -> DataFrame:
    """Sizes of raw, both bronze tables and both gold tables after one
    refresh of empty targets, from a single pass over the raw table.

    The dimension has one row per distinct profile customer and the fact one
    row per bronze purchase, so neither needs to be built to be counted.
    """
    rows = bronze.classify_events(raw)
    is_customer = F.col("bronze_route") == bronze.CUSTOMERS
    counts = rows.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(is_customer).alias("stg_customers"),
        F.count_if(F.col("bronze_route") == bronze.PURCHASES).alias("stg_purchases"),
        F.count_distinct(F.when(is_customer, F.col("customer_id"))).alias("dim_customers"))
    return counts.select("raw", "stg_customers", "stg_purchases", "dim_customers",
                         F.col("stg_purchases").alias("fct_sales"))


def layer_summary(counts: DataFrame) -> DataFrame:
    """Five (layer, table_name, record_count) rows from a one-row count table."""
    entries = F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                 F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("record_count"))
                        for layer, name, col in LAYER_TABLES])
    return counts.select(F.inline(entries)).orderBy("layer", "table_name")


def table_counts(tables: dict[tuple[str, str], DataFrame], spark: SparkSession) -> DataFrame:
    """(layer, table_name, record_count) for already written tables."""
    rows = [(layer, name, df.count()) for (layer, name), df in tables.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, record_count bigint") \
        .orderBy("layer", "table_name")


QUARANTINE_REASONS = ["unparseable_json", "type_mismatch", "missing_customer_id", "bad_value"]


def data_quality_summary(raw: DataFrame) -> DataFrame:
    """Per envelope event type: raw rows, rows loaded into each bronze table,
    and quarantined rows in total and per reason, from one pass."""
    rows = bronze.classify_events(raw)
    reason = F.col("reason")
    return rows.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("bronze_route") == bronze.CUSTOMERS).alias("loaded_customers"),
        F.count_if(F.col("bronze_route") == bronze.PURCHASES).alias("loaded_purchases"),
        F.count_if(reason.isNotNull()).alias("quarantined"),
        *[F.count_if(reason == r).alias(r) for r in QUARANTINE_REASONS])
