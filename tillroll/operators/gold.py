"""Bronze to the gold star schema: customer dimension and sales fact.

Both gold tables are insert-only: a refresh appends rows whose key is not yet
in the target and never updates existing rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import bands
from tillroll.functions.times import ntz

DIM_COLUMNS = [
    "customer_id", "customer_segment", "age", "age_group", "annual_income", "income_bracket",
    "state", "city", "primary_category", "communication_channel", "price_sensitivity",
    "total_orders", "total_spent", "avg_order_value", "first_purchase_date", "last_purchase_date",
    "customer_tenure_days", "annual_purchase_frequency", "preferred_sales_channel",
    "preferred_payment_method", "value_segment", "engagement_level", "churn_probability",
    "lifetime_value", "loyalty_tier", "digital_adoption_level", "updated_at",
]

FACT_COLUMNS = [
    "event_id", "customer_id", "order_id", "product_id", "product_category", "brand",
    "purchase_timestamp", "purchase_date", "purchase_year", "purchase_quarter", "purchase_month",
    "quantity", "unit_price", "final_total", "discount_amount", "estimated_gross_margin",
    "sales_channel", "customer_segment", "is_repeat_customer", "high_value_order", "revenue_tier",
    "updated_at",
]

# Share of the unit price kept as gross margin in the fact.
GROSS_MARGIN_RATE = 0.4


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The newest row per ``key``: greatest ``order`` columns, NULLs lowest.

    Implemented as a ``max`` over a struct led by the ordering columns rather
    than a window, so each task keeps only its best row per key before the
    shuffle. A key holding a large share of all rows (one very active
    customer) then costs one row per input partition, not one sorted
    partition of its own. The remaining columns complete the struct, making
    the pick deterministic even for rows tied on every ordering column.
    """
    others = [c for c in df.columns if c != key and c not in order]
    ordering: list[Column] = []
    for c in order:
        ordering += [F.col(c).isNotNull(), F.col(c)]
    best = F.max(F.struct(*[x.alias(f"_o{i}") for i, x in enumerate(ordering)],
                          *[F.col(c) for c in order + others])).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]) \
                 .select(*df.columns)


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Each customer's latest profile: greatest update time, then event id."""
    return latest_per_key(profiles, "customer_id", ["last_profile_update", "event_id"])


def dim_customers(latest: DataFrame, now: datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dimension rows from latest profiles (one per customer); ``keep`` names
    extra input columns to carry along unchanged."""
    stamp = ntz(now)
    no_time = F.lit(None).cast("timestamp_ntz")
    return latest.select(
        "customer_id", "customer_segment", "age",
        bands.age_group(F.col("age")).alias("age_group"),
        "annual_income",
        bands.income_bracket(F.col("annual_income")).alias("income_bracket"),
        "state", "city", "primary_category", "communication_channel", "price_sensitivity",
        "total_orders",
        (F.col("total_orders") * F.col("avg_order_value")).alias("total_spent"),
        "avg_order_value",
        no_time.alias("first_purchase_date"),
        no_time.alias("last_purchase_date"),
        F.coalesce(F.col("days_since_last_purchase"), F.lit(0).cast("bigint")).alias("customer_tenure_days"),
        F.lit(0.0).alias("annual_purchase_frequency"),
        F.lit("web").alias("preferred_sales_channel"),
        F.lit("credit_card").alias("preferred_payment_method"),
        bands.value_segment(F.col("avg_order_value")).alias("value_segment"),
        bands.engagement_level(F.col("days_since_last_purchase")).alias("engagement_level"),
        "churn_probability", "lifetime_value",
        bands.loyalty_tier(F.col("total_orders")).alias("loyalty_tier"),
        F.lit("Digital Adopter").alias("digital_adoption_level"),
        stamp.alias("updated_at"),
        *keep,
    )


def fct_sales(purchases: DataFrame, now: datetime) -> DataFrame:
    """Fact rows from bronze purchases, one per purchase row."""
    stamp = ntz(now)
    day = F.to_date(F.col("purchase_timestamp"))
    return purchases.select(
        "event_id", "customer_id", "order_id", "product_id", "product_category", "brand",
        "purchase_timestamp",
        day.alias("purchase_date"),
        F.year(day).cast("bigint").alias("purchase_year"),
        F.quarter(day).cast("bigint").alias("purchase_quarter"),
        F.month(day).cast("bigint").alias("purchase_month"),
        "quantity", "unit_price", "final_total", "discount_amount",
        (F.col("unit_price") * F.lit(GROSS_MARGIN_RATE) * F.col("quantity")).alias("estimated_gross_margin"),
        "sales_channel", "customer_segment", "is_repeat_customer",
        bands.high_value_order(F.col("final_total")).alias("high_value_order"),
        bands.revenue_tier(F.col("final_total")).alias("revenue_tier"),
        stamp.alias("updated_at"),
    )


def new_rows(source: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``source`` whose ``key`` is not in ``target`` (insert-only load).

    Duplicated keys inside ``source`` all survive; keys are never NULL in the
    gold tables, so the anti join agrees with ``NOT IN``.
    """
    if target is None:
        return source
    return source.join(target.select(key), on=key, how="left_anti")


def refresh_dim(profiles: DataFrame, target: DataFrame | None, now: datetime) -> DataFrame:
    """Dimension rows to append: latest profile of each customer not yet loaded."""
    candidates = latest_profiles(profiles)
    return dim_customers(new_rows(candidates, target, "customer_id"), now)


def refresh_fct(purchases: DataFrame, target: DataFrame | None, now: datetime) -> DataFrame:
    """Fact rows to append: purchases whose event id is not yet loaded."""
    return fct_sales(new_rows(purchases, target, "event_id"), now)
