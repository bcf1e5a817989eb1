"""Monthly closing: sales that arrive after their month has closed are booked in the next open one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALE_FIELDS = ["purchase_timestamp", "product_category", "discount_amount", "tax_amount", "shipping_cost", "final_total"]


def _month(time: Column) -> Column:
    return F.trunc(F.to_date(time), "month")


def book_sales(documents: DataFrame, booked: DataFrame | None = None, grace_hours: int = 168) -> DataFrame:
    """New sales with their ``booking_month``.

    ``documents`` are deliveries of purchase documents with the columns
    ``raw_data``, ``created_at`` and ``SALE_FIELDS``; equal documents are one
    sale, which arrived with the first of them. Sales that ``booked`` holds
    are left out. A month closes ``grace_hours`` after its end, so a sale that
    arrives later than that goes to the month that was still open
    ``grace_hours`` before. Loads in order of arrival never reach a closed month.
    """
    sales = documents.select(F.sha2("raw_data", 256).alias("sale"), "created_at", F.struct(*SALE_FIELDS).alias("_sold")) \
        .groupBy("sale").agg(F.min("created_at").alias("_first"), F.max("_sold").alias("_sold")) \
        .select("sale", "_first", "_sold.*")
    arrival = F.coalesce("_first", "purchase_timestamp")
    sold = F.coalesce("purchase_timestamp", "_first")
    open_since = F.timestamp_add("HOUR", F.lit(-grace_hours), arrival)
    placed = sales.where(sold.isNotNull()).select(
        "sale", _month(sold).alias("sale_month"), F.greatest(_month(sold), _month(open_since)).alias("booking_month"),
        *SALE_FIELDS[1:])
    return placed if booked is None else placed.join(booked.select("sale"), "sale", "left_anti")


def monthly_close(booked: DataFrame) -> DataFrame:
    """Sums per booking month and category, and the part that was sold in earlier months."""
    def total(column: str) -> Column:
        return F.sum(F.coalesce(column, F.lit(0.0)))

    late = F.col("sale_month") < F.col("booking_month")
    return booked.groupBy("booking_month", "product_category").agg(
        F.count(F.lit(1)).alias("sales"), total("discount_amount").alias("discounts"), total("tax_amount").alias("tax"),
        total("shipping_cost").alias("shipping"), total("final_total").alias("revenue"), F.count_if(late).alias("late_sales"),
        F.sum(F.when(late, F.coalesce("final_total", F.lit(0.0))).otherwise(0.0)).alias("late_revenue"))
