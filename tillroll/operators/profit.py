"""What customers earn after discounts, expected returns and the cost of winning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.marketing import credit_sales


def first_channels(sales: DataFrame, touches: DataFrame) -> DataFrame:
    """The channel credited with each customer's earliest sale, if any."""
    first = sales.groupBy("customer_id").agg(F.min("purchase_timestamp").alias("purchase_timestamp"))
    return credit_sales(first, touches).where("channel IS NOT NULL").select("customer_id", "channel")


def customer_profits(purchases: DataFrame, categories: DataFrame, won_by: DataFrame, channels: DataFrame,
                     usual_margin: float = 0.4) -> DataFrame:
    """Net revenue, margin, expected returns, acquisition cost and profit per customer.

    Purchases that are equal in every column count once. Categories that are
    not configured have the ``usual_margin`` and no returns of their own.
    """
    rates = categories.groupBy(F.col("category_name").alias("product_category")).agg(
        F.max("margin_rate").alias("margin_rate"), F.max("return_rate").alias("return_rate"))
    costs = channels.groupBy(F.col("channel_name").alias("channel")).agg(F.max("cost_per_acquisition").alias("cost"))
    none = F.lit(0.0)
    net = F.coalesce("subtotal", none) - F.coalesce("discount_amount", none)
    sold = purchases.distinct().join(rates, "product_category", "left").withColumn("net_revenue", net) \
        .withColumn("margin", net * F.coalesce("margin_rate", F.lit(usual_margin))) \
        .withColumn("returned", F.col("margin") * F.coalesce("return_probability", "return_rate", none))
    earned = sold.groupBy("customer_id").agg(F.sum("net_revenue").alias("net_revenue"), F.sum("margin").alias("margin"),
                                             F.sum("returned").alias("expected_returns"))
    return earned.join(won_by.join(costs, "channel").select("customer_id", "cost"), "customer_id", "left") \
        .withColumn("acquisition_cost", F.coalesce("cost", none)).drop("cost") \
        .withColumn("profit", F.col("margin") - F.col("expected_returns") - F.col("acquisition_cost"))


def in_ranges(profits: DataFrame) -> DataFrame:
    """The rows dealt into numbered ranges of falling profit. Write the result before it is read twice."""
    return profits.repartitionByRange(F.desc("profit")).withColumn("_range", F.spark_partition_id())


def with_profit_share(ranged: DataFrame) -> DataFrame:
    """Adds the share of all profit that comes from customers with at least this customer's.

    Each range is summed up by itself, on top of the sums of the ranges before it.
    """
    sums = ranged.groupBy("_range").agg(F.sum("profit").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_before"),
                          F.sum("_sum").over(every).alias("_all"))
    reached = F.col("_before") + F.sum("profit").over(Window.partitionBy("_range").orderBy(F.desc("profit")))
    return ranged.join(offsets, "_range").withColumn(
        "profit_share", F.when(F.col("_all") != 0, reached / F.col("_all"))).drop("_range", "_before", "_all")
