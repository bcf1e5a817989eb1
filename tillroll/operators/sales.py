"""Reports over the sales fact (and the bronze purchase rows it is built from).

All grouping is hash aggregation with map-side partial aggregation, so a
customer or day holding a large share of the rows is combined inside each
task before anything is shuffled. Configuration tables are small, so Spark
broadcasts them by their measured size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar
from tillroll.functions.times import hours_since_epoch


def _count() -> Column:
    return F.count(F.lit(1))


def segment_revenue(fct: DataFrame) -> DataFrame:
    """Transactions, mean order value and revenue per customer segment."""
    return fct.groupBy("customer_segment").agg(
        _count().alias("transactions"),
        F.avg("final_total").alias("avg_order_value"),
        F.sum("final_total").alias("total_revenue"),
    )


def daily_sales(fct: DataFrame) -> DataFrame:
    """Per purchase date: transactions, revenue, mean order, distinct buyers."""
    return (fct.groupBy("purchase_date").agg(
                _count().alias("transactions"),
                F.sum("final_total").alias("revenue"),
                F.avg("final_total").alias("avg_order_value"),
                F.count_distinct("customer_id").alias("unique_customers"))
               .orderBy(F.col("purchase_date").asc_nulls_last()))


def approx_daily_customers(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per purchase date (HyperLogLog++ sketches)."""
    return fct.groupBy("purchase_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))


def category_performance(fct: DataFrame) -> DataFrame:
    """Per segment and category: transactions, revenue and mean order value."""
    return (fct.groupBy("customer_segment", "product_category").agg(
                _count().alias("transactions"),
                F.sum("final_total").alias("total_revenue"),
                F.avg("final_total").alias("avg_order_value"))
               .orderBy(F.col("customer_segment").asc_nulls_last(),
                        F.col("total_revenue").desc_nulls_last(),
                        F.col("product_category").asc_nulls_last()))


def revenue_pivot(fct: DataFrame, segment_names: list[str]) -> DataFrame:
    """Category by segment revenue matrix; empty cells are 0.

    ``segment_names`` are the configured segments, one output column each;
    rows of any other segment count in no column.
    """
    cells = [F.coalesce(F.sum(F.when(F.col("customer_segment") == name, F.col("final_total"))),
                        F.lit(0.0)).alias(name)
             for name in segment_names]
    return fct.groupBy("product_category").agg(*cells)


def most_recent(df: DataFrame, time_col: str, key: str, k: int, columns: list[str]) -> DataFrame:
    """The ``k`` newest rows by ``time_col`` (NULL last), ties by ``key``.

    Runs as a distributed top-k (each task keeps its best k), then numbers
    the at most k surviving rows.
    """
    ordering = [F.col(time_col).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = df.orderBy(*ordering).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))
    return ranked.select("rank", *columns)


def most_recent_sales(fct: DataFrame, k: int = 10) -> DataFrame:
    return most_recent(fct, "purchase_timestamp", "event_id", k,
                       ["event_id", "customer_id", "purchase_timestamp", "product_category",
                        "final_total", "customer_segment"])


def customer_totals(fct: DataFrame, as_of: date) -> DataFrame:
    """Per customer: orders, spend, mean order, last purchase, days since."""
    spent = F.coalesce(F.sum("final_total"), F.lit(0.0))
    agg = fct.groupBy("customer_id").agg(
        _count().alias("total_orders"),
        spent.alias("total_spent"),
        F.max("purchase_timestamp").alias("last_purchase_date"))
    return agg.select(
        "customer_id", "total_orders", "total_spent",
        F.col("total_spent").alias("lifetime_value"),
        (F.col("total_spent") / F.col("total_orders")).alias("avg_order_value"),
        "last_purchase_date",
        F.datediff(F.lit(as_of), F.to_date("last_purchase_date")).cast("bigint")
         .alias("days_since_last_purchase"))


def running_customer_stats(fct: DataFrame) -> DataFrame:
    """Per sale: the customer's running order count and spend, and repeat flag.

    A customer's sales are ordered by time (NULL last), then event id. To
    keep a very active customer from becoming one huge sorted window, the
    history is cut into hourly buckets: bucket totals are aggregated first,
    their prefix sums come from a window over one row per bucket, and only
    the rows inside one bucket are ranked together.
    """
    bucket = hours_since_epoch(F.col("purchase_timestamp"))
    rows = fct.select("event_id", "customer_id", "purchase_timestamp", "final_total",
                      bucket.alias("_bucket"))
    totals = rows.groupBy("customer_id", "_bucket").agg(
        _count().alias("_n"), F.sum("final_total").alias("_s"))
    earlier = (Window.partitionBy("customer_id").orderBy(F.col("_bucket").asc_nulls_last())
                     .rowsBetween(Window.unboundedPreceding, -1))
    prefix = totals.select(
        "customer_id", "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior_n"),
        F.sum("_s").over(earlier).alias("_prior_s"))
    r, p = rows.alias("r"), prefix.alias("p")
    joined = r.join(p, on=[F.col("r.customer_id") == F.col("p.customer_id"),
                           F.col("r._bucket").eqNullSafe(F.col("p._bucket"))]) \
              .select("r.event_id", "r.customer_id", "r.purchase_timestamp", "r.final_total",
                      "p._prior_n", "p._prior_s")
    in_bucket = (Window.partitionBy("customer_id", hours_since_epoch(F.col("purchase_timestamp")))
                       .orderBy(F.col("purchase_timestamp").asc_nulls_last(),
                                F.col("event_id").asc_nulls_last()))
    position = F.row_number().over(in_bucket)
    spend_here = F.sum("final_total").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative_orders = (F.col("_prior_n") + position).cast("bigint")
    cumulative_spend = F.when(F.col("_prior_s").isNull() & spend_here.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce(F.col("_prior_s"), F.lit(0.0)) + F.coalesce(spend_here, F.lit(0.0)))
    return joined.select(
        "event_id", "customer_id", "purchase_timestamp",
        cumulative_orders.alias("cumulative_orders"),
        cumulative_spend.alias("cumulative_spend"),
        (cumulative_orders > 1).alias("is_repeat"))


def order_value_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per category."""
    q = F.percentile_approx("final_total", [0.5, 0.9, 0.99], accuracy)
    agg = (fct.where(F.col("final_total").isNotNull())
              .groupBy("product_category")
              .agg(_count().alias("n"), q.alias("_q")))
    return agg.select("product_category", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def product_top_sellers(fct: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue within each category."""
    per_product = (fct.where(F.col("product_id").isNotNull())
                      .groupBy("product_category", "product_id")
                      .agg(F.sum("quantity").alias("units"),
                           F.coalesce(F.sum("final_total"), F.lit(0.0)).alias("revenue")))
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc(),
                                                       F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(w))
                       .where(F.col("rank") <= k)
                       .select("product_category", F.col("rank").cast("int").alias("rank"),
                               "product_id", "units", "revenue"))


def calendar_factors(fct: DataFrame, categories: DataFrame) -> DataFrame:
    """Season class and price factor of the sale's category and month, plus
    weekday and growth factors of its date."""
    peaks = categories.select(
        F.col("category_name").alias("_category"),
        calendar.peak_months(F.col("seasonal_peak_months")).alias("_peaks"))
    joined = fct.join(peaks, fct.product_category == peaks._category, "left")
    season = calendar.season_class(F.month("purchase_date"), F.col("_peaks"))
    return joined.select(
        "event_id", "purchase_date", "product_category",
        season.alias("season_class"),
        calendar.season_price_factor(season).alias("price_factor"),
        calendar.weekday_factor(F.col("purchase_date")).alias("weekday_factor"),
        calendar.growth_factor(F.col("purchase_date")).alias("growth_factor"))


def monthly_segment_category_revenue(fct: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue per segment and category, with the month's season class."""
    monthly = (fct.where(F.col("purchase_date").isNotNull())
                  .groupBy(F.trunc("purchase_date", "month").alias("month"),
                           "customer_segment", "product_category")
                  .agg(_count().alias("transactions"), F.sum("final_total").alias("revenue")))
    peaks = categories.select(
        F.col("category_name").alias("_category"),
        calendar.peak_months(F.col("seasonal_peak_months")).alias("_peaks"))
    joined = monthly.join(peaks, monthly.product_category == peaks._category, "left")
    return joined.select("month", "customer_segment", "product_category", "transactions", "revenue",
                         calendar.season_class(F.month("month"), F.col("_peaks")).alias("season_class"))


def channel_mix_monthly(purchases: DataFrame) -> DataFrame:
    """Monthly sales per platform and device, with each pair's revenue share."""
    monthly = (purchases.where(F.col("purchase_timestamp").isNotNull())
                        .groupBy(F.trunc(F.to_date("purchase_timestamp"), "month").alias("month"),
                                 "sales_channel", "device_type")
                        .agg(_count().alias("transactions"), F.sum("final_total").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    share = F.when((month_total.isNull()) | (month_total == 0), F.lit(None).cast("double")) \
             .otherwise(F.col("revenue") / month_total)
    return monthly.select("month", "sales_channel", "device_type", "transactions", "revenue",
                          share.alias("revenue_share"))


def warehouse_daily_load(purchases: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units and distinct orders per warehouse and day against its capacity."""
    daily = (purchases.where(F.col("purchase_timestamp").isNotNull())
                      .groupBy(F.to_date("purchase_timestamp").alias("ship_date"), "warehouse_id")
                      .agg(F.sum("quantity").alias("units"),
                           F.count_distinct("order_id").alias("orders")))
    caps = warehouses.select(F.col("warehouse_id").alias("_wh"), "capacity")
    joined = daily.join(caps, daily.warehouse_id == caps._wh, "left")
    return joined.select("ship_date", "warehouse_id", "units", "orders", "capacity",
                         (F.col("units") / F.col("capacity")).alias("utilisation"))


def discount_rate_by_segment(fct: DataFrame) -> DataFrame:
    """How often and how deeply each segment is discounted."""
    gross = F.col("unit_price") * F.col("quantity")
    rate = F.when((F.col("discount_amount") > 0) & (gross > 0), F.col("discount_amount") / gross)
    agg = fct.groupBy("customer_segment").agg(
        _count().alias("transactions"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted"),
        F.avg(rate).alias("avg_discount_rate"))
    return agg.select("customer_segment", "transactions", "discounted",
                      (F.col("discounted") / F.col("transactions")).alias("discounted_share"),
                      "avg_discount_rate")


def _buyer_months(fct: DataFrame) -> DataFrame:
    """One row per (customer, month with a purchase), with the customer's first month."""
    months = (fct.where(F.col("purchase_date").isNotNull() & F.col("customer_id").isNotNull())
                 .select("customer_id", F.trunc("purchase_date", "month").alias("month"))
                 .distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return months.withColumn("first_month", first)


def repeat_purchase_rate_monthly(fct: DataFrame) -> DataFrame:
    """Per month: buyers, those who had bought in an earlier month, and the rate."""
    agg = _buyer_months(fct).groupBy("month").agg(
        _count().alias("buyers"),
        F.count_if(F.col("first_month") < F.col("month")).alias("repeat_buyers"))
    return agg.select("month", "buyers", "repeat_buyers",
                      (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"))


def cohort_retention(fct: DataFrame) -> DataFrame:
    """Buyers per first-purchase month cohort in each later month, and retention."""
    bm = _buyer_months(fct).select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("months_since"))
    cells = bm.groupBy("cohort_month", "months_since").agg(_count().alias("active_customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
            .over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", "active_customers",
                        size.alias("cohort_size"),
                        (F.col("active_customers") / size).alias("retention"))


def order_summary(purchases: DataFrame) -> DataFrame:
    """Purchase lines rolled up to orders; repeated deliveries count once."""
    content = [c for c in purchases.columns if c not in ("created_at", "updated_at")]
    lines = purchases.select(*content).distinct()
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count_distinct("customer_id").alias("customers"),
        _count().alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("final_total").alias("order_total"),
        F.count_distinct("product_category").alias("categories"),
        F.min("purchase_timestamp").alias("first_purchase_time"))


# Sales tax rate applied to the discounted subtotal (shipping is untaxed).
TAX_RATE = "0.08"


def _cents(x: Column) -> Column:
    return F.round(x, 2)


def reprice_purchases(purchases: DataFrame, tax_rate: str = TAX_RATE) -> DataFrame:
    """Recomputed subtotal, tax and total per purchase row, and whether the
    stated total disagrees by more than a cent.

    Arithmetic is decimal, rounding half up to cents: subtotal = price x
    quantity; tax = (subtotal - discount) x rate; total = subtotal - discount
    + tax + shipping. Missing discount or shipping counts as 0; missing price
    or quantity leaves all three NULL.
    """
    money = "decimal(20,6)"
    price = F.col("unit_price").cast(money)
    qty = F.col("quantity").cast("decimal(20,0)")
    discount = F.coalesce(F.col("discount_amount").cast(money), F.lit(0).cast(money))
    shipping = F.coalesce(F.col("shipping_cost").cast(money), F.lit(0).cast(money))
    known = price.isNotNull() & qty.isNotNull()
    subtotal = F.when(known, _cents(price * qty))
    taxed = (subtotal - discount).cast("decimal(20,6)")
    tax = F.when(known, _cents(taxed * F.lit(tax_rate).cast("decimal(6,4)")))
    total = F.when(known, _cents(subtotal - discount + tax + shipping))
    stated = F.col("final_total")
    mismatch = (total.isNull() | stated.isNull()
                | (F.abs(total - stated.cast(money)) > F.lit("0.01").cast("decimal(4,2)")))
    return purchases.select(
        "event_id", subtotal.cast("double").alias("subtotal"), tax.cast("double").alias("tax_amount"),
        total.cast("double").alias("final_total"), stated.alias("stated_final_total"),
        F.coalesce(mismatch, F.lit(True)).alias("mismatch"))


def trailing_history(daily: DataFrame, days: int = 1000) -> DataFrame:
    """The (purchase_date, revenue) series from ``days`` before its own last
    date onwards; rows without a date are dropped."""
    series = daily.where(F.col("purchase_date").isNotNull()).select("purchase_date", "revenue")
    last = series.agg(F.max("purchase_date")).scalar()
    return series.where(F.col("purchase_date") >= F.date_sub(last, days))
