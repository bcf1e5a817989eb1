"""Marketing touches and the sales that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.payload import Field, PathReader, parse_object
from tillroll.functions.times import hours_since_epoch

TOUCH_FIELDS = [
    Field("event_type", "$.event_type"),
    Field("event_id", "$.event_id"),
    Field("customer_id", "$.customer_id"),
    Field("touched_at", "$.timestamp", "timestamp"),
    Field("channel", "$.data.channel"),
    Field("campaign_id", "$.data.campaign_id"),
    Field("action", "$.data.action"),
]
UNSUBSCRIBE = "unsubscribe"


def marketing_touches(raw: DataFrame) -> DataFrame:
    """One row per different marketing interaction with a time, a customer, a channel and a campaign."""
    reader = PathReader(TOUCH_FIELDS)
    read = reader.generate(raw.select("raw_data", parse_object(F.col("raw_data")).alias("_doc")), "_doc", keep=["raw_data"])
    touches = read.select("raw_data", *[reader.value(f).alias(f.name) for f in TOUCH_FIELDS])
    return touches.where("event_type = 'marketing_interaction'") \
        .dropna(subset=["touched_at", "customer_id", "channel", "campaign_id"]).distinct().drop("event_type")


def credit_sales(sales: DataFrame, touches: DataFrame, hours: int = 720) -> DataFrame:
    """``sales`` that have a time, with ``channel`` and ``campaign_id`` of the customer's latest touch.

    A touch counts from its own time until ``hours`` later, unless it is an
    unsubscription; of touches at one time the greatest event id, then the
    greatest document, counts. Sales without such a touch keep NULLs.

    Time is cut into blocks of ``hours``. A sale's touch lies in its own block
    or the one before, so each block gets the last touch of the one before and
    is then ordered by itself: sales and touches are never paired, and a very
    active customer is spread over as many tasks as there are blocks.
    """
    def block(time: str):
        return F.floor(hours_since_epoch(F.col(time)) / hours)

    touch = F.struct("touched_at", "event_id", "raw_data", "channel", "campaign_id")
    counted = touches.where(~F.equal_null("action", F.lit(UNSUBSCRIBE))) \
        .select("customer_id", block("touched_at").alias("_block"), touch.alias("_touch"))
    earlier = counted.groupBy("customer_id", "_block").agg(F.max("_touch").alias("_touch")) \
        .withColumn("_block", F.col("_block") + 1)
    timed = sales.where("purchase_timestamp IS NOT NULL").withColumn("_block", block("purchase_timestamp"))
    rows = timed.withColumn("_sale", F.lit(True)).unionByName(counted.unionByName(earlier), allowMissingColumns=True)
    order = Window.partitionBy("customer_id", "_block").orderBy(
        F.coalesce("purchase_timestamp", "_touch.touched_at"), F.col("_sale").isNotNull(), "_touch")
    latest = F.last("_touch", ignorenulls=True).over(order)
    recent = F.col("_latest.touched_at") >= F.timestamp_add("HOUR", F.lit(-hours), F.col("purchase_timestamp"))
    return rows.withColumn("_latest", latest).where("_sale").select(
        *sales.columns, *[F.when(recent, F.col(f"_latest.{c}")).alias(c) for c in ("channel", "campaign_id")])


def campaign_attribution(sales: DataFrame, touches: DataFrame, channels: DataFrame, hours: int = 720) -> DataFrame:
    """Per channel and campaign: touches, customers, unsubscriptions, credited sales and revenue, customers whose
    first sale is credited to it, and what their acquisition cost."""
    keys = ["channel", "campaign_id"]
    credited = credit_sales(sales.select("customer_id", "purchase_timestamp", "final_total"), touches, hours)
    per_customer = credited.groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.coalesce("final_total", F.lit(0.0))).alias("revenue"),
        F.min("purchase_timestamp").alias("first"))
    earliest = F.min("first").over(Window.partitionBy("customer_id"))
    results = per_customer.withColumn("is_new", F.col("first") == earliest).where("campaign_id IS NOT NULL") \
        .groupBy(*keys).agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
                            F.count_if("is_new").alias("new_customers"))
    campaigns = touches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("action") == UNSUBSCRIBE).alias("unsubscribes"))
    cost = channels.select(F.col("channel_name").alias("channel"), "cost_per_acquisition")
    new = F.coalesce("new_customers", F.lit(0))
    return campaigns.join(results, keys, "left").join(cost, "channel", "left").select(
        *keys, "touches", "customers", "unsubscribes", F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), new.alias("new_customers"),
        (new * F.col("cost_per_acquisition")).alias("acquisition_cost"))
