"""Products that the same customers buy: frequent sets and the rules in them."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_affinity(sales: DataFrame, least: int = 5, one_in: int = 50) -> DataFrame:
    """One row per frequent set of products and product in it, with confidence and lift.

    A basket is the set of products that a customer ever bought. A set is
    frequent if at least ``least`` baskets and one in ``one_in`` hold all of
    it. Sets are found by parallel FP-growth: baskets are compressed into
    prefix trees by groups of products and never compared pairwise. Rules
    join the frequent sets with each other, so baskets are read once.
    """
    bought = sales.dropna(subset=["customer_id", "product_id"]).select("customer_id", "product_id").distinct()
    baskets = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("items"))
    total = bought.select("customer_id").distinct().count()
    enough = max(least, math.ceil(total / one_in))
    # The share is set half a basket low, so that rounding can't lose a set that has just enough.
    frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, (enough - 0.5) / max(total, 1)), minConfidence=1.0) \
        .fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    rules = frequent.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("product_id")) \
        .withColumn("rest", F.array_remove("items", F.col("product_id")))
    return rules.join(frequent.select(F.col("items").alias("rest"), F.col("freq").alias("with_rest")), "rest") \
        .join(frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("product_id"), F.col("freq").alias("alone")),
              "product_id") \
        .select(F.array_join("rest", ",").alias("bought_with"), "product_id", F.col("freq").alias("customers"),
                (F.col("freq") / F.col("with_rest")).alias("confidence"),
                (F.col("freq") / F.col("with_rest") * total / F.col("alone")).alias("lift"))
