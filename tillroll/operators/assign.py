"""Random labels by weight, repeatable by seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.hashing import hashed_uniform


def weighted_assign(rows: DataFrame, weights: DataFrame, by: str, keys: list[str], seed: int,
                    label: str = "label", weight: str = "weight") -> DataFrame:
    """Gives each row one label of its ``by`` group, drawn by the group's weights.

    ``weights`` has one row per group and label. A row's draw depends on the
    seed and its ``keys`` only, so neither the order of rows nor other rows
    change it. Labels with a weight of zero or less are never drawn; a group
    without labels has none.
    """
    group = Window.partitionBy(by)
    up_to = group.orderBy(label).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = weights.where(F.col(weight) > 0).select(
        by, F.struct((F.sum(weight).over(up_to) / F.sum(weight).over(group)).alias("up_to"), F.col(label).alias("label"))
        .alias("step")).groupBy(by).agg(F.sort_array(F.collect_list("step")).alias("_steps"))
    drawn = hashed_uniform(F.concat_ws(":", *keys), seed, label)
    above = F.filter("_steps", lambda step: step["up_to"] > F.col("_drawn"))
    return rows.withColumn("_drawn", drawn).join(table, by, "left") \
        .withColumn(label, F.coalesce(F.get(above, F.lit(0))["label"], F.element_at("_steps", -1)["label"])) \
        .drop("_drawn", "_steps")
