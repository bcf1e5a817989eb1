"""Connected components of a graph given as links, over any number of tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_folder

LINK = "a bigint, b bigint"


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vertex of these links, except the least of its component, with that least vertex."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        a, b = contract(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pd.DataFrame({"a": a, "b": b})


def components(links: DataFrame) -> DataFrame:
    """Each linked vertex with the least vertex that it is connected to: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Links are first contracted
    batch by batch. Then every vertex hands its least neighbour to its other
    neighbours, upwards and downwards in turn, until each is tied to one vertex
    alone, which is tied to no lesser one. Vertices with many links only need sums and
    joins that Spark can split.
    """
    spark = links.sparkSession
    links = links.repartition("a").mapInPandas(_contract, LINK)
    while True:
        folder = fresh_folder(spark, "components")
        links.distinct().write.parquet(folder)
        links = spark.read.schema(LINK).parquet(folder)
        rows, lower = links.agg(F.count("*"), F.count_distinct("a")).first()
        if rows == lower and links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        links = up.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least)
    ties = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ties.union(links.select("b", "b").distinct())
