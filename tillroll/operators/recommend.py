"""Product recommendations from latent factors of customers and products."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = 33  # monotonically_increasing_id keeps the partition above this bit


def numbered(values: DataFrame, column: str, number: str, folder: str) -> DataFrame:
    """Distinct ``values`` with whole numbers from 0 in sorted order, as a table written to ``folder``."""
    ordered = values.repartitionByRange(column).sortWithinPartitions(column)
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = values.sparkSession.read.parquet(folder)
    part = F.shiftright("_place", PARTITION)
    sizes = sorted((row["part"], row["count"]) for row in placed.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for key, size in sizes:
        starts.append((key, total - (key << PARTITION)))
        total += size
    table = values.sparkSession.createDataFrame(starts, "_part bigint, _shift bigint")
    return placed.join(table, part == F.col("_part")).select(
        column, (F.col("_place") + F.col("_shift")).cast("int").alias(number))


def fit_factors(bought: DataFrame, rank: int = 8, regularisation: float = 0.2, rounds: int = 8, seed: int = 42) -> ALSModel:
    """Factors of ``customer`` and ``product`` numbers, by alternating least squares over who bought what."""
    return ALS(userCol="customer", itemCol="product", ratingCol="bought", implicitPrefs=True, rank=rank, alpha=1.0,
               regParam=regularisation, maxIter=rounds, seed=seed).fit(bought.withColumn("bought", F.lit(1.0)))


def recommend(model: ALSModel, bought: DataFrame, k: int = 10) -> DataFrame:
    """Each customer's ``k`` best products among those not bought, by falling ``score``.

    A customer of ``n`` products needs the best ``n + k`` to be sure of ``k``
    new ones. Customers are therefore asked for in classes by ``n``, each twice
    as wide as the one before, and never for a fixed number.
    """
    sizes = bought.groupBy("customer").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size"))
    found = None
    for row in sizes.select("size").distinct().orderBy("size").collect():  # a few dozen at most
        best = model.recommendForUserSubset(sizes.where(F.col("size") == row["size"]).select("customer"), (1 << row["size"]) + k) \
            .select("customer", F.inline("recommendations"))
        found = best if found is None else found.unionByName(best)
    if found is None:
        return bought.select("customer", F.lit(0).alias("position"), "product", F.lit(0.0).alias("score"))
    new = found.join(bought, ["customer", "product"], "left_anti").withColumn("score", F.round("rating", 4).cast("double"))
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    return new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k) \
        .select("customer", F.col("position").cast("bigint").alias("position"), "product", "score")
