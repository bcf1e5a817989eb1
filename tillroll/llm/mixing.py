"""Mixing sources to target weights by Poisson replication.

Each source has a rate: how often, on average, one of its documents should
appear in the mixture. A document's count is drawn by inverting the Poisson
distribution of that mean at a uniform number hashed from its key and a seed,
so it is the same in every run and under any partitioning. The document is
repeated that often and all copies are shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import replace_columns
from tillroll.session import fresh_folder
from tillroll.sources.tables import read_table

#: A mean above this is split into equal parts whose counts are added, which is the same distribution.
LARGEST_MEAN = 64


def uniform(seed: int, *keys: Column) -> Column:
    """A number between 0 and 1, both excluded, hashed from the seed and the keys."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def poisson_steps(mean: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... at this mean, as far as doubles tell them from 1."""
    none = F.exp(-mean)
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20)
    start = F.struct(none.alias("p"), F.array(none).alias("steps"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), last), start, add, lambda done: done["steps"])


def source_rates(docs: DataFrame, source: str = "source", weights: dict[str, float] | None = None,
                 flatten: float = 0.5, size: float = 1.0) -> DataFrame:
    """One row per source: its documents, target weight and repetition rate.

    ``weights`` gives target shares by source, in any unit; sources that it
    leaves out get none. Without it, a source's weight is its number of
    documents to the power ``flatten``. The mixture has on average ``size``
    times the documents of the input. Rows without a source form one of their own.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs").cast("double"), F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(value))).otherwise(weight)
    everything = Window.partitionBy()
    weighed = counts.withColumn("weight", weight)
    total = F.sum("weight").over(everything)
    return weighed.select(
        "source", "n_docs", F.when(total > 0, F.col("weight") / total).otherwise(0.0).alias("weight"),
        F.sum("n_docs").over(everything).alias("all_docs")) \
        .select("source", "n_docs", "weight", (F.col("weight") * size * F.col("all_docs") / F.col("n_docs")).alias("rate"))


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id",
                weights: dict[str, float] | None = None, flatten: float = 0.5, size: float = 1.0,
                seed: int = 20) -> DataFrame:
    """``docs`` repeated to the target weights, in random order, with each row's ``rate`` and ``copy`` (from 1).

    Weights are those of :func:`source_rates`. Rows that are equal in ``key``
    and source get equal counts. Columns named ``rate`` or ``copy`` are replaced.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "source-rates")
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1))
    source_rates(docs, source, weights, flatten, size).select(
        F.col("source").alias("__source"), F.col("rate").alias("__rate"), parts.alias("__parts"),
        poisson_steps(F.col("rate") / parts).alias("__steps")).write.parquet(folder)
    rates = spark.read.parquet(folder)
    drawn = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.col("__parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("__steps", lambda step: step < uniform(seed, F.col(key), part))))
    joined = docs.join(rates, F.col(source).eqNullSafe(F.col("__source")))
    copies = replace_columns(
        joined.withColumn("__n", drawn).where("__n > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n")))),
        {"rate": F.col("__rate"), "copy": F.col("__copy"),
         "__order": F.xxhash64(F.lit(seed + 1), F.col(key), F.col("__copy"))})
    return copies.repartition("__order").sortWithinPartitions("__order") \
        .drop("__order", "__source", "__rate", "__parts", "__steps", "__n", "__copy")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, root, "documents"))
