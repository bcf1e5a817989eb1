"""Removing lines that many sites share.

Every line is counted by how many distinct sites, and how many distinct texts,
it stands in. HyperLogLog sketches give both counts in one aggregation that
combines inside each task; lines whose estimate is too near the threshold to
tell are counted exactly. A line that only comes with exact copies of one text
stands in one text and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import replace_columns
from tillroll.session import fresh_folder
from tillroll.sources.tables import read_table

LINE = ["line_a", "line_b"]


def _line_keys(line: Column) -> list[Column]:
    """Two hashes that together stand for the line, regardless of case and white space around it."""
    plain = F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))
    return [F.xxhash64(plain).alias("line_a"), F.xxhash64(F.lit(1), plain).alias("line_b")]


def _lines(docs: DataFrame, text: str, site: str, key: str) -> DataFrame:
    """One row per line that holds more than white space, with its place in the text."""
    split = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.xxhash64(text).alias("content"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("at", "line"))
    return split.where(F.col("line").rlike(r"\S")).select("key", "site", "content", "at", *_line_keys(F.col("line")))


def shared_lines(lines: DataFrame, min_sites: int, precision: int = 10) -> DataFrame:
    """The lines that stand in at least ``min_sites`` distinct sites and as many distinct texts."""
    spark = lines.sparkSession
    margin = 4 * 1.04 / 2 ** (precision / 2)
    folder = fresh_folder(spark, "line-spread")
    spread = lines.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("content", precision)).alias("texts"))
    least = F.least("sites", "texts")
    spread.where(least >= min_sites * (1 - margin)) \
        .select(*LINE, (least >= min_sites * (1 + margin)).alias("sure")).write.parquet(folder)
    candidates = spark.read.parquet(folder)
    near = lines.join(candidates.where("NOT sure"), LINE, "left_semi")

    def exact(column: str) -> DataFrame:
        return near.groupBy(*LINE, column).agg(F.lit(1).alias("one")) \
            .groupBy(*LINE).agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select(*LINE)

    return candidates.where("sure").select(*LINE).unionByName(exact("site").join(exact("content"), LINE))


def remove_shared_lines(docs: DataFrame, text: str = "text", site: str = "source", key: str = "doc_id",
                        min_sites: int = 8) -> DataFrame:
    """``docs`` without the lines that stand in ``min_sites`` or more sites; ``lines_removed`` counts them.

    Lines are the parts between line breaks, compared without regard to case
    and white space; blank lines always stay. A null text stays null. Rows
    without a site share one site. Rows equal in ``key`` and text are treated
    alike. A column named ``lines_removed`` is replaced.
    """
    spark = docs.sparkSession
    lines = _lines(docs, text, site, key)
    folder = fresh_folder(spark, "shared-lines")
    shared_lines(lines, min_sites).write.parquet(folder)
    found = lines.join(spark.read.parquet(folder), LINE, "left_semi") \
        .groupBy(F.col("key").alias("__key"), F.col("content").alias("__content")) \
        .agg(F.collect_set("at").alias("__at"))
    joined = docs.withColumn("__hash", F.xxhash64(text)).join(
        found, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__hash") == F.col("__content")), "left")
    kept = F.filter(F.split(F.col(text), "\n", -1), lambda line, i: ~F.array_contains("__at", i))
    cleaned = {text: F.when(F.col("__at").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
               "lines_removed": F.coalesce(F.size("__at"), F.lit(0))}
    return replace_columns(joined, cleaned).drop("__hash", "__key", "__content", "__at")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that many sources share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("doc_id", "source", "lines_removed", "text")
