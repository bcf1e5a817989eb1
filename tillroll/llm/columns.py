"""Small helpers for columns, samples and batches that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold, from 0 to ``folds`` - 1, that a document's id assigns it to: the same in every run and table."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def replace_columns(df: DataFrame, added: dict[str, Column]) -> DataFrame:
    """``df`` with the columns ``added``; an input column whose name differs at most in case is replaced."""
    names = {name.lower() for name in added}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def even_shares(counts: dict[str, int], total: int, least: int = 20) -> dict[str, float]:
    """The share of each group's rows to sample: as many of each group, and all rows of those that have fewer.

    The sample has about ``total`` rows, or ``least`` of each group if those are more.
    """
    left, each = float(total), float(least)
    for i, n in enumerate(sorted(counts.values())):
        each = max(least, left / (len(counts) - i))
        left -= min(n, each)
    return {group: min(1.0, each / n) for group, n in counts.items()}


@contextmanager
def small_batches(spark: SparkSession, size: str = "8MB") -> Iterator[None]:
    """Hands rows to Python in batches of at most about ``size`` in all jobs that start inside.

    Whole texts are wide rows; at the usual batch size each task holds several
    copies of tens of megabytes, in Spark and in Python.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
