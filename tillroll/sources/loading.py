"""Typed, validated table loads: required columns, length limits, defaults.

A load splits its input into accepted rows, cast to the declared types with
defaults filled, and rejected rows carrying the first failing column as
reason. Parquet does not enforce NOT NULL or string lengths, so the checks
are explicit column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    required: bool = False
    max_chars: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    columns: list[ColumnSpec] = field(default_factory=list)


# The review table: id and category up to 50 characters, text up to 5000.
REVIEWS = TableSpec([
    ColumnSpec("review_id", "string", required=True, max_chars=50),
    ColumnSpec("review_date", "date", required=True),
    ColumnSpec("rating", "bigint", required=True),
    ColumnSpec("review_category", "string", required=True, max_chars=50),
    ColumnSpec("review_text", "string", required=True, max_chars=5000),
    ColumnSpec("helpful_count", "bigint", default=0),
    ColumnSpec("verified_purchase", "boolean", default=False),
])


def rejection_reason(spec: TableSpec) -> Column:
    """The first failing column of a row (NULL or too long), else NULL."""
    reason: Column | None = None
    for c in spec.columns:
        bad = F.lit(False)
        if c.required:
            bad = bad | F.col(c.name).isNull()
        if c.max_chars is not None:
            bad = bad | F.coalesce(F.char_length(F.col(c.name)) > c.max_chars, F.lit(False))
        if c.required or c.max_chars is not None:
            reason = F.when(bad, F.lit(c.name)) if reason is None else reason.when(bad, F.lit(c.name))
    return reason if reason is not None else F.lit(None).cast("string")


def check_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with a ``reason`` column (NULL for rows that load)."""
    return df.withColumn("reason", rejection_reason(spec))


def accepted_rows(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted rows in the declared types with defaults filled."""
    cols = []
    for c in spec.columns:
        value = F.col(c.name).cast(c.type)
        if c.default is not None:
            value = F.coalesce(value, F.lit(c.default).cast(c.type))
        cols.append(value.alias(c.name))
    return checked.where(F.col("reason").isNull()).select(*cols)


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def load_table(df: DataFrame, spec: TableSpec, path: str | None = None,
               quarantine_path: str | None = None) -> DataFrame:
    """Accepted rows of ``df``; appended to ``path`` and the rejects with
    their reason to ``quarantine_path`` when given."""
    checked = check_rows(df, spec)
    accepted = accepted_rows(checked, spec)
    if path is not None:
        accepted.write.mode("append").parquet(path)
    if quarantine_path is not None:
        rejected_rows(checked).write.mode("append").parquet(quarantine_path)
    return accepted


def load_reviews(reviews: DataFrame) -> DataFrame:
    """Accepted review rows (no writes)."""
    return accepted_rows(check_rows(reviews, REVIEWS), REVIEWS)
