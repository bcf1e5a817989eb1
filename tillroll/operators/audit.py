"""Generation-run audit: configuration fingerprints, the audit row of a run,
and comparisons between runs.

A fingerprint is the table's rows as a JSON array in key order, without the
bookkeeping timestamps, and the MD5 of that text: the same rows in any order
give the same checksum, and any other change gives a different one.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.times import ntz
from tillroll.operators.config import CONFIG_SPECS

log = logging.getLogger(__name__)

BOOKKEEPING = ("created_at", "updated_at")

# Components a run snapshot can show, by display name (the lifecycle table is
# stored with the run but not shown).
SNAPSHOT_COMPONENTS = [
    ("Customer Segments", "customer_segments"),
    ("Product Categories", "product_categories"),
    ("Marketing Channels", "marketing_channels"),
    ("Warehouses", "warehouses"),
    ("Generation Parameters", "generation_parameters"),
]

# Components compared between two runs.
COMPARED_COMPONENTS = [
    ("Customer Segments", "customer_segments"),
    ("Product Categories", "product_categories"),
    ("Generation Parameters", "generation_parameters"),
]

RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def fingerprint(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_count, snapshot, checksum) of one configuration table.

    Configuration tables are small and fixed in size, so the snapshot is
    gathered as one sorted array.
    """
    key = CONFIG_SPECS[table][0] if table in CONFIG_SPECS else df.columns[0]
    cols = [c for c in df.columns if c not in BOOKKEEPING]
    rows = df.select(F.struct(F.col(key).alias("k"),
                              F.to_json(F.struct(*[F.col(c) for c in cols]),
                                        {"ignoreNullFields": "false"}).alias("j")).alias("r"))
    agg = rows.agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("r")).alias("rs"))
    snapshot = F.concat(F.lit("["), F.array_join(F.transform("rs", lambda r: r["j"]), ","), F.lit("]"))
    return agg.select(F.lit(table).alias("table_name"), "row_count",
                      snapshot.alias("snapshot"), F.md5(snapshot).alias("checksum"))


def table_digest(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_count, checksum) of a table of any size.

    Each row (bookkeeping timestamps left out) is hashed to 64 bits twice
    with different seeds; the hashes are summed, which is independent of row
    order and combines inside each task, so no row is gathered anywhere. The
    checksum is the MD5 of the count and both sums.
    """
    cols = [F.col(c) for c in df.columns if c not in BOOKKEEPING]
    row = F.to_json(F.struct(*cols))
    sums = df.select(F.xxhash64(row).cast("decimal(38,0)").alias("_a"),
                     F.hash(row).cast("decimal(38,0)").alias("_b")) \
             .agg(F.count(F.lit(1)).alias("row_count"), F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    text = F.concat_ws(":", F.col("row_count").cast("string"), F.coalesce(F.col("_a").cast("string"), F.lit("0")),
                       F.coalesce(F.col("_b").cast("string"), F.lit("0")))
    return sums.select(F.lit(table).alias("table_name"), "row_count", F.md5(text).alias("checksum"))


def table_fingerprints(config: dict[str, DataFrame]) -> DataFrame:
    """One fingerprint row per configuration table."""
    parts = [fingerprint(df, name) for name, df in config.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class RunRequest:
    """What a generation run was asked to produce."""

    run_id: str
    run_timestamp: datetime
    customer_events: int = 10
    purchase_events: int = 25
    marketing_events: int = 0
    supply_chain_events: int = 0


@dataclass(frozen=True)
class RunOutcome:
    events_generated: int | None
    execution_status: str
    error_message: str | None
    execution_time_seconds: float


def run_timed(work: Callable[[], int]) -> RunOutcome:
    """Runs ``work`` (returning the number of events produced) and records
    its outcome: SUCCESS, PARTIAL when nothing was produced, or FAILED."""
    start = time.monotonic()
    try:
        produced = int(work())
        status, error = ("SUCCESS" if produced > 0 else "PARTIAL"), None
    except Exception as exc:  # the failure itself is what gets audited
        produced, status, error = None, "FAILED", f"{type(exc).__name__}: {exc}"
    seconds = round(time.monotonic() - start, 3)
    return RunOutcome(produced, status, error, seconds)


def audit_row(spark: SparkSession, request: RunRequest, outcome: RunOutcome,
              fingerprints: DataFrame, now: datetime) -> DataFrame:
    """The one-row audit record of a run with its configuration fingerprints."""
    wide = fingerprints.agg(*[
        F.max(F.when(F.col("table_name") == t, F.col(part))).alias(f"{t}_{part}")
        for t in CONFIG_SPECS for part in ("snapshot", "checksum")])
    return wide.select(
        F.lit(request.run_id).alias("run_id"),
        ntz(request.run_timestamp).alias("run_timestamp"),
        F.lit(request.customer_events).cast("bigint").alias("customer_events_requested"),
        F.lit(request.purchase_events).cast("bigint").alias("purchase_events_requested"),
        F.lit(request.marketing_events).cast("bigint").alias("marketing_events_requested"),
        F.lit(request.supply_chain_events).cast("bigint").alias("supply_chain_events_requested"),
        F.lit(outcome.events_generated).cast("bigint").alias("events_generated"),
        F.lit(outcome.execution_status).alias("execution_status"),
        F.lit(outcome.error_message).cast("string").alias("error_message"),
        F.lit(outcome.execution_time_seconds).cast("double").alias("execution_time_seconds"),
        *[F.col(f"{t}_{part}") for t in CONFIG_SPECS for part in ("snapshot", "checksum")],
        ntz(now).alias("created_at"))


def append_audit(row: DataFrame, path: str) -> bool:
    """Appends the audit row; a failure is logged and never raised."""
    try:
        row.write.mode("append").parquet(path)
        return True
    except Exception:
        log.exception("could not write the audit row to %s", path)
        return False


def compare_runs(audit: DataFrame, id1: str, id2: str) -> DataFrame:
    """Run times, then CHANGED or UNCHANGED for segments, categories and
    parameters between two runs; no rows when either id is unknown."""
    pair = audit.where(F.col("run_id").isin(id1, id2))
    picks = [F.count_if(F.col("run_id") == id1).alias("_has1"),
             F.count_if(F.col("run_id") == id2).alias("_has2"),
             F.max(F.when(F.col("run_id") == id1, F.col("run_timestamp"))).alias("_t1"),
             F.max(F.when(F.col("run_id") == id2, F.col("run_timestamp"))).alias("_t2")]
    for _, t in COMPARED_COMPONENTS:
        picks += [F.max(F.when(F.col("run_id") == id1, F.col(f"{t}_checksum"))).alias(f"_{t}_1"),
                  F.max(F.when(F.col("run_id") == id2, F.col(f"{t}_checksum"))).alias(f"_{t}_2")]
    both = pair.agg(*picks).where((F.col("_has1") > 0) & (F.col("_has2") > 0))
    info = F.concat(F.lit("Run 1: "), F.date_format("_t1", RUN_TIME_FORMAT),
                    F.lit(" | Run 2: "), F.date_format("_t2", RUN_TIME_FORMAT))
    rows = [F.struct(F.lit("Run Info").alias("component"), F.lit("INFO").alias("status"),
                     info.alias("details"))]
    for label, t in COMPARED_COMPONENTS:
        c1, c2 = F.col(f"_{t}_1"), F.col(f"_{t}_2")
        same = c1.isNotNull() & c2.isNotNull() & (c1 == c2)
        details = F.when(same, F.lit("No changes detected")).when(
            c1.isNotNull() & c2.isNotNull(), F.concat(F.lit("Checksum changed: "), c1, F.lit(" → "), c2))
        rows.append(F.struct(F.lit(label).alias("component"),
                             F.when(same, "UNCHANGED").otherwise("CHANGED").alias("status"),
                             details.alias("details")))
    return both.select(F.inline(F.array(*rows)))


def run_snapshot(audit: DataFrame, run_id: str, component: str = "ALL") -> DataFrame:
    """Stored configuration snapshots of one run, all or one component
    (named as its table in upper case, e.g. ``WAREHOUSES``)."""
    entries = [(label, t) for label, t in SNAPSHOT_COMPONENTS
               if component == "ALL" or component == t.upper()]
    if not entries:
        return audit.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("component_name"),
            F.lit(None).cast("string").alias("data_snapshot"))
    rows = F.array(*[F.struct(F.lit(label).alias("component_name"),
                              F.col(f"{t}_snapshot").alias("data_snapshot")) for label, t in entries])
    return audit.where(F.col("run_id") == run_id).select(F.inline(rows))


def audit_history(audit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest runs, newest first, each flagging which configuration
    checksums differ from the run just before it.

    Only the ``k + 1`` latest runs are needed (the oldest of them supplies the
    previous checksums), and they come from a distributed top-k, so the audit
    log can grow without limit.
    """
    recent = audit.orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc()).limit(k + 1)
    w = Window.orderBy("run_timestamp", "run_id")
    flags = []
    for t in CONFIG_SPECS:
        prev = F.lag(f"{t}_checksum").over(w)
        has_prev = F.lag("run_id").over(w).isNotNull()
        cur = F.col(f"{t}_checksum")
        changed = F.when(~has_prev, F.lit(None).cast("boolean")).otherwise(
            F.when(cur.isNull() | prev.isNull(), F.lit(True)).otherwise(cur != prev))
        flags.append(changed.alias(f"{t}_changed"))
    ranked = recent.select("run_id", "run_timestamp", "execution_status", "events_generated",
                           "execution_time_seconds", *flags,
                           F.row_number().over(Window.orderBy(F.col("run_timestamp").desc(),
                                                              F.col("run_id").desc())).alias("_pos"))
    return ranked.where(F.col("_pos") <= k).drop("_pos") \
                 .orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc())
