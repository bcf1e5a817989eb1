"""Catalogs of receipt files: duplicate content detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose non-empty bytes also occur in another file.

    Content is reduced to its MD5 and length before anything is shuffled, so
    only digests move between tasks; copies are counted by aggregation (which
    combines inside each task first) and joined back on the digest.
    """
    digests = (files.where(F.length("content") > 0)
                    .select("path", F.md5("content").alias("content_md5"),
                            F.length("content").alias("_len")))
    groups = digests.groupBy("content_md5", "_len").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("_first"))
    dupes = groups.where(F.col("copies") >= 2)
    joined = digests.join(dupes, ["content_md5", "_len"])
    return joined.select("path", "content_md5", "copies", (F.col("path") == F.col("_first")).alias("is_first"))
