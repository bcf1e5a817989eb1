"""Incremental reads of append-only tables as Structured Streaming sources.

The file source records which files it has consumed in the query's
checkpoint, so a stopped query resumes with exactly the files appended since;
each micro-batch is handed to ``foreachBatch`` sinks that overwrite a folder
named by the batch id, which makes a replayed batch replace its own earlier
output instead of adding to it. No watermark is set: late events are normal
and always accepted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``.

    ``path`` is a folder of Parquet files, or a single file (then its folder
    is watched for that file name). The schema is taken from the files'
    metadata unless given; nothing is inferred from the data.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"
