"""Reading the named tables of a data folder.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads select the
columns a job needs by name, so the scan prunes everything else and filters
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONFIG_TABLES = (
    "customer_segments",
    "product_categories",
    "marketing_channels",
    "warehouses",
    "generation_parameters",
    "customer_lifecycle",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_config(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six configuration tables by name."""
    return {name: read_table(spark, root, name) for name in CONFIG_TABLES}


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as ``spark.tillroll.scanPartitions`` says.

    A table stored as a few very large row groups is read by a few tasks, and
    heavy work on each row, such as parsing JSON payloads, would run on those
    few cores. Set the value for such tables; without it the scan's own
    partitions are kept and nothing is moved.
    """
    partitions = df.sparkSession.conf.get("spark.tillroll.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df
