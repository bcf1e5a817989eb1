"""A filter of fixed size for rows that can find a partner in a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def likely_members(members: DataFrame, key: str, bits: int = 26) -> Callable[[str], Column]:
    """A condition that holds for every key in ``members`` and for few others.

    It is a Bloom filter of ``2 ** bits`` bits (8 MB unless set otherwise),
    whatever the number of keys; with very many keys it lets more others
    through. Before a join of wide rows with a small part of their keys, it
    keeps the other rows from being moved.
    """
    spark = members.sparkSession
    places = F.explode(F.array(*[F.pmod(F.xxhash64(key, F.lit(i)), F.lit(1 << bits)) for i in range(3)]))
    words = members.select(places.alias("place")) \
        .groupBy(F.floor(F.col("place") / 32).cast("int").alias("word")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(place % 32 AS int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = spark.sparkContext.broadcast(table)

    def held(places: pd.DataFrame) -> pd.Series:
        values = places.to_numpy(np.int64)
        return pd.Series((shared.value[values >> 5] >> (values & 31).astype(np.uint32) & 1).all(axis=1))

    check = F.pandas_udf(held, "boolean")
    return lambda column: check(F.struct(*[
        F.pmod(F.xxhash64(column, F.lit(i)), F.lit(1 << bits)).alias(f"p{i}") for i in range(3)]))
