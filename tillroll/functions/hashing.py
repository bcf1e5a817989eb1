"""Repeatable pseudo-random numbers from column values.

``rand(seed)`` depends on how rows are partitioned; these do not. The uniform
of a row is read from the first 32 bits of an MD5 of the seed, a field name
and the row's key, so the same key always draws the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_uniform(key: Column, seed: int, field: str = "") -> Column:
    """A number in (0, 1) fixed by ``seed``, ``field`` and ``key``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (head + F.lit(0.5)) / F.lit(2.0 ** 32)
