"""Deterministic hashing used for splits, shards and node buckets.

Every assignment made here is a pure function of a salt and a key, so it does
not change with partitioning, task retries or the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_BITS = 1 << 30


def unit_hash(salt: str, key: Column) -> Column:
    """A value in [0, 1) derived from ``salt`` and ``key`` (uniform over keys)."""
    h = F.pmod(F.xxhash64(F.lit(salt), key), F.lit(_UNIT_BITS))
    return h.cast("double") / F.lit(float(_UNIT_BITS))


def bucket_hash(salt: str, key: Column, buckets: int) -> Column:
    """An integer bucket in 0..buckets-1 derived from ``salt`` and ``key``."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(buckets)).cast("int")
