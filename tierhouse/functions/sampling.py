"""Deterministic hash-based sampling by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BUCKETS = 1_000_000


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return whether a key is in the sample. Null keys are never sampled.

    The hash bucket depends only on the key and the seed, so the sample is consistent across tables
    without a join and stays stable across later loads.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(HASH_BUCKETS))
    return key.isNotNull() & (bucket < fraction * HASH_BUCKETS)
