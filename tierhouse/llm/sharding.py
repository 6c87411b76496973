"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over a prime number of slots, and shards claim their preferred free slot
round-robin. Slot counts therefore differ by at most one, and adding or removing a shard moves few keys between
the others. A row's key is hashed to a slot, so assignment takes one lookup and no shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.keys import left_join_results

DEFAULT_SLOTS = 65_537
# Caps the size of the lookup table, which is built on the driver and broadcast.
MAX_SLOTS = 1 << 21


def build_lookup_table(
    shards: Iterable[int], num_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot. Using 100 slots per shard keeps the shards balanced to within 1%."""
    shards = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(f"slots must be a prime number up to {MAX_SLOTS}")
    if not 1 <= len(shards) <= num_slots:
        raise ValueError(f"there must be between 1 and {num_slots} shards")
    shard_by_slot: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, num_slots)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, num_slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(num_slots)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int] = range(64),
    num_slots: int = DEFAULT_SLOTS,
    key: Column | None = None,
) -> DataFrame:
    """Add `slot` and `shard` columns, derived only from each row's `key`.

    The key defaults to `doc_id`, which avoids reading the text. Rows with equal keys, including nulls, go to the
    same shard, so use `text` as the key if ids are often missing.
    """
    shard_by_slot = build_lookup_table(shards, num_slots)
    lookup_table = pa.table(
        {
            "key": pa.array(range(num_slots), pa.int32()),
            "shard": pa.array(shard_by_slot, pa.int32()),
        }
    )
    key = F.col("doc_id").cast("string") if key is None else key
    docs_with_slot = docs.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(num_slots)).cast("int")
    )
    return left_join_results(
        docs_with_slot,
        F.col("slot"),
        F.broadcast(docs.sparkSession.createDataFrame(lookup_table)),
    )


def write_shards(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet partitioned by `shard` and return a DataFrame that reads the output.

    A shard that is too large for one task is split across several files.
    """
    df.hint("rebalance", "shard").write.parquet(
        folder, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Return the shard's slot preference order. Since `num_slots` is prime, any stride visits each slot once."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(f"shard {shard}".encode()).digest()), num_slots
    )
    stride = quotient % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))
