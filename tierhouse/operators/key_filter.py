"""Pre-filter rows against a set of keys without shuffling them.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits of one 64-bit word,
and only the words are broadcast. The word count is capped, so more keys raise the false positive rate, but
there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quoted
from tierhouse.session import materialize

KEYS_PER_WORD = 5
BITS_PER_KEY = 4
MIN_WORDS = 1 << 12
MAX_WORDS = 1 << 20
# Memory footprint of one word in a broadcast hash table.
WORD_BYTES = 64


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter over key columns. Equal keys, including nulls, get the same result if their types match."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, keys: DataFrame, max_words: int = MAX_WORDS) -> KeyBloomFilter:
        """Build a filter from a DataFrame containing only key columns, and materialize its words."""
        word_count = min(max(keys.count() // KEYS_PER_WORD, MIN_WORDS), max_words)
        word_index, bitmask = _place(keys.columns, word_count)
        return cls(
            materialize(
                keys.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(bitmask).alias("_bits")
                )
            ),
            word_count,
        )

    def candidates(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._where(df, keys, passes=True)

    def others(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the complement of `candidates`: rows whose key is definitely not in the filter."""
        return self._where(df, keys, passes=False)

    def _where(self, df: DataFrame, keys: Sequence[str], passes: bool) -> DataFrame:
        word_index, bitmask = _place(keys, self.word_count)
        probed = df.join(F.broadcast(self.words), word_index == F.col("_word"), "left")
        return probed.filter(
            F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask) == passes
        ).drop("_word", "_bits")


def _place(keys: Sequence[str], word_count: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask, derived from separate bit ranges of one hash."""
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"
        for index in range(BITS_PER_KEY)
    ]
    return F.expr(
        f"shiftrightunsigned({hash_expr}, {6 * BITS_PER_KEY}) % {word_count}"
    ), F.expr(" | ".join(bit_exprs))
