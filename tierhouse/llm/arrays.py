"""NumPy and Arrow helpers for executor-side processing.

Variable-length rows are stored as a flat array of values plus an `offsets` array, which holds the start of each row
followed by the end of the last row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, where `codes` are indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive row ranges of roughly `chunk_size` values each."""
    start_rows = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. All strings must be non-empty."""
    data, offsets = flatten_bytes(strings)
    bytes_with_position = (spread(1, np.diff(offsets)) << 8 | data).view(np.uint64)
    return np.add.reduceat(mix64(bytes_with_position), offsets[:-1])


def split_words(texts: pa.Array, digits: bool) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters, combining marks and, optionally, `digits`. Nulls yield no words."""
    non_ascii_separators = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), non_ascii_separators, " "
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, "", " "))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    if digits:
        in_word |= (data >= ord("0")) & (data <= ord("9"))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys`, splitting at the first key boundary after at least `min_rows` rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        key_columns = [pending[key].to_numpy() for key in keys]
        key_changed = np.logical_or.reduce(
            [values[1:] != values[:-1] for values in key_columns]
        )
        offset = 0
        for boundary in (np.flatnonzero(key_changed) + 1).tolist():
            if boundary - offset >= min_rows:
                yield pending.slice(offset, boundary - offset)
                offset = boundary
        pending = pending.slice(offset)
    if pending is not None and pending.num_rows:
        yield pending
