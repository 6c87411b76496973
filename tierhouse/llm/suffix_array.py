"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) arrays for a block of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tierhouse.llm.arrays import to_binary_array, spread


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the tail of their
    first byte's bucket. The remaining L-type suffixes sort after their successors, so a single scan of the buckets
    induces their positions.
    """
    is_s_type = _s_type_mask(data)
    follows_l_type = np.append(False, ~is_s_type)
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(data), np.int64)

    tail_sizes = np.bincount(data[is_s_type], minlength=256)
    suffix_array[spread(bucket_ends - tail_sizes, tail_sizes)] = _sort_directly(
        data, np.flatnonzero(is_s_type), depth
    )

    def induce_from(sorted_starts: np.ndarray) -> None:
        predecessors = sorted_starts[follows_l_type[sorted_starts]] - 1
        if len(predecessors):
            counts = np.bincount(first_bytes := data[predecessors], minlength=256)
            suffix_array[spread(bucket_heads, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            bucket_heads[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        # Runs of the same byte induce suffixes into the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : bucket_ends[byte]])
    return suffix_array


def common_prefix_lengths(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of adjacent suffixes in `suffix_array`, capped at `depth` bytes."""
    prefixes = _prefixes(data, suffix_array, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return np.minimum(lcp, len(data) - np.maximum(suffix_array[1:], suffix_array[:-1]))


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. A run of equal bytes is S-type if the next byte is greater; the last run is L-type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as one integer, which resolves most. Compare only ties in full."""
    sort_keys = _prefixes(data, starts, 8).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(sort_keys)
    starts, sort_keys, is_tied = (
        starts[order],
        sort_keys[order],
        np.zeros(len(starts), bool),
    )
    is_tied[1:] = sort_keys[1:] == sort_keys[:-1]
    is_tied[:-1] |= is_tied[1:]
    prefixes = to_binary_array(
        _prefixes(data, starts[is_tied], depth).ravel(),
        np.arange(is_tied.sum() + 1) * depth,
    )
    starts[is_tied] = starts[is_tied][pc.array_sort_indices(prefixes).to_numpy()]
    return starts


def _prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )[starts]
