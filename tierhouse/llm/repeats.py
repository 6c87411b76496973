"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

A suffix array of the whole corpus would not fit in memory, so the work is partitioned to colocate equal strings.
A *window* is a substring of the minimum repeat length. Its *anchor* is the minimum hash among its substrings of
a shorter length (a minimizer; Roberts et al., 2004), so equal windows have equal anchors. A *segment* is a
contiguous range of text whose windows share an anchor.

1. Split texts into segments and count only their anchors. An anchor that occurs once can't be part of a repeat.
2. Extract the remaining segments and deduplicate them, keeping a count of copies.
3. Split hot anchors (those with too many distinct segments, e.g. at the edge of a common passage) to avoid task
   skew. Their segments go through these steps again as texts, with longer anchors. The final anchor length is the
   window length, at which only equal windows are grouped together.
4. Partition segments by anchor into small blocks and build a suffix array for each. Adjacent suffixes whose common
   prefix covers a full window are repeats.

Anchors only determine partitioning. Repeats are detected by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import evaluate_once
from tierhouse.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    lengths_to_row_indices,
    mix64,
    spread,
    rebatch_by_key,
)
from tierhouse.llm.keys import left_join_results, digest, merge_spans
from tierhouse.llm.runtime import (
    broadcast_if_small,
    prepare_python_tasks,
    working_steps,
)
from tierhouse.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize, release_materialized

SEGMENTS_PER_BLOCK = 512

# Compute anchors for this many windows at a time so the hashes stay in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def remove_repeats(
    docs: DataFrame, length: int = 200, crowd: int = SEGMENTS_PER_BLOCK
) -> DataFrame:
    """Remove from `text` every UTF-8 byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings never
    cross document boundaries. Adds the maximal removed `spans` (byte offsets, `end` exclusive), the remaining
    `kept_bytes`, and `kept_text`, which also drops characters split by a span boundary. Null text is treated as
    empty. Each row is a separate document, so duplicate rows count as repeats. Anchors with more than `crowd`
    segments are split to limit skew, which does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    prepare_python_tasks(docs.sparkSession)
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        digest(data).alias("key"),
        data.alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    with working_steps(docs.sparkSession) as persist_result:
        spans = persist_result(
            _find_repeated_spans(
                texts.filter(F.length("data") >= length), length, crowd
            )
        )
    return (
        left_join_results(docs, digest(data), spans)
        .withColumn(
            "kept_bytes",
            F.when(F.isnull("spans"), data).otherwise(
                _remove_spans(data, F.col("spans"))
            ),
        )
        .withColumn(
            "kept_text", F.arrow_udf(_decode_utf8_lossy, "string")("kept_bytes")
        )
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def _find_repeated_spans(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return the repeated `spans` of each `key` that has any. Each input row counts as `copies` of its `data`."""
    distinct_texts = _deduplicate_by_key(
        texts.withColumns({"document": F.col("key"), "offset": F.lit(0)})
    )
    occurrences, segments, sortable = [], [], []
    for anchor_length in sorted({max(1, length // 3), max(1, length * 5 // 6), length}):
        occurrences.append(
            _extract_segments(
                distinct_texts,
                _segments_with_shared_anchors(texts, length, anchor_length),
            )
        )
        segments.append(materialize(_deduplicate_by_key(occurrences[-1], "anchor")))
        hot_anchors = (
            _find_hot_anchors(segments[-1], crowd) if anchor_length < length else None
        )
        if hot_anchors is None:
            sortable.append(segments[-1])
            break
        sortable.append(lookup(segments[-1], hot_anchors, ["anchor"], "left_anti"))
        texts = distinct_texts = materialize(
            lookup(segments[-1], hot_anchors, ["anchor"], "left_semi").drop("anchor")
        )
    occurrences, segments, sortable = (
        reduce(DataFrame.union, dfs) for dfs in (occurrences, segments, sortable)
    )

    blocks = sortable.drop("key").repartition("anchor").sortWithinPartitions("anchor")
    repeated_spans = blocks.mapInArrow(
        partial(_find_repeats, length=length), "key binary, start int, end int"
    )
    # Only one occurrence of a deduplicated segment is suffix-sorted. The others are repeats of it.
    duplicates = lookup(
        occurrences, segments.filter("copies > 1").select("key"), ["key"], "left_semi"
    )
    return merge_spans(
        repeated_spans.union(
            duplicates.selectExpr("document", "offset", "offset + size")
        )
    )


def _deduplicate_by_key(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per `key`, with its total `copies` and an arbitrary occurrence's `document` and `offset`."""
    representative = F.first(F.struct("document", "offset", "data")).alias("one")
    deduplicated = occurrences.groupBy("key", *group_cols).agg(
        F.sum("copies").alias("copies"), representative
    )
    return deduplicated.select("key", *group_cols, "copies", "one.*")


def _segments_with_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    segment_bounds = materialize(
        texts.select("key", "data", "copies").mapInArrow(
            partial(_find_segments, length=length, anchor_length=anchor_length),
            "key binary, start int, size int, anchor long, occurrences long",
        )
    )
    shared_anchors = (
        segment_bounds.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    candidates = materialize(
        lookup(
            segment_bounds.drop("occurrences"), shared_anchors, ["anchor"], "left_semi"
        )
    )
    release_materialized(segment_bounds)
    return candidates


def _extract_segments(
    distinct_texts: DataFrame, segment_bounds: DataFrame
) -> DataFrame:
    """Extract each segment's `data`, with its digest as `key` and its source `document` and `offset`."""

    def slice_segments(data: Column) -> Column:
        return F.transform(
            "cuts",
            lambda bounds: F.struct(
                bounds, data.substr(bounds["start"] + 1, bounds["size"])
            ),
        )

    bounds_by_text = segment_bounds.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "size", "anchor"))).alias("cuts")
    )
    segments = F.inline(evaluate_once(F.col("data"), slice_segments)).alias(
        "cut", "piece"
    )
    return materialize(
        distinct_texts.join(bounds_by_text, "key")
        .select("document", "offset", "copies", segments)
        .selectExpr(
            "document",
            "offset + cut.start AS offset",
            "cut.size",
            "cut.anchor",
            "copies",
            "piece AS data",
        )
        .withColumn("key", digest("data"))
    )


def _find_hot_anchors(segments: DataFrame, crowd: int) -> DataFrame | None:
    hot_anchors = broadcast_if_small(
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > crowd)
        .select("anchor")
    )
    return None if hot_anchors.isEmpty() else hot_anchors


def _find_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        run_starts, run_anchors = _anchor_runs(data, length, anchor_length)

        # Clip each run to the windows that lie within a single text.
        text_starts = offsets[:-1]
        window_ends = offsets[1:] - length + 1
        first_runs = np.searchsorted(run_starts, text_starts, "right") - 1
        run_counts = np.searchsorted(run_starts, window_ends) - first_runs
        rows = lengths_to_row_indices(run_counts)
        runs = spread(first_runs, run_counts)
        starts = np.maximum(run_starts[runs] - text_starts[rows], 0)
        anchors = run_anchors[runs]
        ends = (
            np.minimum(np.append(run_starts, len(data))[runs + 1], window_ends[rows])
            - text_starts[rows]
        )

        # Periodic text repeats the same anchor every few bytes. Merge such runs into segments of bounded size.
        same_segment = (
            (np.diff(rows) == 0)
            & (np.diff(anchors) == 0)
            & (np.diff(starts // length) == 0)
        )
        first_idx = np.flatnonzero(np.append(True, ~same_segment))
        last_idx = np.append(first_idx[1:], len(runs)) - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[first_idx]),
                "start": starts[first_idx].astype(np.int32),
                "size": (ends[last_idx] - starts[first_idx] + length - 1).astype(
                    np.int32
                ),
                "anchor": anchors[first_idx].view(np.int64),
                "occurrences": (last_idx - first_idx + 1)
                * batch["copies"].to_numpy()[rows[first_idx]],
            }
        )


def _anchor_runs(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor position."""
    position_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + length).bit_length()) - 1)
    batch_runs = []
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + length - 1]
        hashes = _sliding_reduce(_BYTE_HASHES[chunk], anchor_length, _combine_hashes)
        indexed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(
            indexed_hashes, length - anchor_length + 1, np.minimum
        )
        run_starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
        positions = (minimizers[run_starts] & position_mask).view(np.int64)
        batch_runs.append((base + run_starts, base + positions, hashes[positions]))
    run_starts, positions, anchors = map(np.concatenate, zip(*batch_runs))
    is_new_run = np.diff(positions, prepend=-1) != 0
    return run_starts[is_new_run], anchors[is_new_run]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. The final two halves may overlap."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> np.uint64(29)
    combined ^= left
    combined *= HASH_MULTIPLIER
    combined += right
    return combined


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, ["anchor"], SEGMENTS_PER_BLOCK):
        data, offsets = flatten_bytes(block["data"])
        segment_ids = lengths_to_row_indices(np.diff(offsets))
        is_window_start = np.arange(len(data)) + length <= offsets[segment_ids + 1]

        suffix_array = sort_suffixes(data, length)
        windows = suffix_array[is_window_start[suffix_array]]
        same_as_next = common_prefix_lengths(data, windows, length) == length
        is_repeated = is_window_start & (block["copies"].to_numpy() > 1)[segment_ids]
        is_repeated[windows[:-1][same_as_next]] = is_repeated[
            windows[1:][same_as_next]
        ] = True

        same_span = (
            is_repeated[1:] & is_repeated[:-1] & (segment_ids[1:] == segment_ids[:-1])
        )
        first_idx = np.flatnonzero(is_repeated & np.append(True, ~same_span))
        last_idx = np.flatnonzero(is_repeated & np.append(~same_span, True))
        rows = segment_ids[first_idx]
        shifts = block["offset"].to_numpy()[rows] - offsets[rows]
        yield pa.record_batch(
            {
                "key": block["document"].take(rows),
                "start": (first_idx + shifts).astype(np.int32),
                "end": (last_idx + length + shifts).astype(np.int32),
            }
        )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))

    def extract_gaps(content: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.hex(content.substr(start + 1, end - start)),
        )

    # Round-trip through hex because array_join only accepts strings and a gap may not be valid UTF-8.
    return F.unhex(F.array_join(evaluate_once(data, extract_gaps), ""))


def _decode_utf8_lossy(data: pa.Array) -> pa.Array:
    return pa.array(
        [text.decode(errors="ignore") for text in data.to_pylist()], pa.string()
    )
