"""Find near-duplicate embeddings with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Similar vectors have the same nearest reference points, or *pivots*. A vector's signature is its nearest pivots in order,
and the vector is added to the posting lists of the first few. Two vectors that co-occur in two lists are candidates if
their signatures share enough pivots. Candidates are verified by exact cosine similarity.

Because candidates always share a second list, long lists are partitioned into sections by that second pivot. This finds
the same pairs while keeping the work per vector from growing with list length. Vectors within half the threshold angle
of the same pivot are guaranteed to link with each other, so their comparisons are skipped.

Only the pivots are sampled. Every vector is indexed and queried, and posting lists are never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import to_list_array, to_matrix
from tierhouse.llm.keys import left_join_results, digest
from tierhouse.llm.runtime import prepare_python_tasks, working_steps
from tierhouse.llm.tiles import BLOCK_ROWS, Tile, find_links, find_link_components
from tierhouse.session import materialize, release_materialized

# Pivots are collected and broadcast, so cap their total element count regardless of vector dimension.
MAX_PIVOT_VALUES = 1 << 24

_ROWS_PER_BATCH = 256
_PIVOT_BITS = 20
# Tolerance for the error from rounding unit vectors to float32.
_COSINE_MARGIN = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Settings for the pivot-permutation index.

    A signature holds a vector's `described` nearest pivots, and the vector is indexed under the first `posted` of them.
    Candidate pairs must have at least `shared` pivots in common.

    Pivots are a deterministic sample of 4 * sqrt(n) of the n distinct vectors, capped at `max_pivots`.
    """

    described: int = 16
    posted: int = 8
    shared: int = 4
    max_pivots: int = 32_768
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if not (
            2 <= self.posted <= self.described and self.max_pivots <= 1 << _PIVOT_BITS
        ):
            raise ValueError(
                f"at least 2 of the described pivots must be posted, out of {1 << _PIVOT_BITS} at most"
            )

    def sections(self, vectors: int, pivots: int) -> int:
        """Return the number of sections per posting list.

        Lists of only a few blocks aren't split, since that would shuffle more rows.
        """
        blocks_per_list = vectors * self.posted / pivots / self.block_rows
        return (
            1
            if blocks_per_list <= self.posted / 2
            else min(pivots, math.ceil(blocks_per_list * self.posted))
        )


def link_near_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link candidate rows from the index whose `embedding` cosine similarity (in float64) is at least `threshold`.

    Adds `n_links` (the number of other rows directly linked), `component_id` (the smallest `vec_id` in the connected
    component, or null if there is none) and `kept`, which flags the row with that id. If different vectors share the
    id, the one with the smallest digest is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Vectors of different
    dimensions don't link to each other. Duplicate rows link to each other and get the same result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    spark = vectors.sparkSession
    prepare_python_tasks(spark)
    keyed = vectors.select(
        _embedding_digest().alias("key"), "vec_id", "embedding"
    ).filter("key IS NOT NULL")
    with working_steps(spark) as keep:
        distinct_vectors = materialize(
            keyed.groupBy("key").agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        count, max_dim = distinct_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sampled_pivots = (
            _sample_pivots(distinct_vectors, count, max_dim, threshold, index)
            if count
            else np.eye(2)
        )
        pivots = spark.sparkContext.broadcast(sampled_pivots)
        settings = {
            "threshold": threshold,
            "index": index,
            "sections": index.sections(count, len(sampled_pivots)),
        }
        schema = f"{distinct_vectors.schema.toDDL()}, nearest array<int>, groups array<long>, core long, bytes long"
        items = materialize(
            distinct_vectors.mapInArrow(
                partial(_compute_signatures, pivots=pivots, **settings), schema
            )
        )
        release_materialized(distinct_vectors)
        pivots.unpersist()
        links = find_links(
            items, partial(_verify_candidates, **settings), index.block_rows
        )
        components = keep(
            find_link_components(items, links).withColumnsRenamed(
                {"class_id": "component_id", "leads": "kept"}
            )
        )
    return left_join_results(vectors, _embedding_digest(), components).withColumns(
        {
            "component_id": F.coalesce("component_id", "vec_id"),
            "n_links": F.zeroifnull("n_links"),
            "kept": F.isnull("kept")
            | (F.col("kept") & F.equal_null("vec_id", "component_id")),
        }
    )


def _embedding_digest() -> Column:
    """Return a digest of the embedding, or null if it isn't a finite, nonzero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    hashes = [F.xxhash64(F.lit(seed), "embedding") for seed in range(2)]
    return F.when(
        is_finite & F.exists("embedding", lambda value: value != 0),
        digest(F.concat_ws(",", *hashes)),
    )


def _sample_pivots(
    distinct_vectors: DataFrame,
    count: int,
    max_dim: int,
    threshold: float,
    index: PivotIndex,
) -> np.ndarray:
    """Return at least two normalized pivots of dimension `max_dim`, sampled from the `count` distinct vectors."""
    num_pivots = max(
        1, min(4 * math.isqrt(count), index.max_pivots, MAX_PIVOT_VALUES // max_dim)
    )
    oversampled = distinct_vectors.filter(
        F.pmod(F.xxhash64("key"), F.lit(count)) < 2 * num_pivots + 64
    )
    sample = (
        oversampled.orderBy("key")
        .limit(num_pivots)
        .select("embedding")
        .toArrow()["embedding"]
        .to_numpy()
    )
    pivots = _normalize_vectors(
        np.array([np.resize(vector, max_dim) for vector in sample])
    )

    # Replace near-identical pivots with their centroid; otherwise noise would determine which ones are nearest.
    merge_threshold = math.cos(min(1.5 * math.acos(min(threshold, 0.99)), math.pi))
    centroids = []
    for start in range(0, len(pivots), _ROWS_PER_BATCH):
        is_close = pivots[start : start + _ROWS_PER_BATCH] @ pivots.T >= merge_threshold
        centroids.extend(is_close[~np.tril(is_close, start - 1).any(axis=1)] @ pivots)
    return _normalize_vectors(
        np.array(centroids if len(centroids) > 1 else [centroids[0], -centroids[0]])
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which keeps squares in range without adding rounding error."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _posting_partition_id(
    length: np.ndarray | int, pivot: np.ndarray, section: np.ndarray | int
) -> np.ndarray:
    """Return the id of a section of a pivot's posting list. Each vector length has its own set of lists."""
    return (np.int64(length) << _PIVOT_BITS | pivot) << _PIVOT_BITS | section


def _compute_signatures(
    batches: Iterator[pa.RecordBatch],
    pivots: Broadcast,
    threshold: float,
    index: PivotIndex,
    sections: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        nearest, max_cosines = _nearest_pivots(
            batch["embedding"], pivots.value, min(index.described, len(pivots.value))
        )
        indexed_pivots = np.sort(nearest[:, : index.posted])
        i, j = np.triu_indices(indexed_pivots.shape[1], 1)
        groups = np.sort(
            _posting_partition_id(
                lengths[:, None], indexed_pivots[:, i], indexed_pivots[:, j] % sections
            )
        )
        is_new = np.diff(groups, prepend=-1) != 0
        outside_core = max_cosines < math.cos(math.acos(threshold) / 2) + _COSINE_MARGIN
        signature_columns = {
            "nearest": to_list_array(
                nearest.ravel(), np.full(batch.num_rows, nearest.shape[1])
            ),
            "groups": to_list_array(groups[is_new], is_new.sum(axis=1)),
            "core": pa.array(
                _posting_partition_id(lengths, nearest[:, 0], 0), mask=outside_core
            ),
            "bytes": 8 * lengths.astype(np.int64),
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | signature_columns
        )


def _nearest_pivots(
    vectors: pa.Array, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's `k` nearest pivots in order, and its cosine similarity to the nearest one."""
    lengths = vectors.value_lengths().to_numpy()
    nearest = np.empty((len(vectors), k), np.int32)
    max_cosines = np.empty(len(vectors))
    for length in np.unique(lengths):
        unit_pivots = (
            pivots
            if length == pivots.shape[1]
            else _normalize_vectors(pivots[:, :length])
        )
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(_ROWS_PER_BATCH, len(same_length_rows), _ROWS_PER_BATCH),
        ):
            unit_vectors = _normalize_vectors(to_matrix(vectors.take(rows)))
            distances = -unit_vectors @ unit_pivots.T
            top_k = np.argpartition(distances, k - 1)[:, :k]
            nearest[rows] = np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
            )
            max_cosines[rows] = (
                unit_vectors.astype(np.float64) * unit_pivots[nearest[rows, 0]]
            ).sum(axis=1)
    return nearest, max_cosines


def _shared_pivot_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of signatures, probing an inverted index of `right` with `left`."""
    pivots, codes = np.unique(
        np.concatenate([left, right]).ravel(), return_inverse=True
    )
    probes, postings = np.split(codes.reshape(-1, left.shape[1]), [len(left)])
    inverted_index = np.zeros((len(pivots), len(right)), np.int16)
    inverted_index[postings, np.arange(len(right))[:, None]] = 1
    return sum(inverted_index[pivot] for pivot in probes.T)


def _verify_candidates(
    tile: Tile, threshold: float, index: PivotIndex, sections: int
) -> np.ndarray:
    nearest = to_matrix(tile.members["nearest"])
    vectors = _rescale_vectors(to_matrix(tile.members["embedding"]))
    shared_counts = _shared_pivot_counts(nearest[tile.left], nearest[tile.right])
    rows, columns = np.nonzero(
        tile.undecided & (shared_counts >= min(index.shared, nearest.shape[1]))
    )

    # A pair can appear in several sections. Verify it only in the section for the two lowest pivots that index both.
    left, right = (
        np.sort(nearest[side, : index.posted]) for side in (tile.left, tile.right)
    )
    running_matches = (
        (left[rows, :, None] == right[columns, None, :]).any(axis=2).cumsum(axis=1)
    )
    first, second = (
        left[rows, (running_matches == rank).argmax(axis=1)] for rank in (1, 2)
    )
    in_section = (running_matches[:, -1] >= 2) & (
        _posting_partition_id(vectors.shape[1], first, second % sections) == tile.group
    )
    linked = np.zeros_like(tile.undecided)
    linked[rows[in_section], columns[in_section]] = True

    rows, columns = np.unique(rows[in_section]), np.unique(columns[in_section])
    left, right = vectors[tile.left[rows]], vectors[tile.right[columns]]
    cosines = (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
    linked[np.ix_(rows, columns)] &= cosines >= threshold
    return linked
