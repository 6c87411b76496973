"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Candidate generation shuffles only band hashes. Near-duplicates collide in many buckets, so buckets with the same
minimum member are merged into one group, and each text is shuffled once per group rather than once per band.
Each pair is verified against its full n-gram sets in the group of its first shared band.

In large groups, each text is first compared with the consensus: the set of n-grams present in a majority of the texts.
Texts that differ from it by at most half of what the threshold allows are guaranteed to link with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm import arrays
from tierhouse.llm.keys import left_join_results, digest
from tierhouse.llm.runtime import prepare_python_tasks, working_steps
from tierhouse.llm.tiles import (
    BLOCK_ROWS,
    Search,
    Tile,
    find_connections,
    find_links,
    find_link_components,
)
from tierhouse.operators.joins import lookup
from tierhouse.session import materialize

# Compute signatures in batches of roughly this many n-grams so they fit in the CPU cache.
_NGRAMS_PER_BATCH = 1 << 16
_MATRIX_CELLS = 1 << 22
_TEXTS_FOR_CONSENSUS = 16


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 320) -> Banding:
    """Return the banding with the most rows per band (fewest false positives) that meets `recall` at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    return Banding(math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)


def jaccard_join(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows whose `text` has a Jaccard similarity of at least `threshold`.

    `recall` is the minimum probability of finding a pair that is exactly at the threshold.

    Adds `n_links` (the number of other rows directly linked), `class_id` (the smallest `doc_id` in the connected
    component, or null if there is none) and `kept`, which flags the row with that id. If different texts share the id,
    the one with the smallest digest is kept.

    Words are lowercased runs of letters and digits. A text shorter than `ngram` words forms a single n-gram, a text
    with no words links only to identical texts, and null text is never linked. Duplicate rows link to each other and
    get the same result.
    """
    return _assign_clusters(
        docs, find_links, ngram, threshold, recall, seed, block_rows
    )


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return exactly one row per `jaccard_join` cluster, with its columns unchanged.

    Exact link counts aren't needed, so very large groups skip comparisons between texts already known to be connected.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    representatives = _assign_clusters(
        packed, find_connections, ngram, threshold, recall, seed, block_rows
    ).filter("kept")
    # Only linked rows can have duplicates, so unlinked rows skip the second shuffle.
    deduplicated = (
        representatives.filter("n_links > 0")
        .groupBy(digest("row.text"))
        .agg(F.first("row").alias("row"))
    )
    return (
        representatives.filter("n_links = 0")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _assign_clusters(
    docs: DataFrame,
    search: Search,
    ngram: int,
    threshold: float,
    recall: float,
    seed: int,
    block_rows: int,
) -> DataFrame:
    banding = choose_banding(threshold, recall)
    prepare_python_tasks(docs.sparkSession)
    texts = docs.filter("text IS NOT NULL").select(
        digest("text").alias("key"),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
    )
    with working_steps(docs.sparkSession) as keep:
        signatures = texts.mapInArrow(
            partial(_compute_signatures, ngram=ngram, banding=banding, seed=seed),
            "key binary, doc_id long, bytes long, bands array<long>",
        )
        items = materialize(
            signatures.groupBy("key").agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("bytes", "bands")),
            )
        )
        candidates = materialize(
            items.drop("bands").join(_group_by_band(items, banding), "key")
        )
        candidates = (
            texts.groupBy("key")
            .agg(F.first("text").alias("text"))
            .join(candidates, "key")
        )
        verify = partial(_verify_pairs, ngram=ngram, threshold=threshold)
        links = search(_with_cores(candidates, ngram, threshold), verify, block_rows)
        clusters = keep(
            find_link_components(items, links).withColumnRenamed("leads", "kept")
        )
    return left_join_results(docs, digest("text"), clusters).withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "n_links": F.zeroifnull("n_links"),
            "kept": F.isnull("kept")
            | (F.col("kept") & F.equal_null("doc_id", "class_id")),
        }
    )


def _group_by_band(items: DataFrame, banding: Banding) -> DataFrame:
    """Assign candidate groups to each key that shares an LSH bucket with another.

    `groups` holds the distinct group ids, which are always odd, and `by_band` holds each band's group id, or 0 if none.
    `centrality` is the total size of the key's shared buckets, so it is highest for the original of many edited copies.
    """
    postings = items.select("key", F.posexplode("bands").alias("band", "bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min(F.xxhash64("key")).bitwiseOR(1).alias("group"), F.count("*")
    )
    shared_buckets = buckets.toDF("bucket", "group", "members").filter("members > 1")
    group_by_band = F.map_from_entries(F.collect_list(F.struct("band", "group")))
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(banding.bands - 1)),
        lambda band: F.col("by_band")[band],
    )
    return (
        lookup(postings, shared_buckets, ["bucket"], "inner")
        .groupBy("key")
        .agg(group_by_band.alias("by_band"), F.sum("members").alias("centrality"))
        .withColumn(
            "by_band", F.transform(groups, lambda group: F.coalesce(group, F.lit(0)))
        )
        .withColumn("groups", F.array_except("by_band", F.array(F.lit(0))))
    )


def _with_cores(candidates: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Add a `core` id to texts that are close to their group's consensus.

    Texts are partitioned by their smallest group id. A skewed group is split, and its parts find the same consensus.
    """
    partitioned = candidates.withColumn("family", F.array_min("groups")).hint(
        "rebalance", "family"
    )
    schema = partitioned.withColumn("core", F.lit(None).cast("binary")).schema
    find_cores = partial(_find_cores, ngram=ngram, threshold=threshold)
    return materialize(
        partitioned.sortWithinPartitions("family")
        .mapInArrow(find_cores, schema)
        .drop("family")
    )


def _build_ngram_columns(
    values: np.ndarray, offsets: np.ndarray, ngram: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one value array per n-gram position, and the n-gram count per text. Short texts are zero-padded."""
    word_counts = np.diff(offsets)
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - ngram + 1, 1), 0)
    padding = np.where(word_counts > 0, np.maximum(ngram - word_counts, 0), 0)
    values = np.insert(values, np.repeat(offsets[1:], padding), 0)
    starts = arrays.spread(
        arrays.lengths_to_offsets(word_counts + padding)[:-1], ngram_counts
    )
    return [values[pos:][starts] for pos in range(ngram)], ngram_counts


def _hash_ngrams(
    words: arrays.TokenizedTexts, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram, and the n-gram count per text."""
    columns, counts = _build_ngram_columns(
        arrays.hash_strings(words.vocabulary)[words.codes], words.offsets, ngram
    )
    hashes = columns.pop()
    while columns:
        hashes = hashes * arrays.HASH_MULTIPLIER + columns.pop()
    return arrays.mix64(hashes), counts


def _assign_ngram_ids(
    words: arrays.TokenizedTexts, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_hash_ngrams`, but dictionary-encode the n-grams so their ids are collision-free."""
    columns, counts = _build_ngram_columns(words.codes + 1, words.offsets, ngram)
    packed = np.column_stack(columns).view(np.uint8)
    encoded = arrays.to_binary_array(
        packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
    ).dictionary_encode()
    return encoded.indices.to_numpy(), counts


def _build_postings(
    ngram_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram id) pairs as two parallel arrays."""
    postings = np.sort(arrays.lengths_to_row_indices(counts) << 32 | ngram_ids)
    postings = postings[np.diff(postings, prepend=-1) != 0]
    return postings >> 32, postings & 0xFFFFFFFF


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], ngram: int, banding: Banding, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, counts = _hash_ngrams(
            arrays.split_words(batch["text"], digits=True), ngram
        )
        band_hashes = _compute_band_hashes(
            hashes.astype(np.uint32), counts[counts > 0], banding, seed
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "bytes": np.diff(arrays.flatten_bytes(batch["text"])[1]),
                "bands": arrays.to_list_array(
                    band_hashes.ravel().view(np.int64), (counts > 0) * banding.bands
                ),
            }
        )


def _compute_band_hashes(
    ngram_hashes: np.ndarray, counts: np.ndarray, banding: Banding, seed: int
) -> np.ndarray:
    """Return one row of band hashes per text. Each permutation multiplies the 32-bit n-gram hashes by an odd number."""
    multipliers = (
        np.random.RandomState(seed).randint(1 << 32, size=banding, dtype=np.uint32) | 1
    )
    offsets = arrays.lengths_to_offsets(counts)
    minhashes = np.empty((*banding, len(counts)), np.uint64)
    for first, end in arrays.iter_row_ranges(offsets, _NGRAMS_PER_BATCH):
        # Clamp to 1, since a zero hash would be the minimum under every permutation.
        chunk = np.maximum(ngram_hashes[offsets[first] : offsets[end]], 1)
        starts = offsets[first:end] - offsets[first]
        permuted = np.empty_like(chunk)
        for (band, row), multiplier in np.ndenumerate(multipliers):
            minhashes[band, row, first:end] = np.minimum.reduceat(
                np.multiply(chunk, multiplier, out=permuted), starts
            )
    band_hashes = (
        np.arange(banding.bands, dtype=np.uint64)[:, None] * arrays.HASH_MULTIPLIER
    )
    for row in range(banding.rows):
        band_hashes = arrays.mix64(band_hashes + minhashes[:, row])
    return band_hashes.T


def _find_cores(
    batches: Iterator[pa.RecordBatch], ngram: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids, cores = batch["family"].to_numpy(), np.full(batch.num_rows, None)
        for start, end in pairwise(
            np.flatnonzero(np.diff(group_ids, prepend=0, append=0))
        ):
            if end - start >= _TEXTS_FOR_CONSENSUS:
                consensus_hash, is_close = _compare_with_consensus(
                    batch["text"][start:end], ngram, threshold
                )
                cores[start:end] = [
                    group_ids[start].tobytes() + consensus_hash if close else None
                    for close in is_close
                ]
        yield batch.append_column("core", pa.array(cores, pa.binary()))


def _compare_with_consensus(
    texts: pa.Array, ngram: int, threshold: float
) -> tuple[bytes, np.ndarray]:
    """Return the consensus hash and a mask of texts that would meet `threshold` with twice their difference from it."""
    words = arrays.split_words(texts, digits=True)
    all_ngram_ids, counts = _assign_ngram_ids(words, ngram)
    text_ids, ngram_ids = _build_postings(all_ngram_ids, counts)
    in_consensus = 2 * np.bincount(ngram_ids) > len(texts)
    hashes = np.empty(len(in_consensus), np.uint64)
    hashes[all_ngram_ids] = _hash_ngrams(words, ngram)[0]
    size = in_consensus.sum()
    overlap = np.bincount(text_ids, in_consensus[ngram_ids])
    missing = size - overlap
    extra = np.bincount(text_ids) - overlap
    return (
        hashes[in_consensus].sum().tobytes(),
        (size - 2 * missing) / (size + 2 * extra) >= threshold,
    )


def _verify_pairs(tile: Tile, ngram: int, threshold: float) -> np.ndarray:
    groups = arrays.to_matrix(tile.members["by_band"])
    left = groups[tile.left]
    right = groups[tile.right]
    shared_bands = (left[:, None] == right) & (right != 0)
    first_group = np.take_along_axis(left, shared_bands.argmax(axis=2), axis=1)
    candidates = tile.undecided & shared_bands.any(axis=2) & (first_group == tile.group)
    if not candidates.any():
        return candidates

    text_ids, ngram_ids = _build_postings(
        *_assign_ngram_ids(arrays.split_words(tile.members["text"], digits=True), ngram)
    )
    sizes = np.bincount(text_ids)
    overlap = _count_shared_ngrams(tile, text_ids, ngram_ids)
    return candidates & (
        overlap / (sizes[tile.left, None] + sizes[tile.right] - overlap) >= threshold
    )


def _count_shared_ngrams(
    tile: Tile, text_ids: np.ndarray, ngram_ids: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of left and right tile members."""
    counts = np.zeros(tile.undecided.shape)
    is_shared = np.bincount(ngram_ids) > 1
    text_ids = text_ids[is_shared[ngram_ids]]
    columns = np.cumsum(is_shared)[ngram_ids[is_shared[ngram_ids]]] - 1
    num_shared = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // tile.members.num_rows)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (tile.members.num_rows, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[text_ids[in_chunk], columns[in_chunk] - start] = 1
        counts += incidence[tile.left] @ incidence[tile.right].T
    return counts
