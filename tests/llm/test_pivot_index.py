"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparison import assert_rows, collect_row_counts
from tests.llm.corpora import make_dataframe, write_corpus
from tests.llm.links import compute_expected_clusters, track_tile_input_counts
from tierhouse.llm.jobs import embedding_near_dedup
from tierhouse.llm.pivot_index import PivotIndex, link_near_vectors


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0.0), (256, 1.0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions, offset):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(offset, size=(2000, dimensions)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.9501, rng),
            make_vectors_at_cosine(base[1000:], 0.9499, rng),
        ]
    )
    result_df = link_near_vectors(
        make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    )
    actual = (
        result_df.orderBy("vec_id").select("n_links").toArrow()["n_links"].to_numpy()
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


@pytest.mark.parametrize("spread", [[0.998], [0.998, 0.99, 0.98, 0.96]])
def test_tiled_linking_of_large_cluster_matches_brute_force(spark, spread):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(400, 32)))
    cluster = [
        make_vectors_at_cosine(base[[7] * (170 // len(spread))], cosine, rng)
        for cosine in spread
    ]
    vectors = np.vstack([base, *cluster, base[[9] * 30]])
    embeddings_df = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    result_df = link_near_vectors(
        embeddings_df, index=PivotIndex(block_rows=40)
    ).select("vec_id", "n_links", "component_id")
    assert_rows(
        result_df,
        compute_expected_clusters(
            list(range(len(vectors))), brute_force_adjacency(vectors)
        ),
    )


def test_large_dense_cluster_requires_linear_work(spark, monkeypatch):
    tile_input_counts = track_tile_input_counts(monkeypatch)
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(10, 32)))
    vectors = np.vstack([base, make_vectors_at_cosine(base[[0] * 5000], 0.99, rng)])
    embeddings_df = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    result_df = link_near_vectors(embeddings_df, index=PivotIndex(block_rows=16))
    assert_rows(result_df.groupBy("n_links").count(), [(5000, 5001), (0, 9)])
    assert tile_input_counts[0] < 10 * len(vectors)


def test_splitting_index_lists_into_sections_preserves_links(spark):
    rng = np.random.default_rng(3)
    sectioned_index = PivotIndex(block_rows=10)
    base = normalize_vectors(rng.normal(size=(500, 48)))
    embeddings_df = make_dataframe(
        spark,
        "embeddings",
        enumerate(np.vstack([base, make_vectors_at_cosine(base, 0.951, rng)]).tolist()),
    )
    assert PivotIndex().sections(1000, 124) == 1 < sectioned_index.sections(1000, 124)
    baseline_df, sectioned_df = (
        link_near_vectors(embeddings_df, index=index)
        for index in (PivotIndex(), sectioned_index)
    )
    assert collect_row_counts(baseline_df.drop("embedding")) == collect_row_counts(
        sectioned_df.drop("embedding")
    )


def test_handles_transitive_links_duplicates_and_invalid_vectors(spark, tmp_path):
    chain = [
        (10 - step, [math.cos(0.3 * step), math.sin(0.3 * step)]) for step in range(4)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *chain,
        *enumerate(invalid_vectors * 2, start=20),
        (None, [3e38, 0.0]),
        (1, [1e-40, 0, 0]),
        (2, [5, 0, 0]),
    ]
    rows += [(3, [-1.0, -1.0])] * 2
    expected = [
        (10, 2, 7),
        (9, 3, 7),
        (8, 2, 7),
        (7, 1, 7),
        (None, 2, 7),
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 3),
        (3, 1, 3),
    ]
    expected += [(vec_id, 0, vec_id) for vec_id in range(20, 32)]
    result_df = embedding_near_dedup(spark, write_corpus(tmp_path, embeddings=rows))
    assert_rows(result_df, [(*row, row[0] == row[2]) for row in expected])
