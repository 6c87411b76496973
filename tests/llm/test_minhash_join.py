"""Test the MinHash Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import regex

from tests.comparison import assert_rows
from tests.llm.corpora import make_dataframe, generate_text, read_rows
from tests.llm.links import compute_expected_clusters, track_tile_input_counts
from tierhouse.llm.jobs import ngram_jaccard_join
from tierhouse.llm.minhash_join import (
    Banding,
    _compute_band_hashes,
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)


def brute_force_jaccard_join(documents: list[tuple]) -> list[tuple]:
    def extract_ngrams(text):
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        return (
            {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
            if words
            else {text}
        )

    ids, texts, *_ = zip(*documents)
    ngram_sets = [
        {object()} if text is None else extract_ngrams(text) for text in texts
    ]
    overlap = np.array(
        [[len(left & right) for right in ngram_sets] for left in ngram_sets]
    )
    return compute_expected_clusters(
        ids,
        overlap / (overlap.diagonal()[:, None] + overlap.diagonal() - overlap) >= 0.8,
    )


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.95), (1.0, 0.99), (0.01, 0.999)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = choose_banding(threshold, recall)
    assert (
        Banding(bands - 1, rows).recall(threshold)
        < recall
        <= Banding(bands, rows).recall(threshold)
    )


def test_band_collision_rate_matches_theoretical_probability():
    banding = choose_banding(0.8, 0.9999)
    ngram_hashes = np.random.default_rng(0).integers(1 << 32, size=(2000, 100))
    left_bands, right_bands = (
        _compute_band_hashes(
            subset.astype(np.uint32).ravel(),
            np.full(len(ngram_hashes), 90),
            banding,
            seed=0,
        )
        for subset in (ngram_hashes[:, :90], ngram_hashes[:, 10:])
    )
    assert (left_bands == right_bands).mean() == pytest.approx(
        0.8**banding.rows, rel=0.05
    )
    assert (left_bands == right_bands).any(axis=1).mean() > 0.998


def test_job_matches_brute_force(spark, corpus):
    result = ngram_jaccard_join(spark, corpus).select("doc_id", "n_links", "class_id")
    assert_rows(result, brute_force_jaccard_join(read_rows(corpus, "documents")))


@pytest.mark.parametrize("block_rows", [512, 7])
def test_handles_large_cluster_transitive_chain_and_threshold_boundary(
    spark, block_rows
):
    rng = random.Random(1)
    words = generate_text("base", 120).split()
    variants = [
        " ".join(word if rng.random() > 0.012 else "changed" for word in words)
        for _ in range(90)
    ]
    chain = [make_numbered_words(step * 8, step * 8 + 100) for step in range(12)]
    boundary_texts = [
        make_numbered_words(500, 514),
        make_numbered_words(500, 512),
        make_numbered_words(503, 514),
    ]
    short_texts = [
        "Two words",
        "two, WORDS!",
        "two words more",
        "???",
        "???",
        "!!!",
        "",
        "",
        None,
        None,
    ]
    documents = list(enumerate(variants + chain + boundary_texts + short_texts))
    result = jaccard_join(
        make_dataframe(spark, "documents", documents), block_rows=block_rows
    )
    assert_rows(
        result.select("doc_id", "n_links", "class_id"),
        brute_force_jaccard_join(documents),
    )
    assert result.filter("kept != (doc_id = class_id)").isEmpty()


def test_link_counting_scales_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    tile_input_counts = track_tile_input_counts(monkeypatch)
    base = make_numbered_words(0, 104)
    # The longer text meets the threshold only against the base text and the near-duplicate that it extends.
    texts = [
        base,
        f"{base} copy2 {make_numbered_words(200, 224)}",
        *(f"{base} copy{i}" for i in range(2, 5000)),
    ]
    result = jaccard_join(
        make_dataframe(spark, "documents", enumerate(texts)), block_rows=16
    )
    assert_rows(
        result.groupBy("class_id", "n_links").count(),
        [(0, 4999, 2), (0, 2, 1), (0, 4998, 4997)],
    )
    assert tile_input_counts[0] < 10 * len(texts)


def test_drops_near_duplicates_without_all_pairs_comparison(spark, monkeypatch):
    tile_input_counts = track_tile_input_counts(monkeypatch)
    rng = random.Random(2)

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(154), num_edits)
        return " ".join(
            f"x{rng.getrandbits(40)}" if i in edit_positions else f"w{i}"
            for i in range(154)
        )

    # Variants with two edits match the original but few other variants. Most with five edits match nothing.
    outliers = [make_variant(5) for _ in range(6)]
    documents = list(
        enumerate(
            [
                *(make_variant(2) for _ in range(600)),
                make_variant(0),
                *outliers,
                f"{outliers[0]} more",
            ]
        )
    )
    expected = {(class_id,) for *_, class_id in brute_force_jaccard_join(documents)}
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, "documents", documents), block_rows=16
    )
    assert_rows(deduplicated_df.select("doc_id"), list(expected))
    assert len(expected) > 3 and tile_input_counts[0] < choose_banding(
        0.8, 0.9999
    ).bands * len(documents)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in "abc")
    documents = [
        (1, text_a),
        (1, text_a),
        (1, f"{text_a} more"),
        (None, text_a),
        (2, text_a),
    ]
    documents += [
        (None, text_b),
        (None, f"{text_b} more"),
        (1, text_c),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, "documents", documents)
    )
    expected = [(1, text_a), (None, text_b), (1, text_c), (3, None), (4, None)]
    assert_rows(
        deduplicated_df.selectExpr("doc_id", "replace(text, ' more')"), expected
    )
