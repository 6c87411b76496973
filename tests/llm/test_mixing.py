"""Test per-source targets against an exact water-filling reference, and check that sampling meets them."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.comparison import assert_rows, collect_row_counts
from tests.llm.corpora import make_dataframe, generate_text, read_rows
from tierhouse.llm.jobs import read_table, source_mixing
from tierhouse.llm.mixing import mix_sources, plan_mix


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def compute_expected_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, Fraction(3, 2) * source_sizes.total()
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def make_ten_word_documents(**counts_by_source: int) -> list[tuple]:
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, generate_text(doc_id, 10), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_targets_match_reference_and_are_met_within_half_a_document(spark, corpus):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for (_, text, _, source), row_count in Counter(
        read_rows(corpus, "documents")
    ).items():
        source_sizes[source] += row_count * count_words(text)
        max_doc_sizes[source] = max(
            max_doc_sizes[source], row_count * count_words(text)
        )
    targets = compute_expected_targets(source_sizes)
    plan = plan_mix(
        read_table(spark, corpus, "documents").repartition(5), [5, 2, 1], 1.5, 2
    ).collect()
    for row in plan:
        assert (row.size, row.source_size) == (
            count_words(row.text),
            source_sizes[row.source],
        )
        assert (
            row.target == pytest.approx(float(targets[row.source]))
            and 0 <= row.repeats <= 2
        )
        sampled_sizes[row.source] += row.size * row.repeats
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )
    assert_rows(
        source_mixing(spark, corpus),
        [
            (
                row.doc_id,
                row.size,
                row.source_size,
                row.target,
                row.size * row.repeats,
                row.repeats,
            )
            for row in plan
        ],
    )


def test_redistributed_budget_can_push_another_source_to_its_cap(spark):
    docs = make_dataframe(
        spark,
        "documents",
        make_ten_word_documents(tiny=2, small=17, large=71, unwanted=10),
    )
    mixed_df = mix_sources(docs, {"tiny": 8, "small": 1, "large": 1})
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df.groupBy("source").count(), [("tiny", 4), ("small", 34), ("large", 62)]
    )


def test_oversized_budget_is_capped_by_max_epochs(spark):
    mixed_df = mix_sources(
        make_dataframe(spark, "documents", make_ten_word_documents(a=4, b=6)),
        [1],
        budget=9,
        max_epochs=2.5,
    )
    assert_rows(mixed_df.groupBy("source").count(), [("a", 10), ("b", 15)])


def test_different_seeds_sample_different_documents(spark):
    docs = make_dataframe(spark, "documents", make_ten_word_documents(only=60))
    sample_a, sample_b = (
        collect_row_counts(mix_sources(docs, [1], budget=0.5, seed=seed))
        for seed in (1, 2)
    )
    assert sample_a != sample_b and sample_a.total() == sample_b.total() == 30


@pytest.mark.parametrize("weights", [[], [1, -1], {"web": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        plan_mix(make_dataframe(spark, "documents", []), weights)
