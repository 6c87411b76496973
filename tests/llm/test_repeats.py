"""Test suffix sorting and substring deduplication against brute-force implementations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.corpora import make_dataframe, generate_text, read_rows
from tierhouse.llm import suffix_array
from tierhouse.llm.jobs import suffix_array_dedup
from tierhouse.llm.repeats import remove_repeats


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if substring_counts[data[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_order_and_common_prefix_lengths_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array.sort_suffixes(data, depth)
    prefixes = [text[offset : offset + depth] for offset in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(text))) and padded == sorted(padded)
    assert suffix_array.common_prefix_lengths(data, order, depth).tolist() == [
        max(
            size
            for size in range(min(len(left), len(right)) + 1)
            if left[:size] == right[:size]
        )
        for left, right in zip(prefixes, prefixes[1:])
    ]


def test_only_suffixes_smaller_than_their_successors_are_sorted_directly(monkeypatch):
    compared_starts = []
    sort_directly = suffix_array._sort_directly

    def sort_spy(data, starts, depth):
        compared_starts.extend(starts)
        return sort_directly(data, starts, depth)

    monkeypatch.setattr(suffix_array, "_sort_directly", sort_spy)
    order = suffix_array.sort_suffixes(np.frombuffer(b"mississippi", np.uint8), 20)
    assert (compared_starts, order.tolist()) == (
        [1, 4, 7],
        [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2],
    )


def test_dedup_job_matches_brute_force(spark, corpus):
    ids, texts, *_ = zip(*read_rows(corpus, "documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_remove_repeats(texts, 200)
        )
        for size in [len((text or "").encode())]
    ]
    assert_rows(suffix_array_dedup(spark, corpus), expected)


@pytest.mark.parametrize(("length", "crowd"), [(200, 512), (200, 2), (12, 3), (1, 512)])
def test_handles_boundaries_overlaps_and_frequent_anchors(spark, length, crowd):
    passage = generate_text("passage", 60)
    ascii_text = generate_text("letters", 300).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(i, i)} {passage} {generate_text(-i, 25)}"
            for i in range(1, 25)
        ),
        *(f"{delimiter}{ascii_text[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{ascii_text[200:400]}{delimiter}" for delimiter in "34"),
        *(ascii_text[400:520], ascii_text[520:640], ascii_text[400:640]),
        *(f"é{ascii_text[700:950]}é", f"©{ascii_text[700:950]}è"),
        *(
            "a" * 200,
            "b" * 201,
            "cd" * 4000,
            "\0" * 700,
            generate_text("own", 50) * 2,
            None,
            "",
        ),
    ]
    result = (
        remove_repeats(
            make_dataframe(spark, "documents", enumerate(texts)), length, crowd
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.spans)), row.kept_bytes) for row in result
    ] == brute_force_remove_repeats(texts, length)
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="ignore") for row in result
    )
