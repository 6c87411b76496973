"""Test phrase search and decontamination against a brute-force scan."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.llm.corpora import make_dataframe, generate_text, read_rows, write_corpus
from tierhouse.llm import decontamination
from tierhouse.llm.decontamination import build_index, drop_contaminated, find_phrases
from tierhouse.llm.jobs import benchmark_decontamination
from tierhouse.llm.runtime import prefilter_for_join


def tokenize_text(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(
    documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_text(text):
            for start in range(max(1, len(words) - 9)):
                item_ids_by_ngram[words[start : start + 10]].add(item_id)
    rows = []
    for doc_id, text, *_ in documents:
        words = tokenize_text(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(
                        map(
                            str, item_ids_by_ngram[words[start : start + size]] - {None}
                        )
                    )
        ids_hash = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                ids_hash,
                bool(matched_positions),
            )
        )
    return rows


def test_tokenizer_splits_and_lowercases_ascii_only(spark):
    characters = map(
        chr, [*range(0x180), 0x2003, 0x2028, 0x212A, 0x3000, 0xFEFF, 0x1F600, 0x10FFFF]
    )
    texts = [f"A{character}b {character}" for character in characters]
    rows = (
        make_dataframe(spark, "documents", enumerate(texts))
        .select("text", decontamination.tokenize_words("text"))
        .collect()
    )
    assert {text: tuple(words) for text, words in rows} == {
        text: tokenize_text(text) for text in texts
    }


def test_job_matches_brute_force(spark, corpus, tmp_path):
    question = generate_text("question", 14).split()
    items = read_rows(corpus, "benchmark") + [
        (900, " ".join(question)),
        (1000, " ".join(question[2:12])),
        (1000, "Short Élan"),
        *[(1001, "echo " * 12)] * 2,
        (1002, "solo"),
        (1003, "?!"),
        (1004, None),
        (None, "no id here"),
    ]
    texts = [
        " ".join(question),
        " ".join(question[:9]),
        "x " + "_-".join(question[4:]),
        "SHORT, Élan; short élan",
        "echo " * 500,
        "echo " * 9,
        "solo solos SOLO",
        "No ID here",
        "short",
    ]
    documents = read_rows(corpus, "documents") + list(enumerate(texts, start=5000))
    result = benchmark_decontamination(
        spark, write_corpus(tmp_path, documents=documents, benchmark=items)
    )
    assert_rows(result, brute_force_contamination(documents, items))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdef", [9, 6, 4, 2, 1, 1], k=rng.randint(0, 40))
        for _ in range(30)
    ]
    phrases = [rng.choices("abcdeg", k=size) for size in (0, 1, 2, 2, 3, 3, 4)] + [
        list("aabab"),
        list("cab"),
    ]

    def find_match_end(words, start, phrase):
        position = start - 1
        for word in phrase:
            position = next(
                (i for i in range(position + 1, len(words)) if words[i] == word),
                len(words) + slop + 9,
            )
        return (
            position + 1
            if phrase[:1] == [words[start]] and position - start < len(phrase) + slop
            else None
        )

    expected = [
        (doc_id, phrase_id, start, end)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(words))
        if (end := find_match_end(words, start, phrase))
    ]
    docs = make_dataframe(spark, "documents", enumerate(map(" ".join, texts)))
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id int, words array<string>"
    )
    index = build_index(docs)
    assert index.count() == sum(map(len, texts))
    assert_rows(find_phrases(docs, index, phrases_df, slop).drop("key"), expected)


def test_term_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_hashed",
        lambda terms: terms.withColumn("term_hash", F.length("term")),
    )
    docs = make_dataframe(
        spark,
        "documents",
        [(1, "one two six"), (2, "ten one two ten"), (3, "two one ten")],
    )
    phrases_df = spark.createDataFrame(
        [(0, ["one", "two", "ten"])], "phrase_id int, words array<string>"
    )
    assert_rows(
        find_phrases(docs, build_index(docs), phrases_df).drop("key"), [(2, 0, 1, 4)]
    )


@pytest.mark.parametrize(("limit", "left"), [(1000, [0, 3, 6]), (10, range(8))])
def test_join_prefilter_applies_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, limit, left
):
    monkeypatch.setattr("tierhouse.llm.runtime.MAX_BROADCAST_BYTES", limit)
    assert_rows(
        prefilter_for_join(spark.range(8), spark.range(0, 12, 3), "id"),
        [(key,) for key in left],
    )


def test_drops_contaminated_documents_without_broadcast(spark, settings, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.runtime.MAX_BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = make_dataframe(
        spark,
        "documents",
        [
            (1, f"before {generate_text('item', 12)} after"),
            (2, generate_text("clean", 30)),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_dataframe(spark, "benchmark", [(1, generate_text("item", 20))])
    )
    assert_rows(clean_df.select("doc_id"), [(2,), (3,)])
