"""Test line template mining on synthetic boilerplate and against a brute-force all-pairs parser."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.comparison import assert_rows
from tests.llm.corpora import make_dataframe, generate_text, read_rows
from tierhouse.llm.jobs import line_template_dedup
from tierhouse.llm.line_templates import drop_recurring_lines, mine_templates

# Synthetic test data.
NAMES = "Ada Bo Cy Di Ed Flo Gus Hal".split()
PAGES = [
    (
        doc_id,
        f"Posted by {name} on 2020-01-0{doc_id + 1} in the {name.lower()}s forum of this site\n"
        f"{generate_text(doc_id, 40)}\n\n"
        f"  Write  to\t{name}@example.com for help\r\n"
        f"{doc_id} {doc_id * 7} 3.5 4 5 6",
    )
    for doc_id, name in enumerate(NAMES)
]


def brute_force_template_dedup(documents: list[tuple]) -> list[tuple]:
    def tokenize(line):
        tokens = re.findall(r"[^ \t\r\f]+", line)
        masked = tuple(
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        )
        return masked if any(map(str.isalpha, "".join(masked))) else tuple(tokens)

    def is_similar(left, right):
        return sum(map(str.__eq__, left, right)) / len(left) >= 0.7

    lines_by_doc = {
        document: list(filter(tokenize, (document[1] or "").split("\n")))
        for document in documents
    }
    leaves = defaultdict(set)
    templates = {}
    docs_by_template = defaultdict(set)
    for tokens in {tokenize(line) for lines in lines_by_doc.values() for line in lines}:
        leaves[len(tokens), tokens[:2]].add(tokens)
    for unvisited in leaves.values():
        while unvisited:
            component = [unvisited.pop()]
            for tokens in component:
                templates[tokens] = component[0]
                similar = {
                    candidate
                    for candidate in unvisited
                    if is_similar(tokens, candidate)
                }
                unvisited -= similar
                component += similar
    for document, lines in lines_by_doc.items():
        for line in lines:
            docs_by_template[templates[tokenize(line)]].add(document)

    def should_keep(line):
        doc_count = (
            len(docs_by_template[templates[tokens]])
            if (tokens := tokenize(line))
            else 0
        )
        return doc_count < 2 or (len(tokens) < 8 and doc_count * len(tokens) < 30)

    return [
        (doc_id, text and "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in documents
    ]


def replace_tokens(line: str, positions, replacement: str) -> str:
    return " ".join(
        replacement if position in positions else token
        for position, token in enumerate(line.split())
    )


def test_job_matches_brute_force(spark, corpus):
    documents = [row[:2] for row in read_rows(corpus, "documents")]
    expected = brute_force_template_dedup(documents)
    assert 10 < len(set(expected) - set(documents)) < len(documents) - 10
    assert_rows(
        line_template_dedup(spark, corpus).select("doc_id", "kept_text"), expected
    )


def test_variable_fields_become_wildcards(spark):
    assert_rows(
        mine_templates(make_dataframe(spark, "documents", PAGES)),
        [
            ("Posted by <*> on <*> in the <*> forum of this site", 8),
            ("Write to <*> for help", 8),
        ],
    )


def test_drops_boilerplate_but_keeps_prose_numbers_and_coincidental_matches(spark):
    non_boilerplate = [
        (20, "\n".join([generate_text("refrain", 40)] * 3)),
        (21, "Yes."),
        (22, "Yes."),
        (23, None),
        (None, ""),
    ]
    duplicate_rows = [(24, generate_text("repeated row", 40))] * 2
    result = drop_recurring_lines(
        make_dataframe(spark, "documents", PAGES + non_boilerplate + duplicate_rows)
    )
    expected = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)}\n\n{doc_id} {doc_id * 7} 3.5 4 5 6",
            "[0, 3]",
        )
        for doc_id, _ in PAGES
    ]
    expected += [(*row, "[]") for row in non_boilerplate + duplicate_rows]
    assert_rows(
        result.selectExpr("doc_id", "kept_text", "string(dropped_lines)"), expected
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    result = drop_recurring_lines(
        make_dataframe(spark, "documents", PAGES), keep_first=True
    )
    assert_rows(result.filter("kept_text = text").select("doc_id"), [(0,)])


@pytest.mark.parametrize("neighbours", [0, 600])
def test_detects_template_with_scattered_variable_fields(spark, neighbours):
    notice = f"Please note {generate_text('notice', 58)}"
    positions = (5, 20, 35, 50)
    unrelated = [f"Please note {generate_text(i, 58)}" for i in range(neighbours)]
    docs = make_dataframe(
        spark,
        "documents",
        enumerate(
            [replace_tokens(notice, positions, name) for name in NAMES] + unrelated
        ),
    )
    assert_rows(
        drop_recurring_lines(docs).select("kept_text"),
        [(text,) for text in [""] * len(NAMES) + unrelated],
    )
    assert_rows(
        mine_templates(docs), [(replace_tokens(notice, positions, "<*>"), len(NAMES))]
    )


def test_large_leaf_finds_all_pairs_at_similarity_threshold(spark):
    rng, lines = random.Random(0), []
    for i in range(300):
        line = f"Please note {generate_text(i, 28)}"
        rare_word = generate_text(i, 3).replace(" ", "-")
        lines += [
            line,
            replace_tokens(line, rng.sample(range(2, 30), 9 + i % 2), rare_word),
        ]
    result = drop_recurring_lines(make_dataframe(spark, "documents", enumerate(lines)))
    assert_rows(
        result.filter("kept_text = ''").select("doc_id"),
        [(doc_id,) for doc_id in range(600) if doc_id % 4 < 2],
    )


def test_detects_frequent_and_rare_templates_with_same_suffix(spark):
    def make_variants(seed, names):
        line = f"Please note {generate_text(seed, 15)} and all rights are reserved"
        return [replace_tokens(line, (3, 8, 13), name) for name in names]

    names = [generate_text(i, 4).replace(" ", "-") for i in range(5000)]
    docs = make_dataframe(
        spark,
        "documents",
        enumerate(make_variants("frequent", names) + make_variants("rare", NAMES)),
    )
    expected = [
        (*make_variants("frequent", ["<*>"]), len(names)),
        (*make_variants("rare", ["<*>"]), len(NAMES)),
    ]
    assert_rows(mine_templates(docs), expected)


def test_transitively_similar_lines_share_one_template(spark):
    lines = [f"Please note {generate_text('chain', 18)}"]
    for i in range(20):
        lines.append(
            replace_tokens(
                lines[-1], range(2 + i % 3 * 6, 8 + i % 3 * 6), "X" * (i + 1)
            )
        )
    unrelated = [f"Please note {generate_text(i, 18)}" for i in range(600)]
    result = drop_recurring_lines(
        make_dataframe(spark, "documents", enumerate(lines + unrelated)),
        keep_first=True,
    )
    assert_rows(
        result.filter("kept_text = ''").select("doc_id"),
        [(doc_id,) for doc_id in range(1, len(lines))],
    )


def test_only_short_lines_are_kept_as_coincidental_matches(spark):
    retained_lines = [generate_text("short", 7)] * 4 + [generate_text("single", 14)]
    dropped_lines = (
        [generate_text("eight", 8)] * 2
        + [generate_text("fourteen", 14)] * 2
        + [generate_text("frequent", 7)] * 5
    )
    result = drop_recurring_lines(
        make_dataframe(spark, "documents", enumerate(retained_lines + dropped_lines))
    )
    assert_rows(
        result.select("doc_id", "kept_text"),
        list(enumerate(retained_lines + [""] * len(dropped_lines))),
    )
