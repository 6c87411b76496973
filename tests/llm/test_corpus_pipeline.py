"""Test each pipeline stage on a corpus with known data quality issues."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus
from tests.llm.test_odd_tables import INTERNAL_COLUMN_NAMES
from tierhouse.llm.jobs import read_table
from tierhouse.session import materialize

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100), "north", "ab"[doc_id % 2])
    for doc_id in range(20)
]
DIRTY_DOCS = [
    (20, "1234 5678", "north", "a"),
    (21, None, None, None),
    (22, CLEAN_DOCS[0][1], "north", "b"),
    (23, f"{CLEAN_DOCS[1][1]} kaki", None, "a"),
    CLEAN_DOCS[2],
    (24, f"{generate_text('own', 80)} {generate_text('exam', 15)}", "north", "b"),
]


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=CLEAN_DOCS + DIRTY_DOCS,
        benchmark=[(1, generate_text("exam", 30))],
    )
    extra_cols = [
        *INTERNAL_COLUMN_NAMES,
        "score",
        "kept",
        "n_links",
        "contaminated",
        "size",
        "repeats",
    ]
    docs = input_df = read_table(spark, data_dir, "documents").withColumns(
        {name: F.lit("mine") for name in extra_cols}
    )
    ids_by_stage = []
    for _, stage in STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    language_filtered, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert language_filtered == Counter([*range(20), 2, 22, 23, 24])
    assert deduplicated == Counter([*range(20), 24])
    assert decontaminated == Counter(range(20))
    assert mixed == sharded == Counter([*range(20), *range(0, 20, 2)])
    assert docs.columns == [*input_df.columns, "slot", "shard"]
    assert set(docs.drop("slot", "shard").collect()) <= set(input_df.collect())


def test_edge_case_documents_are_unchanged_or_dropped(spark, tmp_path):
    rows = run(
        spark, write_corpus(tmp_path, documents=make_edge_case_documents())
    ).collect()
    row_counts = Counter(row[:4] for row in rows)
    assert {None, -5, -6} <= {row.doc_id for row in rows}
    assert (
        row_counts.keys() <= set(make_edge_case_documents())
        and max(row_counts.values()) == 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).collect() == []
