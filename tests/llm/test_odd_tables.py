"""Test every operator on empty tables and on tables whose extra columns collide with its own column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_row_counts
from tests.llm.corpora import make_dataframe, generate_text, write_corpus
from tests.llm.test_token_files import get_tokenizer_path
from tierhouse.llm import jobs
from tierhouse.llm.decontamination import flag_contamination
from tierhouse.llm.language import identify_language, train_language_model
from tierhouse.llm.line_templates import drop_recurring_lines
from tierhouse.llm.minhash_join import jaccard_join
from tierhouse.llm.mixing import plan_mix
from tierhouse.llm.pivot_index import link_near_vectors
from tierhouse.llm.repeats import remove_repeats
from tierhouse.llm.sharding import assign_shards
from tierhouse.llm.token_files import write_token_files
from tierhouse.llm.warc import write_warc

JOBS = [
    jobs.suffix_array_dedup,
    jobs.line_template_dedup,
    jobs.ngram_jaccard_join,
    jobs.lookup_table_sharding,
    jobs.embedding_near_dedup,
    jobs.source_mixing,
    jobs.warc_round_trip,
    jobs.language_identification,
    jobs.benchmark_decontamination,
    jobs.token_file_round_trip,
]

INTERNAL_COLUMN_NAMES = "key Row_Key result_key _other_key_0 row data count place range group term words draw a.b".split()
TEXT = generate_text("shared", 60)

# Name -> (operator, input table, expected output for the second of two identical texts or vectors).
OPERATORS = {
    "repeats": (
        remove_repeats,
        "documents",
        {"kept_text": "", "kept_bytes": b"", "spans": [(0, len(TEXT.encode()))]},
    ),
    "lines": (
        drop_recurring_lines,
        "documents",
        {"kept_text": "", "dropped_lines": [0]},
    ),
    "jaccard": (
        jaccard_join,
        "documents",
        {"class_id": 1, "n_links": 1, "kept": False},
    ),
    "shards": (lambda docs: assign_shards(docs, [5], 2), "documents", {"shard": 5}),
    "vectors": (
        link_near_vectors,
        "embeddings",
        {"component_id": 1, "n_links": 1, "kept": False},
    ),
    "mix": (
        lambda docs: plan_mix(docs, [1]),
        "documents",
        {"size": 60, "target": 120, "repeats": 1},
    ),
    "language": (
        lambda docs: identify_language(docs, train_language_model(docs)),
        "documents",
        {"lang_pred": "north", "score": 1},
    ),
    "benchmark": (
        lambda docs: flag_contamination(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        "documents",
        {"n_words": 60, "n_hit": 60, "item_ids": [1, 2], "contaminated": True},
    ),
}


def make_df_with_extra_columns(spark, table, extra_columns):
    values = {
        "documents": (TEXT, "north", "web"),
        "embeddings": ([1.0, 2.0],),
        "pages": (None, TEXT),
    }[table]
    return make_dataframe(spark, table, [(1, *values), (2, *values)]).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert not collect_row_counts(job(spark, write_corpus(tmp_path)))


@pytest.mark.parametrize("name", OPERATORS)
def test_output_overwrites_same_named_columns_and_preserves_others(spark, name):
    operator, table, expected = OPERATORS[name]
    result_df = operator(
        make_df_with_extra_columns(spark, table, [*INTERNAL_COLUMN_NAMES, *expected])
    )
    second_row = max(result_df.collect(), key=lambda row: row[0]).asDict()
    assert len(result_df.columns) == len(second_row)
    assert (
        second_row.items()
        >= (dict.fromkeys(INTERNAL_COLUMN_NAMES, "mine") | expected).items()
    )


def test_writers_ignore_extra_columns(spark, tmp_path):
    extra_columns = [*INTERNAL_COLUMN_NAMES, "payload", "original", "size"]
    pages_df, docs_df = (
        make_df_with_extra_columns(spark, table, extra_columns)
        for table in ("pages", "documents")
    )
    assert write_warc(pages_df, str(tmp_path / "warc")).first().records == 2
    assert (
        write_token_files(docs_df, str(tmp_path / "tokens"), get_tokenizer_path())
        .first()
        .documents
        == 2
    )
