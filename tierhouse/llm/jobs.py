"""Jobs that run each corpus operator on a folder of tables.

The folder contains `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding), `pages` (page_id, url,
html) and `benchmark` (item_id, text), each stored as `<name>.parquet`. Every job returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.decontamination import flag_contamination
from tierhouse.llm.keys import total_span_length
from tierhouse.llm.language import identify_language, train_language_model
from tierhouse.llm.line_templates import drop_recurring_lines
from tierhouse.llm.minhash_join import jaccard_join
from tierhouse.llm.mixing import plan_mix
from tierhouse.llm.pivot_index import link_near_vectors
from tierhouse.llm.repeats import remove_repeats
from tierhouse.llm.sharding import assign_shards, write_shards
from tierhouse.llm.token_files import read_token_files, write_token_files
from tierhouse.llm.warc import read_warc, write_warc
from tierhouse.session import apply_defaults, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
FOLDS = 5
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{folder}/{table_name}.parquet")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_template_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and report the dropped lines and remaining text."""
    return drop_recurring_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
        "kept_text",
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class and link count, using Jaccard similarity >= 0.8 on word 5-grams."""
    return jaccard_join(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def lookup_table_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to 64 shards and read back each document's lookup table slot, shard and size."""
    sharded_docs = assign_shards(read_table(spark, folder, "documents"))
    stored_docs = write_shards(
        sharded_docs, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    return stored_docs.select(
        "doc_id",
        "slot",
        "shard",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component, using cosine similarity >= 0.95.

    `kept` marks the vectors whose id equals their component id.
    """
    linked_vectors = link_near_vectors(read_table(spark, folder, "embeddings"))
    return linked_vectors.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling 5, 2, 1 and a 150% corpus budget."""
    mix_plan = plan_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives and read back each page's record."""
    warc_folder = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_folder)
    return read_warc(spark, warc_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and marked `held_out`."""
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    predictions = identify_language(docs, train_language_model(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that match 10-word benchmark windows, and hash the matched item ids."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write documents to token files and read back each document's start offset, token count and checksum.

    The tokenizer is loaded from `tokenizer_folder`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    output_folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output_folder, tokenizer_path
    )
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
