"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns. Handling of nulls, ties and duplicate rows is documented on the operator that
each stage calls. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm.decontamination import drop_contaminated
from tierhouse.llm.jobs import MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS, read_table
from tierhouse.llm.language import filter_by_language_score, train_language_model
from tierhouse.llm.minhash_join import drop_near_duplicates
from tierhouse.llm.mixing import mix_sources
from tierhouse.llm.runtime import working_steps
from tierhouse.llm.sharding import assign_shards
from tierhouse.session import release_materialized


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or score too low for every labelled language."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the lowest-id document in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so that every source, including null, meets its target size."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `slot` and `shard` columns. All copies of a document get the same values."""
    return assign_shards(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_steps(spark) as checkpoint:
            input_df, docs = docs, checkpoint(stage(spark, docs, sf_dir))
        release_materialized(input_df)
    return docs
