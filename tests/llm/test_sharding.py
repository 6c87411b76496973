"""Test lookup table balance and stability, and the resulting shard assignments."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import read_rows
from tierhouse.llm.jobs import lookup_table_sharding
from tierhouse.llm.sharding import assign_shards, build_lookup_table


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (3, 7), (7, 7), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_remaps_few_keys_from_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(3, 9), (0, 7), (8, 7), (3, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_rows_are_distributed_evenly_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    sharded_df = assign_shards(spark.range(64_000).select(F.col("id").alias("doc_id")))
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    assert (
        len(shard_sizes) == 64
        and 850 < min(shard_sizes.values())
        and max(shard_sizes.values()) < 1150
    )


def test_every_document_is_read_back_from_its_assigned_shard(spark, corpus):
    rows = lookup_table_sharding(spark, corpus).collect()
    shard_by_slot = build_lookup_table(range(64))
    expected = Counter(
        (doc_id, len((text or "").encode()))
        for doc_id, text, *_ in read_rows(corpus, "documents")
    )
    assert Counter((row.doc_id, row.n_bytes) for row in rows) == expected
    assert all(row.shard == shard_by_slot[row.slot] for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
