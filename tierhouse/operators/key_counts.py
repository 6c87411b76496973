"""Exact key counts with task sizes that stay bounded as the table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import named
from tierhouse.session import fits_one_task, required_task_count


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count`, non-null `distinct_keys` and `null_keys`. Scans `df` more than once.

    A plain distinct count makes each scan task hold every key it reads. Instead, high-cardinality keys are
    repartitioned across enough tasks, and only hot keys are deduplicated before the shuffle. The estimates
    affect only the partitioning, not the result.
    """
    keys_df = df.select(named(key).alias("key"))
    row_count, null_count, approx_distinct_count, most_frequent = keys_df.selectExpr(
        "count(*)",
        "count_if(key IS NULL)",
        "approx_count_distinct(key)",
        "approx_top_k(key, 100, 1000)",
    ).first()
    keys_df = keys_df.filter("key IS NOT NULL")
    if not fits_one_task(approx_distinct_count):
        if hot_keys := [
            value
            for value, count in most_frequent
            if value is not None and not fits_one_task(count)
        ]:
            is_hot = F.col("key").isin(hot_keys)
            keys_df = keys_df.filter(~is_hot).union(keys_df.filter(is_hot).distinct())
        keys_df = keys_df.repartition(
            required_task_count(df.sparkSession, approx_distinct_count), "key"
        )
    return keys_df.agg(
        F.lit(row_count).cast("bigint").alias("row_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.lit(null_count).cast("bigint").alias("null_keys"),
    )
