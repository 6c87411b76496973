"""Helpers for results keyed by content hash rather than by id.

Operators use a digest of the content as their `key`. Duplicates therefore share one computation and one result, and
null or duplicate ids need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import resolve_name_collisions


def digest(content: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 of a string or binary column, or null for null input."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def left_join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Add the non-key columns of `results` with a null-safe left join on `key`. Skewed keys are split across tasks."""
    left_key, right_key = resolve_name_collisions(
        ["row_key", "result_key"], [*df.columns, *results.columns]
    ).values()
    keyed_df = df.withColumn(left_key, key).drop(
        *(name for name in results.columns if name != "key")
    )
    join_condition = F.col(left_key).eqNullSafe(F.col(right_key))
    return keyed_df.join(
        results.withColumnRenamed("key", right_key), join_condition, "left"
    ).drop(left_key, right_key)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) intervals into a sorted `spans` array for each `key`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            "key", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
