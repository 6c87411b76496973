"""Running totals and rankings over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import lookup
from tierhouse.session import materialize


def scan_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals and lead values per group by ascending `order_by`, which must be unique in a group.

    Each column `c` in `sum_columns` must be non-null and gets `running_c` (including the current row) and
    `total_c` (the group total). Each column `c` in `lead_columns` gets `next_c`, null on the group's last row.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned into evenly sized
    blocks that are windowed independently, and the group-level window reads only one summary row per block.
    """
    # Range boundaries are sampled, so materialize the blocks to keep them identical for both downstream reads.
    blocks = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )

    block_summaries = blocks.groupBy(*group_by, "_block").agg(
        *[F.sum(name).alias(f"_sum_{name}") for name in sum_columns],
        *[
            F.min_by(name, F.struct(*order_by)).alias(f"_first_{name}")
            for name in lead_columns
        ],
    )
    group_window = Window.partitionBy(*group_by).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_block_values = block_summaries.select(
        *group_by,
        "_block",
        *[
            F.sum(f"_sum_{name}").over(preceding_blocks).alias(f"_before_{name}")
            for name in sum_columns
        ],
        *[
            F.sum(f"_sum_{name}").over(all_blocks).alias(f"total_{name}")
            for name in sum_columns
        ],
        *[
            F.lead(f"_first_{name}").over(group_window).alias(f"_after_{name}")
            for name in lead_columns
        ],
    )

    block_window = Window.partitionBy(*group_by, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_in_block = F.lead("_block").over(block_window).isNull()
    new_columns = {}
    for name in sum_columns:
        new_columns[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.sum(
            name
        ).over(running_window)
        new_columns[f"total_{name}"] = F.col(f"total_{name}")
    for name in lead_columns:
        next_value = F.lead(name).over(block_window)
        new_columns[f"next_{name}"] = F.when(
            is_last_in_block, F.col(f"_after_{name}")
        ).otherwise(next_value)
    return lookup(
        blocks, cross_block_values, [*group_by, "_block"], nulls_match=True
    ).select(*df.columns, *[value.alias(name) for name, value in new_columns.items()])


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    Spark applies the window group limit in each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
