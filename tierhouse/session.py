"""Spark session configuration, shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tierhouse.files import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

# Narrow rows expand to about 20x their Parquet size in a sort or hash table.
PARQUET_BYTES_PER_PARTITION = 4 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SIZED_PARTITIONS = "spark.tierhouse.sizedPartitionNum"

# This many narrow rows use about 200 MB in a sort or hash table.
ROWS_PER_TASK = 1_000_000

# Settings that only take effect at application startup.
LAUNCH_SETTINGS = {
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # A run repeats the same few hundred query plans for every day and table.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Write options for data that is rewritten on every run. Parquet v2 delta-encodes sorted IDs.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}

_OVERRIDING = threading.Lock()
_STEP_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_TRANSIENT_STEPS: ContextVar[list[DataFrame] | None] = ContextVar(
    "transient_steps", default=None
)


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session, with `settings` overriding the library defaults."""
    builder = SparkSession.builder.appName("tierhouse").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs are tuned for, preserving any the caller has already set."""
    defaults = {
        # Split skewed join partitions aggressively, even at the cost of an extra shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
        # Even a small delivery touches hundreds of date partitions, which should be written in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Run partition discovery with one task per core rather than one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # JSON objects may contain duplicate keys; keep the last value.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Shredding variants with an inferred schema would convert integers to decimals when mixed with fractions.
        "spark.sql.variant.inferShreddingSchema": "false",
    }
    return _set_missing_configs(spark, defaults)


def apply_table_defaults(spark: SparkSession) -> SparkSession:
    """Run `apply_defaults` and size partitions for narrow rows, as Spark's defaults would put millions in a task."""
    defaults = {
        # Scan tasks also sort or aggregate their input, and an order line takes only 7 bytes in Parquet.
        "spark.sql.files.maxPartitionBytes": "8m",
        # Keep packing multiple small files into one task.
        "spark.sql.files.openCostInBytes": "128k",
        # Target compressed size for coalescing shuffle partitions and splitting skewed ones: about 1M narrow rows.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return _set_missing_configs(apply_defaults(spark), defaults)


def _set_missing_configs(
    spark: SparkSession, defaults: Mapping[str, object]
) -> SparkSession:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Scale the shuffle partition count with the input size to bound task size and avoid spills.

    The count only increases; AQE coalesces small partitions. An initial count set by the caller is preserved.
    """
    target_partitions = parquet_bytes // PARQUET_BYTES_PER_PARTITION
    with _OVERRIDING:
        initial_partitions = spark.conf.get(INITIAL_PARTITIONS, None)
        is_user_configured = initial_partitions not in (
            None,
            spark.conf.get(SIZED_PARTITIONS, None),
        )
        if not is_user_configured and target_partitions > shuffle_partitions(spark):
            for key in (INITIAL_PARTITIONS, SIZED_PARTITIONS):
                spark.conf.set(key, str(target_partitions))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def fits_one_task(row_count: int) -> bool:
    """Return whether `row_count` narrow rows fit in a single task's memory."""
    return row_count <= ROWS_PER_TASK


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to fit `row_count` narrow rows in memory, with at least one per core."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


@contextmanager
def overriding(spark: SparkSession, key: str, value: object | None) -> Iterator[None]:
    """Override a SQL setting for a short block, unless `value` is None. Affects all threads using the session."""
    with _OVERRIDING:
        original = spark.conf.get(key)
        spark.conf.set(key, str(original if value is None else value))
        try:
            yield
        finally:
            spark.conf.set(key, original)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    return TemporaryFolder(spark, _checkpoint_root(spark), f"tierhouse-{label}").path


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierhouse-"))
    return sc.getCheckpointDir()


def materialize(
    df: DataFrame, partition_by: str | None = None, *, compact: bool = False
) -> DataFrame:
    """Checkpoint `df` by writing it to shared storage and reading it back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    `partition_by` enables partition pruning and moves that column to the end of the schema.
    `compact` reduces storage size at a small runtime cost.
    """
    return _write_checkpoint(
        df, partition_by, _TRANSIENT_STEPS.get(), **(COMPACT_PARQUET if compact else {})
    )


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _STEP_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def transient_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release the DataFrames that this thread materialized inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    outer_checkpoints = _TRANSIENT_STEPS.get()
    checkpoints = []
    token = _TRANSIENT_STEPS.set(checkpoints)
    try:
        yield lambda df: _write_checkpoint(df, None, outer_checkpoints)
    finally:
        _TRANSIENT_STEPS.reset(token)
        release_materialized(*checkpoints)


def _write_checkpoint(
    df: DataFrame,
    partition_by: str | None,
    transient_checkpoints: list[DataFrame] | None,
    **options: str,
) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _checkpoint_root(spark), "tierhouse-step")
    df.write.options(**options).parquet(f"{folder.path}/rows", partitionBy=partition_by)
    checkpoint = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _STEP_FOLDERS[checkpoint] = folder
    if transient_checkpoints is not None:
        transient_checkpoints.append(checkpoint)
    return checkpoint


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
