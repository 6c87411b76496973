"""Session configuration, checkpointing and size-checked broadcast helpers shared by the corpus operators."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tierhouse
from tierhouse.files import FileSystem
from tierhouse.session import (
    apply_defaults,
    materialize,
    create_scratch_folder,
    transient_steps,
)

MAX_BROADCAST_BYTES = 16 << 20

_PACKAGE_ARCHIVE = "tierhouse-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHECKPOINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a step is materialized, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    with _SHIP_PACKAGE_LOCK:
        _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the zipped package at most once, since Spark rejects a second file with the same name."""
    sc = spark.sparkContext
    package_dir = Path(tierhouse.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_ARCHIVE}"
    fs = FileSystem(spark, path)
    fs.create_file(path, buffer.getvalue())
    sc.addPyFile(fs.uri(path))


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap `transient_steps` with stronger compression and eager shuffle file cleanup for corpus-scale jobs."""
    original_conf = {key: spark.conf.get(key) for key in _CHECKPOINT_SETTINGS}
    apply_defaults(spark)
    try:
        for key, value in _CHECKPOINT_SETTINGS.items():
            spark.conf.set(key, value)
        with transient_steps() as persist_result:
            yield persist_result
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Store `frame`, marked for broadcast if it measures `MAX_BROADCAST_BYTES` or less as JSON."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized) if _is_broadcastable(materialized) else materialized
    )


def prefilter_for_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows of `df` whose `key` is not in `other`, so a later inner join doesn't shuffle them.

    Uses a broadcast semi join if the keys of `other` are small enough. Otherwise returns `df` unchanged, leaving
    the inner join to drop the unmatched rows.
    """
    join_keys = materialize(other.select(key).distinct())
    return (
        df.join(F.broadcast(join_keys), key, "left_semi")
        if _is_broadcastable(join_keys)
        else df
    )


def _is_broadcastable(materialized: DataFrame) -> bool:
    size_bytes = (
        materialized.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES
