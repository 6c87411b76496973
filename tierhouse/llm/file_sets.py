"""File sets written by tasks in id order and committed with a manifest.

Rows are range-partitioned by exact cumulative size rather than by sampling, so the output files are deterministic.
Each task writes to a unique temporary path and renames the file once it is complete. Writes are therefore idempotent:
a retried or speculative task can only replace a file with an identical one. The manifest is renamed into place last,
and readers open only the files it lists.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.files import FileSystem
from tierhouse.operators.ordered import scan_in_order
from tierhouse.session import transient_steps

RANGE_BYTES = 16 << 20
# Range bounds are embedded in the query plan, so cap their number. Past this limit, the range size grows instead.
MAX_RANGES = 16_384

MANIFEST = "manifest"
FILE_COLUMNS = "file string, bytes long, sha256 string"


def build_sort_key(id_col: str, content: Column) -> Column:
    """Build a string key that sorts by 64-bit id, nulls last, with a digest of `content` as the tiebreaker."""
    unsigned_id = F.col(id_col).cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    return F.concat(
        F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("N")),
        F.substring(F.sha2(content, 256), 1, 32),
    )


def partition_by_range(df: DataFrame, sizes: DataFrame, range_bytes: int) -> DataFrame:
    """Range-partition rows by the sort key `place`, adding the partition id as `range`.

    `sizes` gives the `size` of each `place`. Rows with the same sort key go to the same partition.
    """
    with transient_steps():
        running_totals = scan_in_order(
            sizes.groupBy("place").agg(F.sum("size").alias("size")),
            [],
            ["place"],
            ["size"],
        )
        running_totals = running_totals.withColumn(
            "step",
            F.greatest(F.lit(range_bytes), F.ceil(F.col("total_size") / MAX_RANGES)),
        )
        range_ends = running_totals.filter(
            "running_size DIV step > (running_size - size) DIV step AND running_size < total_size"
        )
        end_keys = sorted(
            sort_key for (sort_key,) in range_ends.select("place").collect()
        )
    bounds = F.split(F.lit(",".join([*end_keys, "Z"])), ",")
    strides = F.lit([1 << bit for bit in range(len(end_keys).bit_length(), -1, -1)])

    def binary_search_step(low: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, low + stride - 1) < F.col("place"), low + stride
        ).otherwise(low)

    return df.withColumn(
        "range", F.aggregate(strides, F.lit(0), binary_search_step)
    ).repartitionById(len(end_keys) + 1, "range")


class OutputFile:
    """Output stream wrapper that tracks the size and checksum for the file's manifest entry."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self.name, self.size = name, 0
        self._stream = stream
        self._sha256 = hashlib.sha256()

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._sha256.update(data)
        self.size += len(data)

    def entry(self, **counts: int) -> pa.RecordBatch:
        metadata = {
            "file": self.name,
            "bytes": self.size,
            "sha256": self._sha256.hexdigest(),
        }
        return pa.RecordBatch.from_pylist([metadata | counts])


class FileSet:
    """A folder of files. Tasks access it through Arrow, so it must be on HDFS, S3, GCS or a shared mount."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._uri = re.sub(r"^s3[an]:", "s3:", FileSystem(spark, folder).uri(folder))

    def commit(self, entries: DataFrame) -> None:
        """Evaluate `entries` to write the files, then publish the manifest. A committed set is never overwritten."""
        filesystem = FileSystem(entries.sparkSession, self.folder)
        manifest_path = f"{self.folder}/{MANIFEST}"
        if filesystem.exists(manifest_path):
            raise FileExistsError(manifest_path)
        filesystem.create_folder(self.folder)
        temp_path = f"{manifest_path}.{uuid4().hex}.draft"
        entries.write.json(temp_path)
        filesystem.publish(temp_path, manifest_path)

    def manifest(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).json(
            f"{self.folder}/{MANIFEST}", mode="FAILFAST"
        )

    @contextmanager
    def create(self, name: str) -> Iterator[OutputFile]:
        """Open a temporary file for writing and rename it to `name` only if the block succeeds. Runs on executors."""
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        temp_path = f"{folder}/{name}.{uuid4().hex}.draft"
        stream = filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        )
        try:
            with stream:
                yield OutputFile(name, stream)
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, f"{folder}/{name}")

    def open_each(
        self, entries: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[dict, pa.NativeFile]]:
        """Yield each manifest entry with its open file, after validating the file size. Runs on executors."""
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        for batch in entries:
            for entry in batch.to_pylist():
                with filesystem.open_input_file(f"{folder}/{entry['file']}") as file:
                    if file.size() != entry["bytes"]:
                        raise ValueError(
                            f"{entry['file']} has {file.size()} bytes, not the {entry['bytes']} listed"
                        )
                    yield entry, file


def repartition_by_file(entries: DataFrame) -> DataFrame:
    """Repartition manifest entries so that each task reads roughly one file."""
    return entries.repartitionByRange(max(1, entries.count()), "file")
