"""A Parquet table with atomic commits.

Overwriting a Parquet directory deletes the old files first, so a failed job loses the table, and a merge
can't write to the path it reads. Instead, Spark writes every change to a new directory, and a small version
file then lists the directories that make up the table:

    orders/aud_write_id=3f9c.../data_pedido_dt=2024-03-05/part-....parquet
    orders/_versions/00000002.json

Unchanged directories are carried over by reference. Nothing is ever deleted, so running readers
keep a consistent snapshot. Only one application may write to a table at a time.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.files import FileSystem
from tierhouse.functions.columns import create_empty_df, named, quoted, build_schema
from tierhouse.session import (
    COMPACT_PARQUET,
    run_concurrently,
    fits_one_task,
    tune_shuffle_partitions,
    required_task_count,
)
from tierhouse.tables.spec import SchemaConflict, TableSpec, align_to_schema
from tierhouse.tables.version import (
    NULL_PARTITION_VALUE,
    ProgressMarkers,
    Partitions,
    TableVersion,
    WriteDirs,
)

WRITE_ID = "aud_write_id"
VERSIONS_DIR = "_versions"

# Up to this many dates, each date is written from its own filtered scan, which avoids a shuffle and a sort.
MAX_DATE_SCANS = 8

_COMMIT_LOCK = threading.Lock()


class TableNotFound(LookupError):
    """Raised when the table has no committed version."""


@dataclass(frozen=True)
class Table:
    """A stateless handle to a stored table. It always sees the latest committed version."""

    spark: SparkSession
    path: str
    spec: TableSpec
    pending_marks: ProgressMarkers = field(default_factory=dict)

    def exists(self) -> bool:
        return self._latest().number > 0

    def version(self) -> int:
        """Return the current version number, which is the number of committed writes."""
        return self._latest().number

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Partitions are pruned before files are listed."""
        version = self._latest()
        if not version.number:
            raise TableNotFound(
                f"{self.spec.layer} table {self.spec.name} doesn't exist at {self.path}"
            )
        paths = [f"{self.path}/{folder}" for folder in version.folders(partitions)]
        if not paths:
            return create_empty_df(self.spark, version.schema)
        write_dirs = {
            folder.partition("/")[0] for folder in version.folders(partitions)
        }
        tune_shuffle_partitions(
            self.spark, sum(version.sizes.get(write_dir, 0) for write_dir in write_dirs)
        )
        reader = self.spark.read.schema(
            StructType([*version.schema]).add(WRITE_ID, "string")
        )
        df = reader.option("basePath", self.path).parquet(*paths)
        return df.selectExpr(*map(quoted, version.schema.names))

    def read_or_empty(self, partitions: Partitions | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the declared schema if the table doesn't exist."""
        return self.read(partitions) if self.exists() else self.spec.no_rows(self.spark)

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from `start_date` to `end_date`, inclusive."""
        return self.read(
            {day for day in self.partitions() if day and start_date <= day <= end_date}
        )

    def row_count(self) -> int:
        """Return the number of stored rows, or 0 if the table doesn't exist."""
        return self.read().count() if self.exists() else 0

    def size(self) -> int:
        """Return the total size in bytes of the writes that make up the table, using only metadata."""
        return sum(self._latest().sizes.values())

    def partitions(self) -> set[date | None]:
        """Return the partition dates. None represents the null partition, or all rows of an unpartitioned table."""
        return self._latest().partitions()

    def marks(self) -> ProgressMarkers:
        """Return the progress markers recorded by earlier writes."""
        return self._latest().marks

    def marking(self, **markers: str | int) -> Table:
        """Return a handle that commits `markers` with each write, so a restarted job can identify completed work."""
        return replace(self, pending_marks={**self.pending_marks, **markers})

    def create(self) -> None:
        """Create an empty table with the declared schema, replacing any existing one."""
        self._publish(self.spec.no_rows(self.spark).schema, {}, replacing=None)

    def replace(self, df: DataFrame, *, few_dates: bool = False) -> None:
        """Overwrite the table with `df`. `few_dates` skips the shuffle, since such data already yields few files."""
        df = self._fitted(df, beside_stored=False)
        self._publish(
            df.schema,
            self._write(df if few_dates else self._gathered(df)),
            replacing=None,
        )

    def replace_in_bulk(self, df: DataFrame) -> None:
        """Like `replace`, for data read directly from files. The input is scanned more than once.

        A scan task can read tens of millions of narrow rows, which are too many for it to sort. Large inputs are
        either written per date without a sort, or range-partitioned into a task count based on the row count.
        """
        df = self._fitted(df, beside_stored=False)
        partition_col = self.spec.partition_by
        counts_by_date = (
            dict(df.groupBy(partition_col).count().collect())
            if partition_col
            else {None: df.count()}
        )
        row_count = sum(counts_by_date.values())
        if fits_one_task(row_count):
            new_dirs = self._write(
                df if len(counts_by_date) == 1 else self._gathered(df)
            )
        elif not self.spec.cluster_by and len(counts_by_date) <= MAX_DATE_SCANS:
            new_dirs = (
                self._write_by_date(df, counts_by_date)
                if partition_col
                else self._write(df)
            )
        else:
            new_dirs = self._write(
                self._ranged(df, required_task_count(self.spark, row_count))
            )
        self._publish(df.schema, new_dirs, replacing=None)

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name. If no schema is declared, new columns are added to the table."""
        self.replace_partitions(df, ())

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Partitions,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Atomically drop `partitions` and append `df`, which may also contain rows for other partitions.

        `retained_df` holds existing rows to preserve. They are already partitioned, so are rewritten without a shuffle.
        """
        df = self._gathered(self._fitted(df, beside_stored=True))
        if retained_df is not None:
            df = df.union(align_to_schema(retained_df, df.schema))
        self._publish(df.schema, self._write(df), replacing=partitions)

    def replace_day(
        self, df: DataFrame, day: date, *, keep_other_days: bool = True
    ) -> None:
        """Overwrite the partition for `day` with `df`, without a shuffle. An empty `df` leaves the partition empty."""
        partition_col = self.spec.partition_by
        write_dir = _generate_write_dir_name()
        if partition_col is None:
            raise ValueError(f"table {self.spec.name} is not partitioned")
        df = self._fitted(
            df.withColumn(partition_col, F.lit(day)), beside_stored=keep_other_days
        )
        _create_sorted_writer(df.drop(partition_col), *self.spec.cluster_by).parquet(
            f"{self.path}/{write_dir}/{partition_col}={day}"
        )
        self._publish(
            df.schema,
            {write_dir: [str(day)]},
            replacing={day} if keep_other_days else None,
        )

    def delete_day(self, day: date) -> None:
        """Drop the partition for `day` from the table."""
        self._publish(self.read(()).schema, {}, replacing={day})

    def recluster(self, partitions: Partitions | None = None) -> None:
        """Compact partitions into a few files with non-overlapping ranges of the clustering columns.

        Each load sorts only its own files, so many small loads leave many files with overlapping ranges.
        """
        df = self.read(partitions)
        if not self._latest().folders(partitions):
            return
        # Salt by file path and row index to split long runs of equal values. The salt is deterministic across retries.
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        repartitioned_df = df.withColumn("_place", salt).repartitionByRange(
            *self.spec.layout, "_place"
        )
        self._publish(
            df.schema,
            self._write(repartitioned_df.drop("_place")),
            replacing=partitions,
        )

    def unused_paths(self) -> list[str]:
        """List paths orphaned by superseded or failed writes, for a retention job to expire between runs."""
        version, orphaned_paths = self._latest(), self._version_files()[:-1]
        for write_dir in self._files.names_in(self.path):
            if write_dir not in version.writes and write_dir.startswith(f"{WRITE_ID}="):
                orphaned_paths.append(write_dir)
            elif write_dir in version.writes and version.partition_by:
                replaced_days = sorted(
                    set(self._dates_in(write_dir)) - set(version.writes[write_dir])
                )
                orphaned_paths += [
                    f"{write_dir}/{version.partition_by}={day}" for day in replaced_days
                ]
        return [f"{self.path}/{relative_path}" for relative_path in orphaned_paths]

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _fitted(self, df: DataFrame, *, beside_stored: bool) -> DataFrame:
        """Align `df` to the declared schema. If there is none, merge with the stored schema when `beside_stored`."""
        if self.spec.columns is not None:
            return align_to_schema(df, build_schema(self.spec.columns))
        if not beside_stored:
            return df
        stored_schema = self._latest().schema
        new_columns = [
            column for column in df.schema if column.name not in stored_schema.names
        ]
        return align_to_schema(df, StructType([*stored_schema, *new_columns]))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition column; Spark coalesces small partitions and splits large ones."""
        partition_col = self.spec.partition_by
        num_writers = self.spec.writers_per_partition
        if partition_col is None or num_writers is None:
            return df
        if num_writers == 1:
            return df.hint("rebalance", partition_col)
        writer_id = F.pmod(
            F.xxhash64(*map(named, self.spec.keys or df.columns)), F.lit(num_writers)
        )
        return (
            df.withColumn("_writer", writer_id)
            .hint("rebalance", partition_col, "_writer")
            .drop("_writer")
        )

    def _ranged(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Range-partition `df` by the layout columns, salting with a row hash to split skewed dates or cluster keys."""
        salted_df = df.withColumn("_salt", F.xxhash64(*map(named, df.columns)))
        return salted_df.repartitionByRange(num_tasks, *self.spec.layout, "_salt").drop(
            "_salt"
        )

    def _date_column(self, df: DataFrame) -> str | None:
        partition_col = self.spec.partition_by
        if partition_col and dict(df.dtypes).get(partition_col) != "date":
            raise SchemaConflict(
                f"table {self.spec.name} needs the date column {partition_col}"
            )
        return partition_col

    def _write(self, df: DataFrame) -> WriteDirs:
        partition_col = self._date_column(df)
        write_dir = _generate_write_dir_name()
        _create_sorted_writer(df, *self.spec.layout).parquet(
            f"{self.path}/{write_dir}", partitionBy=partition_col
        )
        return {
            write_dir: (
                self._dates_in(write_dir) if partition_col else [NULL_PARTITION_VALUE]
            )
        }

    def _write_by_date(self, df: DataFrame, days: Partitions) -> WriteDirs:
        partition_col = self._date_column(df)
        write_dir = _generate_write_dir_name()

        def write_partition(day: date | None) -> None:
            day_df = df.filter(named(partition_col).eqNullSafe(day)).drop(partition_col)
            _create_sorted_writer(day_df).parquet(
                f"{self.path}/{write_dir}/{partition_col}={day or NULL_PARTITION_VALUE}"
            )

        run_concurrently(self.spark, write_partition, days)
        return {write_dir: self._dates_in(write_dir)}

    def _dates_in(self, write_dir: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self._files.names_in(f"{self.path}/{write_dir}")
            if "=" in name
        ]

    def _version_files(self) -> list[str]:
        names = self._files.names_in(f"{self.path}/{VERSIONS_DIR}")
        return [f"{VERSIONS_DIR}/{name}" for name in names if name.endswith(".json")]

    def _latest(self) -> TableVersion:
        files = self._version_files()
        return (
            TableVersion.from_json(self._files.read_text(f"{self.path}/{files[-1]}"))
            if files
            else TableVersion()
        )

    def _publish(
        self, schema: StructType, new_dirs: WriteDirs, replacing: Partitions | None
    ) -> None:
        """Commit a version that adds `new_dirs` and drops the `replacing` partitions, or all existing data if None."""
        new_sizes = {
            write_dir: self._files.size(f"{self.path}/{write_dir}")
            for write_dir in new_dirs
        }
        with _COMMIT_LOCK:
            latest = self._latest()
            retained_dirs = (
                {} if replacing is None else latest.writes_outside(replacing)
            )
            if retained_dirs and latest.partition_by != self.spec.partition_by:
                raise SchemaConflict(
                    f"table {self.spec.name} is partitioned by {latest.partition_by}"
                )
            markers = {**latest.marks, **self.pending_marks}
            sizes = {
                write_dir: latest.sizes.get(write_dir, 0) for write_dir in retained_dirs
            } | new_sizes
            version = TableVersion(
                latest.number + 1,
                schema,
                self.spec.partition_by,
                retained_dirs | new_dirs,
                markers,
                sizes,
            )
            self._files.create_text(
                f"{self.path}/{VERSIONS_DIR}/{version.number:08}.json",
                version.to_json(),
            )


def _generate_write_dir_name() -> str:
    return f"{WRITE_ID}={uuid4().hex}"


def _create_sorted_writer(df: DataFrame, *sort_cols: str) -> DataFrameWriter:
    return (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.options(
        **COMPACT_PARQUET
    )
