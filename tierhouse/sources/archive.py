"""Read access to the archive of past feed deliveries."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.files import FileSystem
from tierhouse.operators.dedup import latest_per_key
from tierhouse.session import apply_table_defaults, tune_shuffle_partitions
from tierhouse.sources.feeds import BUSINESS_KEYS, FEEDS, LOAD_DATE, delivered_schema

# Default run dates for jobs that process the initial load and the full archive, respectively.
OPENING_DATE = date(2024, 3, 10)
CLOSING_DATE = date(2024, 3, 13)


class Archive:
    """A folder with one Parquet table per feed, `<feed>.parquet`, containing every delivered row."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_table_defaults(spark)
        self.folder = folder

    def rows(self, feed: str) -> DataFrame:
        """Read all deliveries of a feed, including the `load_dt` column."""
        path = f"{self.folder}/{feed}.parquet"
        tune_shuffle_partitions(self.spark, FileSystem(self.spark, path).size(path))
        return self.spark.read.schema(delivered_schema(feed)).parquet(path)

    def rows_of_day(self, feed: str, load_date: date) -> DataFrame:
        return self.rows(feed).filter(F.col(LOAD_DATE) == load_date)

    def delivery(self, feed: str, load_date: date) -> DataFrame:
        """Return the rows delivered on `load_date`, without the `load_dt` column."""
        return self.rows_of_day(feed, load_date).drop(LOAD_DATE)

    def days(self, *feeds: str) -> list[date]:
        """Return the distinct load dates across the given feeds, in ascending order."""
        return distinct_load_dates(
            reduce(
                DataFrame.union, [self.rows(feed).select(LOAD_DATE) for feed in feeds]
            )
        )

    def current(
        self, feed: str, *required_columns: str, as_of: date | None = None
    ) -> DataFrame:
        """Return the latest row per business key, considering only deliveries on or before `as_of` if given.

        Pass `required_columns` to prune unneeded columns before the shuffle.
        """
        keys = BUSINESS_KEYS[feed]
        columns = list(FEEDS[feed])
        if required_columns:
            # Ties are broken in column order, so only columns after the last required one are safe to prune.
            columns = columns[: max(map(columns.index, (*keys, *required_columns))) + 1]
        df = self.rows(feed).select(LOAD_DATE, *columns)
        if as_of is not None:
            df = df.filter(F.col(LOAD_DATE) <= as_of)
        return latest_per_key(df, keys).select(*(required_columns or columns))


# A job's input: an Archive or the path to one.
Source = str | Archive


def open_archive(spark: SparkSession, source: Source) -> Archive:
    return source if isinstance(source, Archive) else Archive(spark, source)


def distinct_load_dates(df: DataFrame) -> list[date]:
    """Return the distinct `load_dt` values in ascending order."""
    return sorted(
        load_date for (load_date,) in df.select(LOAD_DATE).distinct().collect()
    )
