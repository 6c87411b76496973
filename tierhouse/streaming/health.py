"""API error, retry and latency metrics over sliding event-time windows."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.sources.pages import MIN_ERROR_STATUS
from tierhouse.tables import TableSpec

PERIOD, SLIDE = "10 minutes", "5 minutes"
# Calls are partially aggregated before the shuffle, so state is a few rows per endpoint regardless of call volume.
STATE_PARTITIONS = 4
END_OF_INPUT_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)

SERVICE_HEALTH = TableSpec(
    "gold",
    "service_health",
    {
        "endpoint": "string",
        "period_start": "timestamp",
        "calls": "bigint",
        "retries": "bigint",
        "timeouts": "bigint",
        "errors": "bigint",
        "mean_ms": "double",
        "max_ms": "bigint",
    },
)


def aggregate_health_by_window(
    calls: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Aggregate calls per endpoint and window. Each window is emitted once, when the watermark passes its end."""
    return (
        calls.withWatermark(
            "requested_at", f"{int(allowed_lateness.total_seconds())} seconds"
        )
        .groupBy("endpoint", F.window("requested_at", PERIOD, SLIDE))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
            F.count_if(F.col("http_status") >= MIN_ERROR_STATUS).alias("errors"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        .withColumn("period_start", F.col("window.start"))
        .select(*SERVICE_HEALTH.columns)
    )


def create_end_of_input_marker(spark: SparkSession) -> DataFrame:
    """Create a sentinel row to send after the last call. It flushes all open windows; its own never close."""
    return spark.range(1, numPartitions=1).select(
        F.lit(END_OF_INPUT_TIMESTAMP).alias("requested_at")
    )


def compute_watermark_delay(calls: DataFrame) -> timedelta:
    """Return a watermark delay that drops no calls as late, regardless of arrival order within each `load_dt`."""
    event_seconds = F.unix_seconds("requested_at")
    max_event_time, max_lateness = float("-inf"), 0
    for _, min_ts, max_ts in sorted(
        calls.groupBy(LOAD_DATE)
        .agg(F.min(event_seconds), F.max(event_seconds))
        .collect()
    ):
        max_event_time = max(max_event_time, max_ts)
        max_lateness = max(max_lateness, max_event_time - min_ts)
    return timedelta(seconds=max_lateness + 1)
