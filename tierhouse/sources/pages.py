"""Deduplicate a REST call log to one response per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.variants import parse_json_strict
from tierhouse.operators.ordered import scan_in_order
from tierhouse.session import materialize
from tierhouse.sources.feeds import LOAD_DATE
from tierhouse.sources.json_records import extract_records

MAX_ATTEMPTS = 3
MIN_ERROR_STATUS = 400

SCAN_KEYS = ["endpoint", LOAD_DATE]
PAGE_KEYS = [*SCAN_KEYS, "page_offset"]


def with_documents(calls: DataFrame) -> DataFrame:
    """Add the parsed response body as `document`, which is null for failed calls.

    A call is successful if it has a non-error status and its body is a complete JSON array or object.
    """
    body = F.col("body")
    should_parse = (F.col("http_status") < MIN_ERROR_STATUS) & body.rlike(r"\A\s*[\[{]")
    return calls.withColumn("document", F.when(should_parse, parse_json_strict(body)))


def resolve_pages(
    calls: DataFrame, *columns: Column | str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per page with `answered`, the selected response `columns`, attempts used and elapsed time.

    Attempts up to `max_attempts` are considered in order until one succeeds; all other calls are ignored.
    `columns` may reference the response's `document`. Each body is parsed once and projected before the shuffle.
    """
    attempt = F.col("attempt")
    rank = F.when(
        (attempt <= max_attempts) & F.col("document").isNotNull(),
        F.struct("attempt", "request_id"),
    )
    cumulative_costs = [
        F.struct(
            F.count_if(attempt <= attempt_number).alias("attempts_used"),
            F.sum(
                F.when(attempt <= attempt_number, F.col("elapsed_ms")).otherwise(0)
            ).alias("elapsed_ms"),
        )
        for attempt_number in range(1, max_attempts + 1)
    ]
    last_attempt = F.greatest(
        F.coalesce(F.min("rank.attempt"), F.lit(max_attempts)), F.lit(1)
    )
    return (
        with_documents(calls)
        .select(
            *PAGE_KEYS,
            "attempt",
            "elapsed_ms",
            rank.alias("rank"),
            F.struct(*columns).alias("answer"),
        )
        .groupBy(*PAGE_KEYS)
        .agg(
            (F.count("rank") > 0).alias("answered"),
            F.min_by("answer", "rank").alias("answer"),
            F.element_at(F.array(cumulative_costs), last_attempt).alias("cost"),
        )
        .select(*PAGE_KEYS, "answered", "answer.*", "cost.*")
    )


def paging_coverage(calls: DataFrame) -> DataFrame:
    """Check whether each successfully fetched page is contiguous with the next, leaves a gap or overlaps it."""
    pages = resolve_pages(
        calls, F.size(extract_records(F.col("document"))).alias("records")
    )
    record_counts = pages.filter("answered").select(*PAGE_KEYS, "records")
    ordered_pages = scan_in_order(
        materialize(record_counts),
        SCAN_KEYS,
        ["page_offset"],
        ["records"],
        ["page_offset"],
    )
    gap = F.col("next_page_offset") - F.col("page_offset") - F.col("records")
    coverage = (
        F.when(gap == 0, "exact")
        .when(gap > 0, "gap")
        .when(gap < 0, "overlap")
        .otherwise("last")
    )
    return ordered_pages.select(
        *PAGE_KEYS,
        F.col("records").cast("bigint"),
        F.col("next_page_offset").alias("next_offset"),
        gap.alias("gap"),
        coverage.alias("coverage"),
        F.col("running_records").alias("records_so_far"),
    )
