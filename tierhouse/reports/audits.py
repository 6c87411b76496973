"""Data quality audits: reconciliation, referential integrity, price outliers and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.amounts import cents, sum_or_zero
from tierhouse.operators.joins import lookup
from tierhouse.operators.key_filter import KeyBloomFilter
from tierhouse.operators.normalize import stack
from tierhouse.operators.ordered import scan_in_order
from tierhouse.reports import facts
from tierhouse.session import materialize
from tierhouse.sources.archive import Source, open_archive
from tierhouse.sources.feeds import LOAD_DATE

# (child feed, foreign key column, parent feed). Each foreign key references the parent's `id`.
FOREIGN_KEYS = (
    ("pedido_item", "id_pedido", "pedido"),
    ("pedido_item", "id_produto", "produto"),
    ("produto", "id_marca", "marca"),
    ("meta", "id_marca", "marca"),
)

DRIFT_COLUMNS = {
    "pedido": ("sgl_uf_entrega",),
    "pedido_item": ("id_produto", "qtd_produto", "flg_cancelado"),
}


def line_flow_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize order lines by load date and outcome: superseded, repeated, orphaned or in gold.

    Rows are aggregated by key and load date to avoid ranking duplicates. Each key's latest load is then split
    into the retained row and its duplicates.
    """
    archive = open_archive(spark, source)
    key_columns = ["id_pedido", "id_produto"]
    daily_lines = (
        archive.rows("pedido_item")
        .groupBy(*key_columns, LOAD_DATE)
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("qtd_produto").alias("units"),
            sum_or_zero(facts.line_value()).alias("amount"),
            F.max(F.struct("vlr_unitario", "qtd_produto")).alias("winner"),
        )
        .select(
            "*",
            "winner.*",
            F.max(LOAD_DATE).over(Window.partitionBy(key_columns)).alias("last_day"),
        )
    )
    orders = (
        archive.rows("pedido")
        .selectExpr("id AS id_pedido", "true AS has_order")
        .distinct()
    )

    def build_outcome(outcome: Column | str, *metrics: Column) -> Column:
        fields = [
            metric.alias(name)
            for metric, name in zip(metrics, ("lines", "units", "amount"))
        ]
        return F.struct(F.lit(outcome).alias("fate"), *fields)

    totals = [F.col("lines"), F.col("units"), F.col("amount")]
    retained_metrics = [
        F.lit(1),
        F.zeroifnull("qtd_produto"),
        F.zeroifnull(facts.line_value()),
    ]
    latest = F.array(
        build_outcome(
            F.when(F.col("has_order"), "in_gold").otherwise("orphaned"),
            *retained_metrics,
        ),
        build_outcome(
            "repeated",
            *[total - retained for total, retained in zip(totals, retained_metrics)],
        ),
    )
    outcomes = F.when(F.col(LOAD_DATE) == F.col("last_day"), latest).otherwise(
        F.array(build_outcome("superseded", *totals))
    )
    return (
        lookup(daily_lines, orders, ["id_pedido"])
        .select(LOAD_DATE, F.inline(outcomes))
        .filter("lines > 0")
        .groupBy(LOAD_DATE, "fate")
        .agg(*[F.sum(name).alias(name) for name in ("lines", "units", "amount")])
    )


def referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys that are null or reference a missing or late-arriving parent record.

    Gold-layer joins drop these rows or fill them with nulls. Returns one row per relation and id, with the
    number of affected source rows.
    """
    archive = open_archive(spark, source)

    def find_violations(feed: str, column: str, parent: str) -> DataFrame:
        child_counts = (
            archive.rows(feed).groupBy(F.col(column).alias("ref_id"), LOAD_DATE).count()
        )
        parent_loads = (
            archive.rows(parent)
            .groupBy("id")
            .agg(F.min(LOAD_DATE))
            .toDF("ref_id", "parent_load_dt")
        )
        violations = (
            child_counts.join(parent_loads, "ref_id", "left")
            .filter("parent_load_dt IS NULL OR load_dt < parent_load_dt")
            .groupBy("ref_id", "parent_load_dt")
            .agg(
                F.sum("count").alias("affected_rows"),
                F.min(LOAD_DATE).alias("first_load_dt"),
            )
        )
        reason = (
            F.when(F.isnull("ref_id"), "null")
            .when(F.isnull("parent_load_dt"), "missing")
            .otherwise("late")
        )
        return violations.select(
            F.lit(f"{feed}.{column}").alias("relation"),
            "ref_id",
            reason.alias("problem"),
            "affected_rows",
            "first_load_dt",
            "parent_load_dt",
        )

    return stack(find_violations(*relation) for relation in FOREIGN_KEYS)


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's total against the sum of its lines, in cents.

    Cancelled lines are included because the order total includes them. The status is no_lines, incomplete (a
    required value is null), match or mismatch.
    """
    archive = open_archive(spark, source)
    line_sums = (
        archive.current("pedido_item")
        .groupBy(F.col("id_pedido").alias("id"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(facts.line_cents()).alias("line_cents"),
            F.bool_or(facts.line_value().isNull()).alias("has_gaps"),
        )
    )
    orders = archive.current("pedido", "id", "vlr_total").filter("id IS NOT NULL")
    total = cents(F.col("vlr_total"))
    difference = total - F.zeroifnull("line_cents")
    status = (
        F.when(F.isnull("lines"), "no_lines")
        .when(F.isnull("vlr_total") | F.col("has_gaps"), "incomplete")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return orders.join(line_sums, "id", "left").select(
        "id",
        F.zeroifnull("lines").alias("lines"),
        F.zeroifnull("line_cents").alias("line_cents"),
        total.alias("total_cents"),
        difference.alias("difference_cents"),
        status.alias("status"),
    )


def price_outliers(
    spark: SparkSession, source: Source, factor: float = 10, min_lines: int = 5
) -> DataFrame:
    """Find lines priced far above or below their product's exact median, e.g. due to a misplaced decimal point.

    Only positive prices are considered, and only for products with at least `min_lines` such lines. The lower
    median is used when the count is even.
    """
    lines = (
        open_archive(spark, source)
        .rows("pedido_item")
        .filter("id_produto IS NOT NULL AND vlr_unitario > 0")
    )
    price_keys = ["id_produto", "vlr_unitario"]
    histogram = materialize(lines.groupBy(price_keys).agg(F.count("*").alias("lines")))
    medians = (
        scan_in_order(histogram, ["id_produto"], ["vlr_unitario"], ["lines"])
        .filter(
            "2 * (running_lines - lines) < total_lines AND total_lines <= 2 * running_lines"
        )
        .filter(F.col("total_lines") >= min_lines)
        .selectExpr(
            "id_produto", "vlr_unitario AS median_price", "total_lines AS priced_lines"
        )
    )
    price = F.col("vlr_unitario")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    # Detect outliers on the histogram to avoid shuffling or sorting the non-outlier lines of high-volume products.
    classified = lookup(histogram, medians, ["id_produto"], "inner").withColumn(
        "direction", direction
    )
    outliers = materialize(classified.filter("direction IS NOT NULL"))
    candidate_lines = KeyBloomFilter.of(outliers.select(price_keys)).candidates(
        lines, price_keys
    )
    return lookup(candidate_lines, outliers, price_keys, "inner").select(
        "id_pedido", "id_produto", LOAD_DATE, price, median, "priced_lines", "direction"
    )


def load_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure distribution drift between each load and all earlier loads using total variation distance.

    Both distributions sum to 1, so half the sum of absolute differences equals the sum of positive
    differences. Only values present in the current load can have a positive difference.
    """
    archive = open_archive(spark, source)

    def unpivot_feed(feed: str, columns: tuple[str, ...]) -> DataFrame:
        values = [
            F.col(name).cast("string").alias(f"{feed}.{name}") for name in columns
        ]
        return archive.rows(feed).unpivot(LOAD_DATE, values, "column_name", "value")

    def sum_prior_loads(count_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(LOAD_DATE)
        return F.sum(count_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    group_keys = ["column_name", LOAD_DATE]
    unpivoted = stack(
        unpivot_feed(feed, columns) for feed, columns in DRIFT_COLUMNS.items()
    )
    counts = materialize(unpivoted.groupBy(*group_keys, "value").count())
    totals = (
        counts.groupBy(group_keys)
        .agg(F.sum("count").alias("row_count"))
        .withColumn("baseline_rows", sum_prior_loads("row_count", "column_name"))
        .filter("baseline_rows IS NOT NULL")
    )
    share = F.col("count") / F.col("row_count")
    share_delta = share - F.zeroifnull("earlier") / F.col("baseline_rows")
    with_baseline = counts.withColumn(
        "earlier", sum_prior_loads("count", "column_name", "value")
    )
    return (
        lookup(with_baseline, totals, group_keys, "inner")
        .groupBy(*group_keys, "row_count", "baseline_rows")
        .agg(
            F.count_if(F.isnull("earlier")).alias("new_values"),
            sum_or_zero(F.when(F.isnull("value"), share)).alias("null_share"),
            F.least(F.sum(F.greatest(share_delta, F.lit(0.0))), F.lit(1.0)).alias(
                "distance"
            ),
        )
    )
