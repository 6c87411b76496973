"""Reports comparing brand revenue with monthly sales targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.amounts import cents, safe_divide
from tierhouse.functions.columns import all_not_null
from tierhouse.operators.joins import lookup
from tierhouse.reports import facts
from tierhouse.sources.archive import Source, open_archive

BRAND_MONTH_KEYS = ["ano", "mes", "id_marca"]


def target_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue as a share of target for each brand and month that has sales or a target.

    Order lines are attributed to the order's month and the product's current brand. `attainment` is null
    unless the target is positive.
    """
    archive = open_archive(spark, source)
    sales = _with_year_month(facts.brand_sales(archive))
    revenues = sales.groupBy(BRAND_MONTH_KEYS).agg(
        F.sum(facts.line_value()).alias("revenue")
    )
    joined = (
        archive.current("meta")
        .filter(all_not_null(*BRAND_MONTH_KEYS))
        .join(revenues, BRAND_MONTH_KEYS, "full")
    )
    return facts.with_brand_name(joined, archive).select(
        *BRAND_MONTH_KEYS,
        "nome_marca",
        "vlr_meta",
        F.zeroifnull("revenue").alias("revenue"),
        safe_divide(F.zeroifnull("revenue"), F.col("vlr_meta")).alias("attainment"),
    )


def target_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each brand's month-to-date revenue with its prorated target, by day.

    The target is prorated evenly over the month, so a `pace` of 1 is on track. Only days with sales have a row.
    """
    archive = open_archive(spark, source)
    daily = (
        facts.brand_sales(archive)
        .groupBy("id_marca", "data")
        .agg(F.sum(facts.line_cents()).alias("day_cents"))
    )
    running_total = F.sum("day_cents").over(
        Window.partitionBy(BRAND_MONTH_KEYS).orderBy("data")
    )
    joined = lookup(
        _with_year_month(daily), archive.current("meta"), BRAND_MONTH_KEYS
    ).select(
        *daily.columns,
        running_total.alias("month_cents"),
        cents(F.col("vlr_meta")).alias("target_cents"),
    )
    actual = F.col("month_cents")
    target = F.col("target_cents")
    prorated = (
        target.cast("double") * F.dayofmonth("data") / F.dayofmonth(F.last_day("data"))
    )
    return joined.withColumns(
        {
            "pace": safe_divide(actual, prorated),
            "reached": F.when(target > 0, actual >= target),
        }
    )


def _with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"ano": F.year("data").cast("bigint"), "mes": F.month("data").cast("bigint")}
    )
