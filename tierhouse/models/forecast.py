"""Forecast daily units per brand as the brand's recent level times the weekly seasonality of all brands.

The full history is used, with exponentially decaying weights. The level tracks sustained shifts but is robust to
isolated spikes, such as a single wholesale order.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.amounts import sum_or_zero
from tierhouse.reports import facts
from tierhouse.session import materialize
from tierhouse.sources.archive import Source, open_archive

# Decay half-lives in days: short for a brand's level, long for its share of total sales.
LEVEL_HALF_LIFE = 7
SHARE_HALF_LIFE = 91
# A day is an isolated spike if its units exceed SPIKE_FACTOR times those of every other day within the radius.
SPIKE_FACTOR = 3
SPIKE_RADIUS_DAYS = 14
# Pseudo-count that shrinks low-volume estimates towards the long-run share and uniform weekday factors.
PRIOR_UNITS = 20


def brand_sales_forecast(
    spark: SparkSession, source: Source, month: date = date(2024, 2, 1)
) -> DataFrame:
    """Return forecast and actual daily units per brand for `month`, forecasting from earlier sales only."""
    sales = facts.brand_sales(open_archive(spark, source))
    daily_sales = materialize(
        sales.groupBy("id_marca", "data").agg(sum_or_zero("qtd_produto").alias("units"))
    )
    _, days_in_month = calendar.monthrange(month.year, month.month)
    forecasts = forecast_units(daily_sales, month.replace(day=1), days_in_month)
    return forecasts.join(daily_sales, ["id_marca", "data"], "left").select(
        "id_marca",
        "data",
        F.zeroifnull("units").alias("actual_units"),
        "forecast_units",
    )


def forecast_units(daily_sales: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return `forecast_units` for `horizon_days` days from `start`, for each brand with history before `start`."""
    history = daily_sales.filter(F.col("data") < start)
    factors = _weekday_factors(history)
    levels = _estimate_levels(history, start, factors)
    horizon = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(horizon_days - 1)))
    )
    forecast = F.col("level") * F.lit(factors)[F.weekday("data")]
    return levels.withColumn("data", horizon).select(
        "id_marca", "data", forecast.alias("forecast_units")
    )


def _estimate_levels(
    history: DataFrame, start: date, factors: list[float]
) -> DataFrame:
    """Estimate each brand's daily `level` as its long-run share of recent sales, adjusted by its own recent sales."""

    def sum_decayed_units(half_life: int) -> Column:
        return F.greatest(
            F.sum(
                F.col("units") * 0.5 ** (F.datediff(F.lit(start), "data") / half_life)
            ),
            F.lit(0.0),
        )

    brands = (
        _cap_isolated_spikes(history)
        .groupBy("id_marca")
        .agg(
            sum_decayed_units(SHARE_HALF_LIFE).alias("overall"),
            sum_decayed_units(LEVEL_HALF_LIFE).alias("recent"),
        )
    )
    recent_share = (
        brands.agg(F.try_divide(F.sum("recent"), F.sum("overall"))).first()[0] or 0.0
    )
    expected = F.col("overall") * recent_share
    correction = (F.col("recent") + PRIOR_UNITS) / (expected + PRIOR_UNITS)

    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    last_week_weight = sum(
        decay**age * factors[(start - timedelta(age)).weekday()] for age in range(1, 8)
    )
    return brands.select(
        "id_marca",
        (expected * correction * (1 - decay**7) / last_week_weight).alias("level"),
    )


def _cap_isolated_spikes(history: DataFrame) -> DataFrame:
    """Cap isolated spikes at the maximum of the surrounding days. Two similar spikes close together are both kept."""
    window = Window.partitionBy("id_marca").orderBy(F.unix_date("data"))
    window_frames = (
        window.rangeBetween(-SPIKE_RADIUS_DAYS, -1),
        window.rangeBetween(1, SPIKE_RADIUS_DAYS),
    )
    surrounding_max = F.greatest(
        *(F.max("units").over(window_frame) for window_frame in window_frames)
    )
    is_spike = (surrounding_max > 0) & (F.col("units") > SPIKE_FACTOR * surrounding_max)
    return history.withColumn(
        "units", F.when(is_spike, surrounding_max).otherwise(F.col("units"))
    )


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return seasonal factors, Monday first: each weekday's smoothed median units over the mean of all seven."""
    daily_totals = history.groupBy("data").agg(F.sum("units").alias("units"))
    medians = dict(
        daily_totals.groupBy(F.weekday("data")).agg(F.median("units")).collect()
    )
    smoothed_units = [
        max(medians.get(weekday, 0), 0) + PRIOR_UNITS for weekday in range(7)
    ]
    return [7 * weekday_units / sum(smoothed_units) for weekday_units in smoothed_units]
