"""Forecast daily sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    weekday,
    when,
)

from orderloom.functions.amounts import zero_if_null, ratio, total
from orderloom.functions.dates import date_of
from orderloom.operators.calendars import fill_missing_dates
from orderloom.operators.joins import union_all
from orderloom.session import create_small_df
from orderloom.warehouse import Source, open_models

# Half-lives, in days, of the exponential weights for the trend and the weekly seasonality.
TREND_HALF_LIFE = 90
PATTERN_HALF_LIFE = 365

# Damp the trend when the history is much shorter than this many days, as the slope is then unreliable.
_TREND_DAMPING_DAYS = 28

# Cap daily values at a multiple of the 90th percentile, and at an absolute limit so sums cannot overflow.
_MAX_PEAK_DAYS = 3
_MAX_VALUE = 1e100


def forecast_series(daily_df: DataFrame, start: date, days: int) -> DataFrame:
    """Return ``day``, actual ``value`` and ``forecast`` for ``days`` days from ``start``, fitted on earlier days.

    The forecast is a linear trend multiplied by a day-of-week factor. Outliers are clipped so that
    a mistyped price cannot skew it. ``daily_df`` has one row per day, so window sizes depend only
    on the date range, not on the volume of the underlying data.
    """
    days_ahead = datediff("day", lit(start))
    horizon_bounds = [
        (date.fromordinal(start.toordinal() + offset),) for offset in (0, days - 1)
    ]
    padded = union_all(
        [
            daily_df.filter(days_ahead < days),
            create_small_df(daily_df.sparkSession, horizon_bounds, "day date"),
        ]
    )
    series = fill_missing_dates(
        padded.groupBy("day").agg(total("value").alias("value")), "day"
    )
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(weekday("day"))

    def historical_ewma(
        value: Column, half_life: int, window: WindowSpec, weight: Column | int = 1
    ) -> Column:
        weights = when(days_ahead < 0, F.pow(2.0, days_ahead / half_life) * weight)
        return ratio(F.sum(weights * value).over(window), F.sum(weights).over(window))

    def trend_mean(value: Column) -> Column:
        return historical_ewma(value, TREND_HALF_LIFE, global_window, col("factor"))

    past_sales = when(
        (days_ahead < 0) & (col("value") > 0), least("value", lit(_MAX_VALUE))
    )
    p90_sales = percentile(past_sales, 0.9).over(global_window)
    clipped = series.withColumn(
        "usual", least(zero_if_null(past_sales), _MAX_PEAK_DAYS * p90_sales)
    )
    weekday_mean, mean = (
        historical_ewma(col("usual"), PATTERN_HALF_LIFE, window)
        for window in (weekday_window, global_window)
    )
    with_seasonality = clipped.withColumn(
        "factor", coalesce(ratio(weekday_mean, mean), lit(1.0))
    )
    level = ratio("usual", "factor")
    centered = with_seasonality.withColumns(
        {"offset": days_ahead - trend_mean(days_ahead), "mean_level": trend_mean(level)}
    )
    offset = col("offset")
    slope = ratio(
        trend_mean(offset * level), trend_mean(offset * offset) + _TREND_DAMPING_DAYS**2
    )
    forecast = zero_if_null((col("mean_level") + slope * offset) * col("factor"))
    return centered.select(
        "day", "value", greatest(forecast, lit(0.0)).alias("forecast")
    ).filter(days_ahead >= 0)


def gmv_forecast(
    spark: SparkSession, source: Source, start: date = date(2024, 10, 1), days: int = 28
) -> DataFrame:
    """Forecast daily GMV from the history before the start date and return it alongside the actuals."""
    orders = open_models(spark, source).table(
        "fct_orders", "order_date", "items_revenue"
    )
    daily_gmv = orders.groupBy(date_of("order_date").alias("day")).agg(
        F.sum("items_revenue").alias("value")
    )
    return forecast_series(daily_gmv, start, days).toDF(
        "forecast_date", "actual_gmv", "forecast_gmv"
    )
