"""Delivery reports: delivery rate, cycle time, on-time performance and backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from orderloom.functions.amounts import ratio, total
from orderloom.functions.dates import date_of, elapsed_seconds
from orderloom.models.marts import ABANDONED_STATUSES
from orderloom.operators.calendars import fill_missing_dates
from orderloom.operators.ranking import exact_percentiles
from orderloom.reports.bridges import orders_with_customer
from orderloom.warehouse import Source, open_models

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}

_SECONDS_PER_HOUR = 3600


def delivery_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of orders currently marked as delivered, by purchase month."""
    orders = open_models(spark, source).table(
        "fct_orders", "order_month", "is_delivered"
    )
    monthly_counts = orders.groupBy("order_month").agg(
        count("*").alias("order_count"),
        count_if("is_delivered").alias("delivered_count"),
    )
    return monthly_counts.withColumn(
        "delivery_rate", ratio("delivered_count", "order_count")
    )


def on_time_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of delivered orders that met their delivery estimate, by purchase month.

    Deliveries missing the actual or estimated timestamp are not on time and are counted in ``undated_count``.
    """
    fact_columns = ("order_month", "is_delivered", "is_on_time", "days_vs_estimate")
    orders = open_models(spark, source).table("fct_orders", *fact_columns)
    is_delivered = col("is_delivered")
    monthly_counts = orders.groupBy("order_month").agg(
        count_if(is_delivered).alias("delivered_count"),
        count_if(is_delivered & col("is_on_time")).alias("on_time_count"),
        count_if(is_delivered & col("days_vs_estimate").isNull()).alias(
            "undated_count"
        ),
    )
    return monthly_counts.withColumn(
        "on_time_rate", ratio("on_time_count", "delivered_count")
    )


def _filter_delivered_with_duration(orders: DataFrame) -> DataFrame:
    return orders.filter(col("is_delivered") & col("days_to_deliver").isNotNull())


def cycle_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, median, p90 and maximum calendar days from purchase to delivery, by purchase month."""
    orders = open_models(spark, source).table(
        "fct_orders", "order_month", "is_delivered", "days_to_deliver"
    )
    percentiles = {"median_days": 50, "p90_days": 90, "max_days": 100}
    monthly_stats = exact_percentiles(
        _filter_delivered_with_duration(orders),
        ["order_month"],
        "days_to_deliver",
        percentiles,
    )
    return monthly_stats.withColumnsRenamed(
        {"row_count": "order_count", "mean": "avg_days"}
    )


def cycle_time_approx(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of delivery days by customer state using fixed-size sketches.

    Each estimate is an observed value with a relative rank error of at most ``rank_error`` within its state.
    """
    orders = orders_with_customer(
        open_models(spark, source), "customer_state", "is_delivered", "days_to_deliver"
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "days_to_deliver", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        _filter_delivered_with_duration(orders)
        .groupBy("customer_state")
        .agg(
            count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def fulfilment_stage_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median and p90 seconds spent in approval, handling and transit, by purchase month."""
    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            when(col(end) >= col(start), elapsed_seconds(start, end)).alias("seconds"),
        )
        for stage, (start, end) in STAGES.items()
    ]
    timestamp_columns = dict.fromkeys(
        column for bounds in STAGES.values() for column in bounds
    )
    orders = open_models(spark, source).table(
        "fct_orders", "order_month", *timestamp_columns
    )
    durations = orders.select("order_month", inline(array(*stage_structs))).dropna(
        subset="seconds"
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    stage_stats = exact_percentiles(
        durations,
        ["order_month", "stage"],
        "seconds",
        percentiles,
        bucket_width=_SECONDS_PER_HOUR,
    )
    return stage_stats.withColumnRenamed("row_count", "order_count").drop("mean")


def review_score_by_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize review scores of delivered orders by days before or after the estimated delivery date."""
    orders = open_models(spark, source).table(
        "fct_orders", "is_delivered", "days_vs_estimate", "review_score"
    )
    score = col("review_score")
    return (
        orders.filter(col("is_delivered") & score.between(1, 5))
        .groupBy("days_vs_estimate")
        .agg(
            count("*").alias("order_count"),
            avg(score).alias("avg_review_score"),
            count_if(score <= 2).alias("low_score_count"),
        )
        .withColumn("low_score_share", ratio("low_score_count", "order_count"))
    )


def _unpivot_events(orders: DataFrame, **event_dates: Column) -> DataFrame:
    """Unpivot to one row per order and ``event``, dropping events with a null ``report_date``."""
    events = [
        struct(lit(name).alias("event"), date.alias("report_date"))
        for name, date in event_dates.items()
    ]
    return orders.select("*", inline(array(*events))).dropna(subset="report_date")


def _is_event(event: str) -> Column:
    return col("event") == event


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of open and overdue orders, up to the last purchase date.

    The counts are running sums of backlog entry and exit events, so the processing cost per order
    does not depend on how long it stays open.
    """
    fact_columns = (
        "order_status",
        "is_delivered",
        "purchased_at",
        "delivered_at",
        "estimated_delivery_at",
    )
    orders = (
        open_models(spark, source)
        .table("fct_orders", *fact_columns)
        .dropna(subset="purchased_at")
    )
    purchase_date = date_of("purchased_at")
    delivery_date = date_of("delivered_at")
    due_date = date_of("estimated_delivery_at")
    is_excluded = coalesce(
        col("order_status").isin(*ABANDONED_STATUSES), lit(False)
    ) | (col("is_delivered") & delivery_date.isNull())
    enters_backlog = ~is_excluded & (
        delivery_date.isNull() | (delivery_date > purchase_date)
    )
    becomes_overdue = (
        enters_backlog
        & due_date.isNotNull()
        & (delivery_date.isNull() | (delivery_date > due_date))
    )
    events = _unpivot_events(
        orders,
        purchased=purchase_date,
        opened=when(enters_backlog, purchase_date),
        closed=when(enters_backlog, delivery_date),
        fell_due=when(becomes_overdue, greatest(purchase_date, due_date)),
        caught_up=when(becomes_overdue, delivery_date),
    )
    daily_changes = events.groupBy("report_date").agg(
        F.max(when(_is_event("purchased"), col("report_date"))).alias("last_purchase"),
        (count_if(_is_event("opened")) - count_if(_is_event("closed"))).alias(
            "open_orders"
        ),
        (count_if(_is_event("fell_due")) - count_if(_is_event("caught_up"))).alias(
            "overdue_orders"
        ),
    )
    changes_in_range = (
        daily_changes.withColumn(
            "last_purchase", F.max("last_purchase").over(Window.partitionBy())
        )
        .filter(col("report_date") <= col("last_purchase"))
        .drop("last_purchase")
    )
    cumulative_window = Window.orderBy("report_date")
    return fill_missing_dates(changes_in_range, "report_date").withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("open_orders", "overdue_orders")
        }
    )


def daily_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by purchase date and on-time deliveries by delivery date, with rolling seven-day metrics."""
    fact_columns = (
        "purchased_at",
        "delivered_at",
        "items_revenue",
        "is_delivered",
        "is_on_time",
    )
    events = _unpivot_events(
        open_models(spark, source).table("fct_orders", *fact_columns),
        sale=date_of("purchased_at"),
        delivery=when(col("is_delivered"), date_of("delivered_at")),
    )
    daily_totals = events.groupBy("report_date").agg(
        count_if(_is_event("sale")).alias("order_count"),
        total(when(_is_event("sale"), col("items_revenue"))).alias("gmv"),
        count_if(_is_event("delivery")).alias("delivered_count"),
        count_if(_is_event("delivery") & col("is_on_time")).alias("on_time_count"),
    )
    window_7d = Window.orderBy("report_date").rowsBetween(-6, 0)
    on_time_7d = F.sum("on_time_count").over(window_7d)
    delivered_7d = F.sum("delivered_count").over(window_7d)
    return fill_missing_dates(daily_totals, "report_date").withColumns(
        {
            "gmv_7d": F.sum("gmv").over(window_7d),
            "on_time_rate_7d": ratio(on_time_7d, delivered_7d),
        }
    )
