"""Survival analysis of delivery times and calibration of delivery estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, product, when

from orderloom.functions.dates import calendar_days_between
from orderloom.functions.sql_text import aggregate
from orderloom.models.marts import ABANDONED_STATUSES
from orderloom.reports.bridges import orders_with_customer
from orderloom.sources.registry import LOADED_AT
from orderloom.warehouse import Source, open_models


def delivery_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cumulative share of orders delivered by days since purchase, per purchase month.

    Averaging only delivered orders biases recent months, whose slow orders have not arrived yet. This
    uses the Kaplan-Meier estimator instead, with open orders right-censored at the last load.
    Abandoned orders and deliveries without a valid date are excluded.
    """
    models = open_models(spark, source)
    fact_columns = (
        "order_month",
        "order_status",
        "purchased_at",
        "is_delivered",
        "days_to_deliver",
    )
    last_load = models.table("raw_orders").agg(F.max(LOADED_AT)).scalar()
    censored_days = calendar_days_between("purchased_at", "last_load")
    durations = (
        models.table("fct_orders", *fact_columns)
        .filter(
            ~col("order_status").isin(*ABANDONED_STATUSES)
            | col("order_status").isNull()
        )
        .withColumn("last_load", last_load)
        .withColumn(
            "days",
            when(col("is_delivered"), col("days_to_deliver")).otherwise(censored_days),
        )
        .filter("days >= 0")
    )
    duration_counts = aggregate(
        durations,
        ["order_month", "days"],
        ended="count(*)",
        delivered_count="count_if(is_delivered)",
    )
    month_window = Window.partitionBy("order_month")
    survival_prob = product(1 - col("delivered_count") / col("waiting_count")).over(
        month_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting_count", F.sum("ended").over(month_window.orderBy(desc("days")))
        )
        .filter("delivered_count > 0")
        .select(
            "order_month",
            "days",
            "waiting_count",
            "delivered_count",
            (1 - survival_prob).alias("delivered_share"),
        )
    )


def promise_calibration(
    spark: SparkSession, source: Source, target_percent: int = 95
) -> DataFrame:
    """Return the days to shift each state's delivery estimates to reach an on-time rate of ``target_percent``.

    Includes delivered orders and overdue open orders (``overdue_count``), which count as late under
    any shift. ``kept_share`` is the on-time rate achieved by ``promise_shift_days``. If the target is
    unreachable, the shift is null and ``kept_share`` is the highest achievable rate. A negative shift
    means estimates can be moved earlier. Estimates refer to the start of the day, so an order is only
    guaranteed to be on time if its estimate is at least the day after delivery.
    """
    models = open_models(spark, source)
    fact_columns = (
        "order_status",
        "is_delivered",
        "delivered_at",
        "estimated_delivery_at",
        "days_vs_estimate",
    )
    last_load = models.table("raw_orders").agg(F.max(LOADED_AT)).scalar()
    is_abandoned = coalesce(col("order_status").isin(*ABANDONED_STATUSES), lit(False))
    is_overdue = expr(
        "NOT is_delivered AND delivered_at IS NULL AND estimated_delivery_at < last_load"
    )
    eligible_orders = (
        orders_with_customer(models, "customer_state", *fact_columns)
        .withColumns(
            {
                "last_load": last_load,
                "shift": expr("if(is_delivered, days_vs_estimate + 1, NULL)"),
            }
        )
        .filter(col("shift").isNotNull() | (is_overdue & ~is_abandoned))
    )
    state_window = "PARTITION BY customer_state"
    shift_counts = aggregate(
        eligible_orders,
        ["customer_state", "shift"],
        size="count(*)",
        delivered="count(shift)",
    ).selectExpr(
        "*",
        f"sum(delivered) OVER ({state_window} ORDER BY shift) AS kept",
        f"sum(size) OVER ({state_window}) AS promised",
    )
    meets_target = f"shift IS NOT NULL AND 100 * kept >= {target_percent} * promised"
    return aggregate(
        shift_counts,
        ["customer_state"],
        order_count="sum(size)",
        overdue_count="sum(size - delivered)",
        avg_days_vs_estimate="try_divide(sum((shift - 1) * delivered), sum(delivered))",
        promise_shift_days=f"min(shift) FILTER (WHERE {meets_target})",
        kept_share=f"coalesce(min(kept) FILTER (WHERE {meets_target}), max(kept)) / sum(size)",
    )
