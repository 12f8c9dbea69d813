"""Sales and payment reports.

Gross merchandise value (GMV) is the sum of item prices, excluding freight. Orders are included
regardless of status. Those without a valid purchase timestamp are grouped under a null day or month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    grouping,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from orderloom.functions.amounts import ratio, round_to_cents, total
from orderloom.functions.dates import (
    TimestampLike,
    timestamp_literal,
    month_index,
    start_of_day,
)
from orderloom.models.staging import ENGLISH_CATEGORY, ORDERS
from orderloom.operators.joins import lookup_join
from orderloom.reports.bridges import lines_with_category, orders_with_customer
from orderloom.warehouse import Source, open_models

_AMOUNT_TOLERANCE = 0.005


def gmv_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order count, item count, GMV, freight and payments by purchase date."""
    metric_columns = ("items_count", "items_revenue", "freight_total", "total_paid")
    orders = open_models(spark, source).table(
        "fct_orders", "order_date", *metric_columns
    )
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"),
        F.sum("items_count").alias("item_count"),
        F.sum("items_revenue").alias("gmv"),
        F.sum("freight_total").alias("freight_total"),
        F.sum("total_paid").alias("total_paid"),
    )


def gmv_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return GMV and average order value by purchase month, with the previous calendar month's GMV."""
    orders = open_models(spark, source).table(
        "fct_orders", "order_month", "items_revenue"
    )
    monthly_totals = orders.groupBy("order_month").agg(
        count("*").alias("order_count"), F.sum("items_revenue").alias("gmv")
    )
    month_window = Window.orderBy("order_month")
    month = month_index("order_month")
    is_consecutive = lag(month).over(month_window) == month - 1
    return monthly_totals.withColumns(
        {
            "avg_ticket": ratio("gmv", "order_count"),
            "previous_gmv": when(is_consecutive, lag("gmv").over(month_window)),
        }
    )


def revenue_on_day(
    spark: SparkSession, source: Source, day: date | str = date(2024, 11, 29)
) -> DataFrame:
    """Return one row with the order count, total paid and GMV for orders purchased on ``day``."""
    models = open_models(spark, source)
    if "fct_orders" not in models.stored:
        # Stage only orders that have a version with this purchase date, since no others can match.
        order_versions = ORDERS.typed(models.table(ORDERS.source), ["purchased_at"])
        candidate_orders = order_versions.filter(
            start_of_day("purchased_at") == timestamp_literal(day)
        )
        models = models.for_orders(candidate_orders.select("order_id"))
    orders = models.table(
        "fct_orders", "order_month", "order_date", "items_revenue", "total_paid"
    )
    month_filter = col("order_month") == trunc(
        timestamp_literal(day).cast("date"), "month"
    ).cast("timestamp_ntz")
    return orders.filter(
        month_filter & (col("order_date") == timestamp_literal(day))
    ).agg(
        timestamp_literal(day).alias("order_date"),
        count("*").alias("order_count"),
        total("total_paid").alias("total_paid"),
        total("items_revenue").alias("gmv"),
    )


def gmv_restatement(
    spark: SparkSession, source: Source, reported_at: TimestampLike = date(2024, 12, 1)
) -> DataFrame:
    """Compare monthly orders and GMV as of ``reported_at`` with current values, after late data and corrections."""
    models = open_models(spark, source)
    compared_columns = ("order_month", "items_revenue")
    reported_orders, current_orders = (
        snapshot.table("fct_orders", "order_id", *compared_columns).select(
            "order_id", struct(*compared_columns).alias(side)
        )
        for side, snapshot in (
            ("then", models.loaded_before(reported_at)),
            ("now", models),
        )
    )

    # An order with a corrected purchase time counts in its old month as reported and its new month as restated.
    months = array_distinct(array_compact(array("then", "now"))["order_month"])
    orders = reported_orders.join(current_orders, "order_id", "full").withColumn(
        "order_month", explode(months)
    )
    reported_gmv, current_gmv = (
        when(
            col(f"{side}.order_month").eqNullSafe(col("order_month")),
            col(f"{side}.items_revenue"),
        )
        for side in ("then", "now")
    )
    return orders.groupBy("order_month").agg(
        count(reported_gmv).alias("orders_then"),
        count(current_gmv).alias("orders_now"),
        total(reported_gmv).alias("gmv_then"),
        total(current_gmv).alias("gmv_now"),
        count_if(F.abs(current_gmv - reported_gmv) > _AMOUNT_TOLERANCE).alias(
            "restated_orders"
        ),
    )


def ticket_by_state_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average spend per order by customer state and product category."""
    models = open_models(spark, source)
    category_spend = (
        lines_with_category(models)
        .groupBy("order_id", ENGLISH_CATEGORY)
        .agg(F.sum("price").alias("spend"))
    )
    orders = orders_with_customer(models, "order_id", "customer_state")
    return (
        lookup_join(category_spend, orders, "order_id", how="inner")
        .groupBy("customer_state", ENGLISH_CATEGORY)
        .agg(count("*").alias("order_count"), total("spend").alias("revenue"))
        .withColumn("avg_ticket", ratio("revenue", "order_count"))
    )


def gmv_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate item count, distinct orders and GMV by every subset of month, state and category.

    ``grain`` lists the grouping dimensions, distinguishing subtotals from null dimension values. Each
    order has one month and one state, so order counts are additive across both. Orders only need separate
    counts with and without category, which expands the item rows 2x instead of the 8x of a full cube.
    """
    models = open_models(spark, source)
    measures = [
        total(name).alias(name) for name in ("item_count", "order_count", "gmv")
    ]
    order_totals = (
        lines_with_category(models)
        .groupingSets(
            [["order_id", ENGLISH_CATEGORY], ["order_id"]], "order_id", ENGLISH_CATEGORY
        )
        .agg(
            (grouping(ENGLISH_CATEGORY) == 0).alias("by_category"),
            count("*").alias("item_count"),
            lit(1).alias("order_count"),
            F.sum("price").alias("gmv"),
        )
    )
    month = ["order_month"]
    state = ["customer_state"]
    category = [ENGLISH_CATEGORY, "by_category"]
    base_totals = (
        lookup_join(
            order_totals,
            orders_with_customer(models, "order_id", *month, *state),
            "order_id",
            how="inner",
        )
        .groupBy(*month, *state, *category)
        .agg(*measures)
    )
    grain_label = concat_ws(
        "+",
        when(grouping(*month) == 0, "month"),
        when(grouping(*state) == 0, "state"),
        when(col("by_category"), "category"),
    )
    grouping_sets = [
        month + state + category,
        month + category,
        state + category,
        category,
    ]
    return (
        base_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            when(grain_label == "", "total").otherwise(grain_label).alias("grain"),
            *measures,
        )
        .select(
            "grain",
            *month,
            *state,
            ENGLISH_CATEGORY,
            "item_count",
            "order_count",
            "gmv",
        )
    )


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment amount, share and average installments by order month and payment type."""
    models = open_models(spark, source)
    payments = models.table(
        "stg_order_payments",
        "order_id",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
    order_totals = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("amount"),
        F.sum(col("payment_installments").cast("double")).alias("installments"),
        count("payment_installments").alias("with_installments"),
    )
    monthly_mix = (
        lookup_join(
            order_totals,
            models.table("fct_orders", "order_id", "order_month"),
            "order_id",
            how="inner",
        )
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            total("amount").alias("amount"),
            ratio(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
        )
        .withColumn(
            "month_amount", F.sum("amount").over(Window.partitionBy("order_month"))
        )
    )
    share = when(
        expr(round_to_cents("month_amount")) != 0, ratio("amount", "month_amount")
    )
    return monthly_mix.select(
        "order_month",
        "payment_type",
        "payment_count",
        "order_count",
        "amount",
        share.alias("amount_share"),
        "avg_installments",
    )
