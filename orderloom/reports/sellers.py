"""Seller performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from orderloom.functions.amounts import ratio
from orderloom.functions.sql_text import aggregate, inline_records
from orderloom.operators.effects import fit_crossed_effects
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import with_ranks
from orderloom.reports.bridges import orders_with_customer
from orderloom.session import materialize
from orderloom.warehouse import Source, open_models


def seller_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank reviewed sellers by average review score, overall and within each state."""
    columns = ("seller_id", "seller_state", "total_orders", "avg_review_score")
    sellers = open_models(spark, source).table("dim_sellers", *columns)
    rank_partitions = {"overall_rank": [], "state_rank": ["seller_state"]}
    return with_ranks(
        materialize(sellers.dropna(subset="avg_review_score")),
        "avg_review_score",
        rank_partitions,
    )


def gmv_seller_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's GMV change from the previous calendar month.

    The change is attributed to starting (current month only), growing, shrinking and stopping
    (previous month only) sellers. Items with a null seller are treated as a single seller.
    """
    models = open_models(spark, source)
    order_items = models.table("stg_order_items", "order_id", "seller_id", "price")
    shipments = aggregate(order_items, ["order_id", "seller_id"], amount="sum(price)")
    shipments_with_month = lookup_join(
        shipments,
        models.table("fct_orders", "order_id", "order_month").dropna(),
        "order_id",
        how="inner",
    )
    monthly_sales = aggregate(
        shipments_with_month,
        ["seller_id", "order_month"],
        amount="coalesce(sum(amount), 0)",
    )
    current_and_next_month = [
        {"order_month": "order_month", "sold": "amount", "sold_before": "NULL"},
        {
            "order_month": "order_month + INTERVAL 1 MONTH",
            "sold": "NULL",
            "sold_before": "amount",
        },
    ]
    seller_months = aggregate(
        monthly_sales.selectExpr("seller_id", inline_records(current_and_next_month)),
        ["seller_id", "order_month"],
        sold="max(sold)",
        sold_before="max(sold_before)",
    )
    component_exprs = {
        "previous_gmv": "sold_before",
        "from_starting_sellers": "if(sold_before IS NULL, sold, 0)",
        "from_growing_sellers": "greatest(sold - sold_before, 0)",
        "from_shrinking_sellers": "least(sold - sold_before, 0)",
        "from_stopping_sellers": "if(sold IS NULL, -sold_before, 0)",
    }
    sum_exprs = {
        name: f"coalesce(sum({expr}), 0)" for name, expr in component_exprs.items()
    }
    return aggregate(
        seller_months, ["order_month"], **sum_exprs, gmv="sum(sold)"
    ).dropna(subset="gmv")


def seller_shipping_deadlines(spark: SparkSession, source: Source) -> DataFrame:
    """Count each seller's missed shipping deadlines and how many of those orders were delivered late.

    A seller's deadline for an order is the earliest ``shipping_limit_at`` among its items in that order.
    """
    models = open_models(spark, source)
    shipments = (
        models.table("stg_order_items", "order_id", "seller_id", "shipping_limit_at")
        .dropna()
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_at").alias("deadline"))
    )
    orders = models.table(
        "stg_orders", "order_id", "shipped_at", "delivered_at", "estimated_delivery_at"
    ).dropna(subset="shipped_at")
    missed_deadline = col("shipped_at") > col("deadline")
    delivered_late = col("delivered_at") > col("estimated_delivery_at")
    return (
        lookup_join(shipments, orders, "order_id", how="inner")
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipment_count"),
            count_if(missed_deadline).alias("missed_count"),
            ratio(count_if(missed_deadline), count("*")).alias("missed_rate"),
            count_if(missed_deadline & delivered_late).alias("missed_and_late_count"),
        )
    )


def seller_adjusted_delivery_days(
    spark: SparkSession, source: Source, shrinkage: float = 10
) -> DataFrame:
    """Estimate each seller's delivery time in days, controlling for destination state.

    The unadjusted mean penalizes sellers that serve remote states. ``adjusted_days`` is the overall
    mean plus the seller effect, which is regularized towards zero as if the seller had ``shrinkage``
    additional average orders.
    """
    models = open_models(spark, source)
    shipments = (
        models.table("stg_order_items", "order_id", "seller_id").dropna().distinct()
    )
    orders = orders_with_customer(
        models, "order_id", "is_delivered", "days_to_deliver", "customer_state"
    )
    delivered_orders = orders.filter("is_delivered AND days_to_deliver >= 0")
    observations = lookup_join(shipments, delivered_orders, "order_id", how="inner")
    seller_estimates = fit_crossed_effects(
        observations, "seller_id", "customer_state", "days_to_deliver", shrinkage
    )
    return seller_estimates.toDF(
        "seller_id", "order_count", "avg_days", "adjusted_days"
    )
