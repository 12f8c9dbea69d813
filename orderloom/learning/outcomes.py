"""Predict order outcomes.

Each model is trained on orders purchased before ``split_at`` and scores orders purchased from then on.
The actual outcome, where known, is returned alongside the prediction, so accuracy is measured on
held-out orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from orderloom.functions.dates import TimestampLike, timestamp_literal
from orderloom.functions.sql_text import aggregate, alias_expressions
from orderloom.learning.fitting import (
    indicator,
    clipped_log1p,
    target_encode_sellers,
    with_ridge_prediction,
    with_logistic_probability,
)
from orderloom.models.layers import ModelGraph
from orderloom.models.marts import ABANDONED_STATUSES
from orderloom.operators.joins import lookup_join
from orderloom.reports.bridges import orders_with_customer
from orderloom.session import materialize, materialize_all
from orderloom.warehouse import Source, open_models

SPLIT_DATE = date(2024, 7, 1)

_MAX_DELIVERY_DAYS = 180
_HAS_VALID_PROMISED_DAYS = f"promised_days BETWEEN 1 AND {_MAX_DELIVERY_DAYS}"
_SELLER_ENCODING_FEATURES = {
    name: f"coalesce({name}, 0)" for name in ("mean_record", "worst_record")
}

# Features available when the order is placed.
_PURCHASE_TIME_FEATURES = {
    "log_promise": clipped_log1p(
        f"if({_HAS_VALID_PROMISED_DAYS}, promised_days, 0)", _MAX_DELIVERY_DAYS
    ),
    "has_promise": indicator(_HAS_VALID_PROMISED_DAYS),
    "log_sellers": clipped_log1p("sellers", 20),
    "has_lines": indicator("sellers > 0"),
    "log_freight": clipped_log1p("dearest.freight", 200),
    "has_freight": indicator("dearest.freight > 0"),
    "log_grams": clipped_log1p("grams", 50_000),
    "stays_in_state": indicator(
        "first_state = customer_state AND last_state = customer_state"
    ),
    "before_weekend": indicator("weekday(date(purchased_at)) IN (4, 5)"),
    "peak_season": indicator("month(date(purchased_at)) >= 11"),
    **_SELLER_ENCODING_FEATURES,
}

# Features available when the review is requested.
_REVIEW_TIME_FEATURES = {
    "arrived": indicator("delivered_at IS NOT NULL"),
    "delivered": indicator("is_delivered"),
    **{
        status: indicator(f"order_status = '{status}'") for status in ABANDONED_STATUSES
    },
    "late": indicator("delivered_at > estimated_delivery_at"),
    "log_days_late": clipped_log1p("days_vs_estimate", 14),
    "log_days": clipped_log1p("days_to_deliver", _MAX_DELIVERY_DAYS),
    "log_days_to_ship": clipped_log1p(
        "datediff(date(shipped_at), date(purchased_at))", _MAX_DELIVERY_DAYS
    ),
    "log_lines": clipped_log1p("lines", 50),
    **_SELLER_ENCODING_FEATURES,
}

_DELIVERY_COLUMNS = (
    "purchased_at",
    "delivered_at",
    "estimated_delivery_at",
    "days_to_deliver",
    "is_delivered",
)


def _with_target(
    orders: DataFrame, label_sql: str, split_at: TimestampLike
) -> DataFrame:
    """Add the label as ``target``, leaving it null for orders outside the training set."""
    return orders.withColumn(
        "target",
        when(
            col("purchased_at") < timestamp_literal(split_at),
            expr(f"double({label_sql})"),
        ),
    )


def _filter_scoring_orders(orders: DataFrame, split_at: TimestampLike) -> DataFrame:
    return orders.filter(col("purchased_at") >= timestamp_literal(split_at))


def _build_shipments(models: ModelGraph) -> DataFrame:
    """Return one row per order and seller, with the seller's state and the maximum item weight and freight cost."""
    order_items = models.table(
        "stg_order_items", "order_id", "product_id", "seller_id", "freight_value"
    )
    items_with_weight = lookup_join(
        order_items,
        models.table("dim_products", "product_id", "product_weight_g"),
        "product_id",
    )
    shipments = aggregate(
        items_with_weight,
        ["order_id", "seller_id"],
        freight="max(freight_value)",
        grams="max(product_weight_g)",
    )
    return lookup_join(
        shipments, models.table("stg_sellers", "seller_id", "seller_state"), "seller_id"
    )


def _with_expected_log_days(
    models: ModelGraph, split_at: TimestampLike, longest_days: int = _MAX_DELIVERY_DAYS
) -> DataFrame:
    """Return orders with their outcomes and the log delivery time predicted from purchase-time features."""
    outcomes = orders_with_customer(
        models, "order_id", *_DELIVERY_COLUMNS, "customer_state"
    ).selectExpr(
        "order_id",
        "purchased_at",
        "customer_state",
        "cast(estimated_delivery_at - purchased_at AS bigint) / (24 * 60 * 60) AS promised_days",
        "if(is_delivered AND days_to_deliver >= 0, days_to_deliver, NULL) AS actual_days",
        "if(is_delivered, delivered_at > estimated_delivery_at, NULL) AS is_late",
    )
    log_days = (
        f"if(actual_days IS NULL, NULL, {clipped_log1p('actual_days', longest_days)})"
    )
    orders, shipments = materialize_all(
        _with_target(outcomes, log_days, split_at), _build_shipments(models)
    )
    shipment_stats = aggregate(
        shipments,
        ["order_id"],
        sellers="count(*)",
        grams="max(grams)",
        dearest="max(struct(freight, seller_state))",
        first_state="min(seller_state)",
        last_state="max(seller_state)",
    )
    features_df = materialize(
        orders.join(shipment_stats, "order_id", "left")
        .join(target_encode_sellers(shipments, orders), "order_id", "left")
        .selectExpr(
            *orders.columns,
            "dearest.seller_state",
            *alias_expressions(_PURCHASE_TIME_FEATURES),
        )
    )
    return with_ridge_prediction(
        features_df,
        "target",
        list(_PURCHASE_TIME_FEATURES),
        ["customer_state", "seller_state"],
        "log_days",
    )


def delivery_days_model(
    spark: SparkSession,
    source: Source,
    split_at: TimestampLike = SPLIT_DATE,
    longest_days: int = _MAX_DELIVERY_DAYS,
) -> DataFrame:
    """Predict delivery time in days from purchase-time features.

    The model is fitted on a log scale, so it predicts a typical time that slow outliers do not inflate.
    Labels and predictions are capped at ``longest_days``, since longer times come from placeholder dates.
    """
    orders = _with_expected_log_days(open_models(spark, source), split_at, longest_days)
    predicted_days = f"least(expm1(greatest(log_days, 0)), {longest_days})"
    return _filter_scoring_orders(orders, split_at).selectExpr(
        "order_id", "actual_days", f"{predicted_days} AS predicted_days"
    )


def late_delivery_model(
    spark: SparkSession, source: Source, split_at: TimestampLike = SPLIT_DATE
) -> DataFrame:
    """Predict, at purchase time, the probability that an order will miss its promised delivery date.

    Late orders are too rare to estimate route and seller effects, but every delivery provides a duration.
    The classifier is therefore trained on the slack between the promised and predicted delivery times.
    """
    features = {
        "slack": f"if(promised_days IS NULL, 0, {clipped_log1p('promised_days', _MAX_DELIVERY_DAYS)} - log_days)",
        "has_slack": indicator("promised_days IS NOT NULL"),
    }
    orders = _with_expected_log_days(open_models(spark, source), split_at).selectExpr(
        "*", *alias_expressions(features)
    )
    predictions = with_logistic_probability(
        _with_target(orders, "is_late", split_at),
        "target",
        list(features),
        "late_probability",
    )
    return _filter_scoring_orders(predictions, split_at).select(
        "order_id", "is_late", "late_probability"
    )


def low_review_model(
    spark: SparkSession, source: Source, split_at: TimestampLike = SPLIT_DATE
) -> DataFrame:
    """Predict the probability of a review score of 1 or 2, given the order's fulfilment outcome."""
    models = open_models(spark, source)
    fact_columns = (
        "order_id",
        *_DELIVERY_COLUMNS,
        "order_status",
        "shipped_at",
        "days_vs_estimate",
        "review_score",
    )
    outcomes = models.table("fct_orders", *fact_columns).selectExpr(
        "*", "if(review_score BETWEEN 1 AND 5, review_score <= 2, NULL) AS is_low"
    )
    order_items = models.table("stg_order_items", "order_id", "seller_id")
    orders, shipments = materialize_all(
        _with_target(outcomes, "is_low", split_at),
        aggregate(order_items, order_items.columns, lines="count(*)"),
    )
    features_df = materialize(
        orders.join(
            aggregate(shipments, ["order_id"], lines="sum(lines)"), "order_id", "left"
        )
        .join(target_encode_sellers(shipments, orders), "order_id", "left")
        .selectExpr(
            "order_id",
            "purchased_at",
            "is_low",
            "target",
            *alias_expressions(_REVIEW_TIME_FEATURES),
        )
    )
    predictions = with_logistic_probability(
        features_df, "target", list(_REVIEW_TIME_FEATURES), "low_probability"
    )
    return _filter_scoring_orders(predictions, split_at).select(
        "order_id", "is_low", "low_probability"
    )
