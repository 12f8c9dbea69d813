"""Build the marts from staging tables.

Order lines, payments and reviews are always aggregated to one row per order before joining. This
avoids join fan-out and spreads a skewed order or seller across all tasks that read it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql_text import aggregate, alias_expressions
from orderloom.functions.text import join_sorted_names
from orderloom.models.staging import (
    CATEGORY,
    ENGLISH_CATEGORY,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    StagingModel,
    TableReader,
)
from orderloom.operators.joins import lookup_join
from orderloom.sources.registry import RAW_TABLES

# Order statuses: in-progress statuses in lifecycle order, followed by the terminal statuses.
IN_PROGRESS_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
DELIVERED = "delivered"
ABANDONED_STATUSES = ("canceled", "unavailable")

_PASSTHROUGH_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "approved_at",
    "shipped_at",
    "delivered_at",
    "estimated_delivery_at",
)
_DELIVERY_DAYS = {
    "days_to_deliver": "datediff(date(delivered_at), date(purchased_at))",
    "days_vs_estimate": "datediff(date(delivered_at), date(estimated_delivery_at))",
}
_LINE_AGGREGATES = {
    "items_count": "count(*)",
    "items_revenue": "sum(price)",
    "freight_total": "sum(freight_value)",
}
_PAYMENT_AGGREGATES = {
    "total_paid": "sum(payment_value)",
    "payment_methods_count": "bigint(size(collect_set(payment_type)))",
    "payment_types": join_sorted_names("collect_set(payment_type)"),
}
# Use the latest review of each order. A review with a null date is treated as the latest.
_REVIEW_AGGREGATES = {
    name: f"max_by({name}, struct(review_created_at IS NULL, review_created_at, review_id))"
    for name in ("review_score", "review_comment_message")
}
_FLAGS_AND_PERIODS = {
    "is_delivered": f"order_status <=> '{DELIVERED}'",
    "is_on_time": "(delivered_at <= estimated_delivery_at) IS TRUE",
    "order_date": "cast(date(purchased_at) AS timestamp_ntz)",
    "order_month": "cast(trunc(date(purchased_at), 'month') AS timestamp_ntz)",
}
_ZERO_FILL_EXPRESSIONS = {
    name: f"coalesce({name}, 0)" for name in (*_LINE_AGGREGATES, "total_paid")
}

ORDER_FACT_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    *_DELIVERY_DAYS,
    *_LINE_AGGREGATES,
    *_PAYMENT_AGGREGATES,
    *_REVIEW_AGGREGATES,
    *_FLAGS_AND_PERIODS,
)

# Each dimension keeps all staging columns except the lineage columns.
CUSTOMER_COLUMNS = RAW_TABLES["raw_customers"].columns
SELLER_COLUMNS = RAW_TABLES["raw_sellers"].columns
PRODUCT_COLUMNS = (
    "product_id",
    CATEGORY,
    ENGLISH_CATEGORY,
    *map(PRODUCTS.staged_name, PRODUCTS.types),
)


def build_order_facts(
    read_table: TableReader, columns: Sequence[str] = ORDER_FACT_COLUMNS
) -> DataFrame:
    """Build one row per order with its monetary totals, latest review, delivery days and flags.

    Reads only the staging tables and columns needed to compute ``columns``. Catalyst cannot prune
    the rest on its own, because every column acts as a tie-breaker during deduplication.
    """

    def read_inputs(model: StagingModel, expressions: Mapping[str, str]) -> DataFrame:
        referenced_columns = [
            column
            for column in model.columns
            if any(column in sql for sql in expressions.values())
        ]
        return read_table(model.name, *dict.fromkeys(["order_id", *referenced_columns]))

    derived_exprs = _DELIVERY_DAYS | _ZERO_FILL_EXPRESSIONS | _FLAGS_AND_PERIODS
    fact_exprs = {name: derived_exprs.get(name, name) for name in columns}
    orders = read_inputs(ORDERS, fact_exprs)
    detail_aggregates = (
        (ORDER_ITEMS, _LINE_AGGREGATES),
        (ORDER_PAYMENTS, _PAYMENT_AGGREGATES),
        (ORDER_REVIEWS, _REVIEW_AGGREGATES),
    )
    for model, measures in detail_aggregates:
        if agg_exprs := {
            name: sql for name, sql in measures.items() if name in fact_exprs
        }:
            orders = orders.join(
                aggregate(read_inputs(model, agg_exprs), ["order_id"], **agg_exprs),
                "order_id",
                "left",
            )
    return orders.selectExpr(*alias_expressions(fact_exprs))


def build_seller_orders(read_table: TableReader, exact: bool = False) -> DataFrame:
    """Build one row per seller and order with the order's contribution to the seller's metrics.

    By default every line counts once per review of its order, which is what existing reports
    expect: a second review doubles an order's revenue, and large orders weigh more in the score.
    With ``exact``, every line and every review counts once. Both modes use weights instead of a
    many-to-many join between lines and reviews.
    """
    line_totals = aggregate(
        read_table(ORDER_ITEMS.name, "order_id", "seller_id", "price"),
        ["order_id", "seller_id"],
        lines="count(*)",
        line_revenue="sum(price)",
    )
    review_totals = aggregate(
        read_table(ORDER_REVIEWS.name, "order_id", "review_score"),
        ["order_id"],
        reviews="count(*)",
        scored_reviews="double(count(review_score))",
        review_points="sum(double(review_score))",
    )
    revenue_weight, score_weight = (
        ("1", "1") if exact else ("coalesce(reviews, 1)", "lines")
    )
    return lookup_join(line_totals, review_totals, "order_id").selectExpr(
        "*",
        "1 AS orders",
        f"line_revenue * {revenue_weight} AS revenue",
        f"scored_reviews * {score_weight} AS scores",
        f"review_points * {score_weight} AS score_sum",
    )


def build_seller_dimension_from_totals(
    read_table: TableReader, totals: DataFrame
) -> DataFrame:
    """Build the seller dimension from per-seller sums of the ``build_seller_orders`` output."""
    sellers = read_table(SELLERS.name, *SELLER_COLUMNS)
    return sellers.join(totals, "seller_id", "left").selectExpr(
        *SELLER_COLUMNS,
        "coalesce(orders, 0) AS total_orders",
        "coalesce(revenue, 0) AS total_revenue",
        "round(try_divide(score_sum, scores), 2) AS avg_review_score",
    )


def build_seller_dimension(read_table: TableReader, exact: bool = False) -> DataFrame:
    """Build one row per seller with address, order count, revenue and mean review score."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("orders", "revenue", "scores", "score_sum")
    ]
    return build_seller_dimension_from_totals(
        read_table,
        build_seller_orders(read_table, exact).groupBy("seller_id").agg(*sum_exprs),
    )
