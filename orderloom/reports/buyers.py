"""Buyer reports: cohort retention, lifetime value, distinct counts and identity resolution.

Each order has its own ``customer_id``, so buyers are identified by ``customer_unique_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from orderloom.functions.amounts import ratio
from orderloom.functions.dates import date_of, month_index
from orderloom.functions.sql_text import aggregate
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.reports.bridges import orders_with_customer
from orderloom.session import materialize
from orderloom.warehouse import Source, open_models, open_warehouse

BUYER_KEY = "customer_unique_id"

# An HLL sketch with 2 ** 14 registers takes at most 16 KB and has a standard error below 1%.
_SKETCH_PRECISION = 14


def _read_buyer_orders(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    orders = orders_with_customer(
        open_models(spark, source), BUYER_KEY, "purchased_at", *columns
    )
    return orders.dropna(subset=[BUYER_KEY, "purchased_at"])


def buyer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention and GMV for buyer cohorts, defined by month of first order."""
    buyer_months = (
        _read_buyer_orders(spark, source, "order_month", "items_revenue")
        .groupBy(BUYER_KEY, "order_month")
        .agg(count("*").alias("orders"), F.sum("items_revenue").alias("gmv"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy(BUYER_KEY))
        )
    )
    months_since = month_index("order_month") - month_index("cohort_month")
    cohorts = buyer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("buyer_count"),
        F.sum("orders").alias("order_count"),
        F.sum("gmv").alias("gmv"),
    )
    # Every buyer is active in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyer_count").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", ratio("buyer_count", cohort_size))


def buyer_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's order count, total spend, latest state and days since last purchase.

    For reproducibility, recency is relative to the latest purchase by any buyer, not the current date.
    """
    buyers = materialize(
        aggregate(
            _read_buyer_orders(
                spark, source, "order_id", "total_paid", "customer_state"
            ),
            [BUYER_KEY],
            order_count="count(*)",
            total_paid="sum(total_paid)",
            first_purchased_at="min(purchased_at)",
            last_purchased_at="max(purchased_at)",
            latest_state="max_by(customer_state, struct(purchased_at, order_id))",
        )
    )
    last_purchase_date = date_of("last_purchased_at")
    recency = datediff(
        buyers.agg(F.max(last_purchase_date)).scalar(), last_purchase_date
    )
    return buyers.select(
        *buyers.columns[:-1], recency.alias("recency_days"), "latest_state"
    )


def distinct_buyers_approx(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers using HyperLogLog sketches.

    The monthly sketches are published as ``monthly_buyer_sketches`` and can be merged with
    ``hll_union_agg`` without rescanning orders.
    """
    monthly_sketches = (
        _read_buyer_orders(spark, source, "order_month")
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(BUYER_KEY, _SKETCH_PRECISION).alias("buyers"),
        )
    )
    published_sketches = open_warehouse(spark, target).publish(
        "monthly_buyer_sketches", monthly_sketches
    )
    cumulative_sketch = hll_union_agg("buyers").over(Window.orderBy("order_month"))
    return published_sketches.select(
        "order_month",
        "order_count",
        hll_sketch_estimate("buyers").alias("buyers_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date_estimate"),
    )


def buyer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group buyer IDs linked transitively by account merges, using the smallest as the group ID.

    Two buyer IDs are linked if they share a ``customer_id`` across any loaded versions.
    """
    id_pairs = (
        open_models(spark, source)
        .table("raw_customers", "customer_id", BUYER_KEY)
        .dropna()
        .distinct()
    )
    # Linking each buyer ID to its customer's smallest gives the same components as linking all pairs.
    anchors = id_pairs.groupBy("customer_id").agg(F.min(BUYER_KEY).alias("anchor"))
    edges = materialize(
        lookup_join(id_pairs, anchors, "customer_id")
        .groupBy(BUYER_KEY, "anchor")
        .count()
    )
    components = connected_components(edges.select(BUYER_KEY, "anchor")).toDF(
        BUYER_KEY, "merged_into"
    )

    customer_count = F.sum(when(col(BUYER_KEY) == col("anchor"), col("count")))
    buyers = (
        edges.groupBy(BUYER_KEY)
        .agg(customer_count.alias("customers"))
        .join(components, BUYER_KEY, "left")
        .withColumn("group_id", coalesce("merged_into", BUYER_KEY))
    )
    groups = buyers.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("customers").alias("group_customers")
    )
    return lookup_join(buyers.select(BUYER_KEY, "group_id"), groups, "group_id")
