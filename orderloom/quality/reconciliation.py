"""Reconcile row counts and amounts across layers, and orders against their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, max_by, when

from orderloom.functions.amounts import to_cents, total
from orderloom.models.marts import build_seller_orders
from orderloom.models.staging import (
    CATEGORY,
    STAGING_MODELS,
    StagingModel,
    get_category_translations,
)
from orderloom.operators.joins import lookup_join, anti_join, union_all
from orderloom.session import create_small_df
from orderloom.warehouse import Source, open_latest_models


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count each staging model's raw rows by outcome: dropped for a missing ID, superseded, tied or staged."""
    models = open_latest_models(spark, source)

    def select_keys(model: StagingModel) -> DataFrame:
        key = array(*[col(name).cast("string") for name in model.key])
        return model.typed(models.table(model.source), model.key).select(
            lit(model.name).alias("model"),
            when(model.is_complete, key).alias("key"),
            "ingested_at",
        )

    load_counts = (
        union_all(map(select_keys, STAGING_MODELS.values()))
        .groupBy("model", "key", "ingested_at")
        .count()
    )
    key_counts = load_counts.groupBy("model", "key").agg(
        F.sum("count").alias("rows"),
        max_by("count", "ingested_at").alias("latest_rows"),
    )
    model_names = create_small_df(
        spark, [(name,) for name in STAGING_MODELS], "model string"
    )
    is_staged = col("key").isNotNull()
    row_count = col("rows")
    latest_count = col("latest_rows")
    return (
        union_all([key_counts, model_names])
        .groupBy("model")
        .agg(
            total(row_count).alias("raw_rows"),
            total(when(~is_staged, row_count)).alias("dropped_rows"),
            total(when(is_staged, row_count - latest_count)).alias("superseded_rows"),
            total(when(is_staged, latest_count - 1)).alias("tied_rows"),
            count_if(is_staged).alias("staged_rows"),
        )
    )


def payment_reconciliation(
    spark: SparkSession, source: Source, tolerance_cents: int = 1
) -> DataFrame:
    """Return orders whose payments differ from price plus freight, with the likely reason."""
    measure_columns = (
        "items_count",
        "items_revenue",
        "freight_total",
        "total_paid",
        "payment_methods_count",
    )
    orders = open_latest_models(spark, source).table(
        "fct_orders", "order_id", "order_status", *measure_columns
    )
    amount_due = "items_revenue + freight_total"
    # Most orders are paid exactly, so filter them out before the more expensive conversion to cents.
    mismatches = orders.filter(f"total_paid != {amount_due}").selectExpr(
        "*",
        f"{to_cents(amount_due)} AS due_cents",
        f"{to_cents('total_paid')} AS paid_cents",
        "try_subtract(paid_cents, due_cents) AS gap_cents",
        f"""CASE
            WHEN items_count = 0 THEN 'no_items'
            WHEN payment_methods_count IS NULL THEN 'no_payments'
            WHEN total_paid > {amount_due} THEN 'overpaid'
            ELSE 'underpaid'
        END AS reason""",
    )
    unreconciled = mismatches.filter(
        f"(gap_cents BETWEEN {-tolerance_cents} AND {tolerance_cents}) IS NOT TRUE"
    )
    return unreconciled.drop(*measure_columns)


def untranslated_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return categories that have no English translation in the marts, with the affected sales."""
    models = open_latest_models(spark, source)
    translations = get_category_translations(
        models.table("raw_category_translation")
    ).dropna()
    products = models.table("stg_products", "product_id", CATEGORY).dropna()
    sales = (
        models.table("stg_order_items", "product_id", "price")
        .groupBy("product_id")
        .agg(count("*").alias("lines"), F.sum("price").alias("revenue"))
    )
    return (
        anti_join(
            products.join(sales, "product_id", "left"), translations.select(CATEGORY)
        )
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("product_count"),
            total("lines").alias("item_count"),
            total("revenue").alias("revenue"),
        )
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each seller's revenue across staged order items, order facts and the seller dimension.

    The order facts exclude items with no matching order. The seller dimension excludes unknown
    sellers and counts an item once per review of its order.
    """
    models = open_latest_models(spark, source)
    seller_orders = build_seller_orders(models.table)
    orders = models.table("stg_orders", "order_id").withColumn("known_order", lit(True))
    sellers = models.table("stg_sellers", "seller_id").withColumn(
        "known_seller", lit(True)
    )
    seller_totals = (
        lookup_join(seller_orders, orders, "order_id")
        .groupBy("seller_id")
        .agg(
            total("line_revenue").alias("staged_revenue"),
            total(when(col("known_order"), col("line_revenue"))).alias(
                "order_mart_revenue"
            ),
            total("revenue").alias("revenue"),
            total(when(col("known_order").isNull(), col("lines"))).alias(
                "orphan_lines"
            ),
            total(when(col("reviews") > 1, col("lines"))).alias("multiplied_lines"),
        )
    )
    is_known_seller = col("known_seller").isNotNull()
    return seller_totals.join(sellers, "seller_id", "left").select(
        "seller_id",
        "staged_revenue",
        "order_mart_revenue",
        when(is_known_seller, col("revenue")).otherwise(0).alias("seller_mart_revenue"),
        is_known_seller.alias("known_seller"),
        "orphan_lines",
        "multiplied_lines",
    )
