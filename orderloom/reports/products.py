"""Product reports: revenue rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from orderloom.functions.amounts import round_to_cents
from orderloom.models.staging import ENGLISH_CATEGORY
from orderloom.operators.cooccurrence import find_cooccurring_pairs
from orderloom.session import materialize
from orderloom.warehouse import Source, open_models


def top_products_by_category(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by ascending product ID."""
    models = open_models(spark, source)
    sales = (
        models.table("stg_order_items", "order_id", "product_id", "price")
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            expr(round_to_cents("coalesce(sum(price), 0)")).alias("revenue"),
        )
    )
    # Filtering on the row number lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy(ENGLISH_CATEGORY).orderBy(
        desc("revenue"), "product_id"
    )
    return (
        models.table("dim_products", "product_id", ENGLISH_CATEGORY)
        .join(sales, "product_id")
        .withColumn("category_rank", row_number().over(rank_window))
        .filter(col("category_rank") <= top)
        .select(
            "product_id",
            ENGLISH_CATEGORY,
            "category_rank",
            "item_count",
            "order_count",
            "revenue",
        )
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs that co-occur in at least two orders.

    ``lift`` is the ratio of observed co-occurrences to those expected if the products were independent.
    """
    order_items = open_models(spark, source).table(
        "stg_order_items", "order_id", "product_id"
    )
    baskets = materialize(order_items.distinct().toDF("group", "item"))
    basket_count = baskets.agg(count_distinct("group")).scalar()
    pairs = find_cooccurring_pairs(baskets).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    lift = col("pair_orders") / col("orders_a") * basket_count / col("orders_b")
    return pairs.withColumn("lift", lift)
