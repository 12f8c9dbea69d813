"""Shared joins that add the location and product attributes missing from the order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.models.layers import ModelGraph
from orderloom.models.marts import ORDER_FACT_COLUMNS
from orderloom.models.staging import ENGLISH_CATEGORY
from orderloom.operators.joins import lookup_join


def orders_with_customer(models: ModelGraph, *columns: str) -> DataFrame:
    """Join order facts to the customer dimension and select ``columns``. Customer columns are null if unmatched."""
    customer_columns = [name for name in columns if name not in ORDER_FACT_COLUMNS]
    order_columns = dict.fromkeys(
        ["customer_id", *(name for name in columns if name in ORDER_FACT_COLUMNS)]
    )
    customers = models.table("dim_customers", "customer_id", *customer_columns)
    return lookup_join(
        models.table("fct_orders", *order_columns), customers, "customer_id"
    ).selectExpr(*columns)


def lines_with_category(models: ModelGraph) -> DataFrame:
    """Return each order item's ``order_id`` and ``price`` with its product's English category."""
    order_items = models.table("stg_order_items", "order_id", "product_id", "price")
    return lookup_join(
        order_items,
        models.table("dim_products", "product_id", ENGLISH_CATEGORY),
        "product_id",
    )
