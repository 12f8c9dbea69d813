"""Standalone job entry points for each model.

Staging models are returned without being persisted; with ``strict`` they fail on unparsable values.
Marts are published to the warehouse at ``target``, or to a temporary warehouse, and the published
table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.geography import geocode_zip_prefixes
from orderloom.models.layers import ModelGraph
from orderloom.warehouse import Source, open_models, open_warehouse


def _build_table(
    spark: SparkSession, source: Source, name: str, strict: bool = False
) -> DataFrame:
    models = open_models(spark, source)
    return ModelGraph(models.raw, strict=strict or models.strict).table(name)


def _publish_table(
    spark: SparkSession, source: Source, name: str, target: str | None
) -> DataFrame:
    return open_warehouse(spark, target).publish(
        name, _build_table(spark, source, name)
    )


def stg_orders(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Return the latest version of each order, with its five timestamps parsed."""
    return _build_table(spark, source, "stg_orders", strict)


def stg_order_items(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return the latest version of each order line, with its number, shipping deadline and amounts parsed."""
    return _build_table(spark, source, "stg_order_items", strict)


def stg_order_payments(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return the latest version of each payment, with its numeric columns parsed."""
    return _build_table(spark, source, "stg_order_payments", strict)


def stg_order_reviews(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return the latest version of each review; an order may have several reviews."""
    return _build_table(spark, source, "stg_order_reviews", strict)


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each customer."""
    return _build_table(spark, source, "stg_customers")


def stg_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each seller."""
    return _build_table(spark, source, "stg_sellers")


def stg_products(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return the latest version of each product, with parsed numeric columns and its English category."""
    return _build_table(spark, source, "stg_products", strict)


def fct_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the order fact table: monetary totals, payment methods, latest review and delivery metrics."""
    return _publish_table(spark, source, "fct_orders", target)


def dim_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the customer dimension: buyer ID and current address."""
    return _publish_table(spark, source, "dim_customers", target)


def dim_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the product dimension: original and English category, listing counts, weight and size."""
    return _publish_table(spark, source, "dim_products", target)


def dim_sellers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the seller dimension, counting each line once per review of its order."""
    return _publish_table(spark, source, "dim_sellers", target)


def dim_sellers_exact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the seller dimension, counting each line and each review exactly once."""
    return _publish_table(spark, source, "dim_sellers_exact", target)


def zip_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one coordinate pair, city and state per zip prefix. Like staging models, it is not persisted."""
    return geocode_zip_prefixes(open_models(spark, source).table("raw_geolocation"))
