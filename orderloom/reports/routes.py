"""Freight cost and delivery time by shipping lane and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, struct, when

from orderloom.functions.amounts import ratio
from orderloom.models.geography import distance_km, geocode_zip_prefixes
from orderloom.operators.joins import lookup_join
from orderloom.reports.bridges import orders_with_customer
from orderloom.session import materialize
from orderloom.warehouse import Source, open_models


def delivery_lanes(spark: SparkSession, source: Source) -> DataFrame:
    """Return average delivery days and on-time rate per lane (seller state to customer state).

    A delivered order is counted once for each distinct lane among its items.
    """
    models = open_models(spark, source)
    order_items = models.table("stg_order_items", "order_id", "seller_id")
    sellers = models.table("stg_sellers", "seller_id", "seller_state")
    origins = (
        lookup_join(order_items, sellers, "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    fact_columns = ("order_id", "is_delivered", "is_on_time", "days_to_deliver")
    delivered_orders = orders_with_customer(
        models, *fact_columns, "customer_state"
    ).filter("is_delivered")
    on_time_count = count_if("is_on_time")
    return (
        lookup_join(origins, delivered_orders, "order_id", how="inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("order_count"),
            on_time_count.alias("on_time_count"),
            ratio(on_time_count, count("*")).alias("on_time_rate"),
            avg("days_to_deliver").alias("avg_days_to_deliver"),
        )
    )


def freight_by_distance(
    spark: SparkSession, source: Source, band_km: int = 250
) -> DataFrame:
    """Return average freight and delivery days per order item, by seller-to-customer distance band.

    Items whose seller or customer cannot be geocoded fall in the null band.
    """
    models = open_models(spark, source)
    locations = geocode_zip_prefixes(models.table("raw_geolocation"))
    coordinates = materialize(
        locations.select("zip_code_prefix", struct("lat", "lng").alias("at"))
    )

    def read_with_coordinates(table_name: str, entity: str) -> DataFrame:
        zip_column = f"{entity}_zip_code_prefix"
        entities = models.table(table_name, f"{entity}_id", zip_column)
        return lookup_join(
            entities,
            coordinates.toDF(zip_column, f"{entity}_at"),
            zip_column,
            how="inner",
        )

    shipments = (
        models.table("stg_order_items", "order_id", "seller_id", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("lines"),
            F.sum("freight_value").alias("freight"),
            count("freight_value").alias("charged_lines"),
        )
    )
    orders = models.table(
        "fct_orders", "order_id", "customer_id", "is_delivered", "days_to_deliver"
    )
    geocoded_orders = lookup_join(
        orders, read_with_coordinates("dim_customers", "customer"), "customer_id"
    )
    geocoded_shipments = lookup_join(
        shipments, read_with_coordinates("stg_sellers", "seller"), "seller_id"
    )
    distance_band = (
        floor(distance_km("seller_at", "customer_at") / band_km) * band_km
    ).cast("int")
    delivery_days = when(col("is_delivered"), col("days_to_deliver"))
    item_count = col("lines")
    return (
        lookup_join(geocoded_shipments, geocoded_orders, "order_id", how="inner")
        .groupBy(distance_band.alias("band_km"))
        .agg(
            F.sum(item_count).alias("item_count"),
            ratio(F.sum("freight"), F.sum("charged_lines")).alias("avg_freight"),
            ratio(
                F.sum(delivery_days * item_count),
                F.sum(when(delivery_days.isNotNull(), item_count)),
            ).alias("avg_days_to_deliver"),
        )
    )
