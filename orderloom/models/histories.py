"""Type 2 history tables that track the earlier values staging discards, with their validity periods.

Each table is published to the warehouse at ``target``, or to a temporary warehouse. Validity periods
use load time, so they show what was known at a given time, which is needed to explain past reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.layers import ModelGraph
from orderloom.models.staging import CATEGORY, ORDERS, PRODUCTS, SELLERS, StagingModel
from orderloom.operators.versions import latest_per_key, build_validity_periods
from orderloom.warehouse import Source, open_models, open_warehouse


def build_history(
    models: ModelGraph, model: StagingModel, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build validity periods per key from changes to ``tracked_columns`` across successive loads."""
    versions = model.typed(
        models.table(model.source).filter(model.is_complete), tracked_columns
    )
    latest_per_load = latest_per_key(versions, [*model.key, "ingested_at"])
    return build_validity_periods(
        latest_per_load, model.key, "ingested_at", tracked_columns
    )


def order_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the status history of each order."""
    periods = build_history(open_models(spark, source), ORDERS, ["order_status"])
    return open_warehouse(spark, target).publish("order_status_history", periods)


def seller_address_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the address history of each seller, which shows where past orders shipped from."""
    address_columns = ["seller_zip_code_prefix", "seller_city", "seller_state"]
    periods = build_history(open_models(spark, source), SELLERS, address_columns)
    return open_warehouse(spark, target).publish("seller_address_history", periods)


def product_category_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the category history of each product; a category change also reassigns its past sales."""
    periods = build_history(open_models(spark, source), PRODUCTS, [CATEGORY])
    return open_warehouse(spark, target).publish("product_category_history", periods)
