"""Publish staging models as views and rebuild marts as tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderloom.functions.amounts import total
from orderloom.functions.dates import TimestampLike
from orderloom.models.layers import STANDARD_MARTS, ModelGraph
from orderloom.models.staging import STAGING_MODELS_BY_SOURCE, STAGING_MODELS
from orderloom.operators.joins import union_all
from orderloom.quality.checks import Suite, load_bundled_suites
from orderloom.quality.validation import count_failures_by_suite, validate
from orderloom.session import cached, run_concurrently, create_small_df
from orderloom.sources.buckets import bucket_if_beneficial
from orderloom.sources.registry import RAW_TABLES
from orderloom.warehouse import Source, Warehouse, open_latest_models, open_warehouse

LAYERS = ("staging", "marts")

_ORDER_LINE_MARTS = {"fct_orders", "dim_sellers", "dim_sellers_exact"}

# The column summed to compute each model's control total.
CONTROL_TOTAL_COLUMNS = {
    "stg_order_items": "price",
    "stg_order_payments": "payment_value",
    "fct_orders": "items_revenue",
    "dim_sellers": "total_revenue",
}


def transform(
    warehouse: Warehouse,
    models: ModelGraph,
    layers: Collection[str] = LAYERS,
    marts: Sequence[str] = STANDARD_MARTS,
    **state: Any,
) -> None:
    """Publish the selected layers, staging first. Each mart is replaced atomically and committed with ``state``."""
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers: {', '.join(sorted(unknown_layers))}")
    if "staging" in layers:
        warehouse.publish_staging(models)
    if "marts" in layers:
        with _share_staged_order_lines(models, marts) as shared_models:

            def publish_mart(name: str) -> None:
                warehouse.commit(
                    name, txn := warehouse.draft(name, shared_models, **state)
                )
                warehouse.publish_view(name, txn.read(name))

            run_concurrently(warehouse.spark, publish_mart, marts, warehouse.threads)


def write_audit_publish(
    warehouse: Warehouse,
    models: ModelGraph,
    suites: Sequence[Suite] | None = None,
    marts: Sequence[str] = STANDARD_MARTS,
) -> DataFrame:
    """Write the marts without committing, validate the written data, and publish those that pass.

    A failing mart keeps its previous version. Returns the stored results with a ``published`` column.
    """
    suites = [
        suite
        for suite in suites or load_bundled_suites("marts")
        if suite.table in marts
    ]
    with _share_staged_order_lines(models, marts) as shared_models:
        txns = run_concurrently(
            warehouse.spark,
            partial(warehouse.draft, models=shared_models),
            marts,
            warehouse.threads,
        )
    txns_by_mart = dict(zip(marts, txns, strict=True))
    uncommitted_tables = {name: txn.read(name) for name, txn in txns_by_mart.items()}

    results_df = validate(suites, replace(models, stored=uncommitted_tables).table)
    results_df = warehouse.validations.record(results_df, "marts")
    failures_by_suite = count_failures_by_suite(results_df)
    failed_marts = {suite.table for suite in suites if suite.name in failures_by_suite}
    passed_marts = [name for name in marts if name not in failed_marts]
    for name in passed_marts:
        warehouse.commit(name, txns_by_mart[name])
        warehouse.publish_view(name, uncommitted_tables[name])
    return results_df.withColumn("published", col("table_name").isin(passed_marts))


@contextmanager
def _share_staged_order_lines(
    models: ModelGraph, marts: Collection[str]
) -> Iterator[ModelGraph]:
    """Cache the staged order lines (the largest table) when multiple marts depend on them."""
    if len(_ORDER_LINE_MARTS.intersection(marts)) < 2:
        yield replace(models, stored={})
        return
    order_lines_df = models.table(
        "stg_order_items", "order_id", "seller_id", "price", "freight_value"
    )
    with cached(order_lines_df):
        yield replace(models, stored={"stg_order_items": order_lines_df})


def _bucket_raw_tables(warehouse: Warehouse, models: ModelGraph) -> ModelGraph:
    """Bucket the large raw tables so that a job that stages them repeatedly shuffles them only once."""

    def bucket_table(name: str) -> DataFrame:
        return bucket_if_beneficial(models.raw(name), RAW_TABLES[name].bucket_key)

    bucketed_dfs = run_concurrently(
        warehouse.spark, bucket_table, STAGING_MODELS_BY_SOURCE, warehouse.threads
    )
    return replace(
        models,
        raw=models.with_raw(
            **dict(zip(STAGING_MODELS_BY_SOURCE, bucketed_dfs, strict=True))
        ).raw,
    )


def _compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each non-empty published model."""
    amounts_df = union_all(
        warehouse.view(name).selectExpr(
            f"'{name}' AS model", f"{CONTROL_TOTAL_COLUMNS.get(name, 'NULL')} AS amount"
        )
        for name in (*STAGING_MODELS, *STANDARD_MARTS)
    )
    return amounts_df.groupBy("model").agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )


def build_models(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_build_at: TimestampLike = date(2024, 12, 1),
) -> DataFrame:
    """Build all models as of ``first_build_at``, refresh them layer by layer, and compare row counts."""
    warehouse = open_warehouse(spark, target)
    models = _bucket_raw_tables(warehouse, open_latest_models(spark, source))
    transform(warehouse, models.loaded_before(first_build_at))
    initial_counts_df = _compute_control_totals(warehouse).select(
        "model", col("rows").alias("first_rows")
    )
    for layer in LAYERS:
        transform(warehouse, models, [layer])

    model_metadata = [(name, "staging", "view") for name in STAGING_MODELS]
    model_metadata += [(name, "marts", "table") for name in STANDARD_MARTS]
    metrics_df = union_all([initial_counts_df, _compute_control_totals(warehouse)])
    return (
        create_small_df(
            spark, model_metadata, "model string, layer string, materialized string"
        )
        .join(metrics_df, "model", "left")
        .groupBy("model", "layer", "materialized")
        .agg(
            total("first_rows").alias("first_rows"),
            total("rows").alias("final_rows"),
            when(col("model").isin(*CONTROL_TOTAL_COLUMNS), total("amount")).alias(
                "amount"
            ),
        )
    )


def mart_tests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build and validate the marts, returning each check's result and whether its mart was published."""
    results_df = write_audit_publish(
        open_warehouse(spark, target), open_latest_models(spark, source)
    )
    return results_df.select(
        col("table_name").alias("model"),
        "check_name",
        "column_name",
        "table_rows",
        "unexpected_count",
        "success",
        "published",
    )
