"""Jobs that run validation suites against a layer.

Results are returned whether or not the checks pass. With ``enforce``, a failed check raises
``ValidationError`` instead, but only after all checks have run. Results are stored in the warehouse
at ``target``, or in a temporary warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from orderloom.functions.amounts import ratio
from orderloom.models.layers import ModelGraph
from orderloom.quality.checks import (
    RowCheck,
    Suite,
    load_bundled_suites,
    get_suite_for_table,
)
from orderloom.quality.validation import (
    enforce_quality_gate,
    summarize,
    validate,
    with_failed_columns,
)
from orderloom.warehouse import Source, Warehouse, open_latest_models, open_warehouse

# As-of timestamps for the validation history. The last one is repeated to simulate a retry.
HISTORY_TIMESTAMPS = (
    datetime(2024, 1, 1, 7),
    datetime(2024, 7, 1, 7),
    datetime(2025, 1, 1, 7),
    datetime(2025, 1, 1, 7),
)

_CHECK_COLUMNS = (
    "suite",
    "check_name",
    "column_name",
    "table_rows",
    "unexpected_count",
)


def run_checkpoint(
    warehouse: Warehouse,
    models: ModelGraph,
    layer: str = "raw",
    suites: Sequence[Suite] | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run the raw tables' suites on the ``raw`` or ``staging`` layer, and store the results."""
    layer_suites = [
        suite.for_layer(layer) for suite in suites or load_bundled_suites("raw")
    ]
    return warehouse.validations.record(
        validate(layer_suites, models.table), layer, run_at
    )


def run_tests(
    warehouse: Warehouse,
    models: ModelGraph,
    bundle: str,
    run_at: datetime | None = None,
    prior_results: Sequence[Row] = (),
) -> DataFrame:
    """Run the bundled ``sources`` or ``relationships`` tests, and store the results."""
    results_df = validate(load_bundled_suites(bundle), models.table, prior_results)
    return warehouse.validations.record(results_df, bundle, run_at)


def raw_checkpoint(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    suites: Sequence[Suite] | None = None,
) -> DataFrame:
    """Run the raw suites on all raw rows, including duplicates, and return one row per check."""
    results_df = run_checkpoint(
        open_warehouse(spark, target), open_latest_models(spark, source), "raw", suites
    )
    return results_df.select(*_CHECK_COLUMNS, "success")


def staging_checkpoint(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    suites: Sequence[Suite] | None = None,
) -> DataFrame:
    """Run the raw suites on the staging layer to report only violations that would reach the marts."""
    warehouse = open_warehouse(spark, target)
    models = open_latest_models(spark, source)
    unexpected_share = ratio("unexpected_count", "table_rows").alias("unexpected_share")
    return run_checkpoint(warehouse, models, "staging", suites).select(
        *_CHECK_COLUMNS, unexpected_share, "success"
    )


def quality_gate(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    suites: Sequence[Suite] | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Summarize the raw check results by suite and report whether the transform may run."""
    results_df = raw_checkpoint(spark, source, target, suites)
    if enforce:
        enforce_quality_gate(results_df)
    return summarize(results_df)


def source_tests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the source not-null and uniqueness tests. Each duplicated value counts as one failure."""
    results_df = run_tests(
        open_warehouse(spark, target), open_latest_models(spark, source), "sources"
    )
    if enforce:
        enforce_quality_gate(results_df)
    return results_df.select(
        "table_name",
        "column_name",
        col("check_name").alias("test_name"),
        coalesce("unexpected_keys", "unexpected_count").alias("failures"),
        col("success").alias("passed"),
    )


def relationship_tests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Check referential integrity between staging tables, counting orphan rows for each foreign key."""
    results_df = run_tests(
        open_warehouse(spark, target),
        open_latest_models(spark, source),
        "relationships",
    )
    if enforce:
        enforce_quality_gate(results_df)
    return results_df.select(
        col("table_name").alias("child_model"),
        "column_name",
        col("parent_table").alias("parent_model"),
        "checked_rows",
        col("unexpected_count").alias("orphan_rows"),
        col("unexpected_keys").alias("orphan_keys"),
        col("success").alias("passed"),
    )


def validation_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moments: Sequence[datetime] = HISTORY_TIMESTAMPS,
) -> DataFrame:
    """Validate the raw layer as of each timestamp in ``moments`` and return each check's results over time."""
    warehouse = open_warehouse(spark, target)
    models = open_latest_models(spark, source)
    for run_at in moments:
        run_checkpoint(warehouse, models.loaded_by(run_at), run_at=run_at)
    history_df = warehouse.validations.read().filter(col("subject") == "raw")
    return history_df.select(
        "run_name", *_CHECK_COLUMNS, "success", "unexpected_change"
    )


def quarantine_rows(warehouse: Warehouse, df: DataFrame, suite: Suite) -> DataFrame:
    """Quarantine rows that fail a suite's row-level checks so they do not block valid rows.

    Writes the ``passed`` and ``failed`` tables of the ``<table>_screened`` store in a single pass.
    Returns the failed rows, with ``failed_columns`` identifying the cause.
    """
    flagged_df = with_failed_columns(df, suite.of_kind(RowCheck))
    destination = expr("if(failed_columns IS NULL, 'passed', 'failed')")
    with warehouse.store(f"{suite.table}_screened").change() as txn:
        txn.create("passed", df.schema)
        txn.create("failed", flagged_df.schema)
        txn.distribute(
            flagged_df,
            destination,
            {"passed": df.columns, "failed": flagged_df.columns},
        )
    return txn.read("failed")


def order_item_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine and return the raw order lines that fail a row-level check."""
    suite = get_suite_for_table("raw_order_items", load_bundled_suites("raw"))
    order_lines_df = open_latest_models(spark, source).table(suite.table)
    return quarantine_rows(open_warehouse(spark, target), order_lines_df, suite)
