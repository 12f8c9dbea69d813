"""Diagnostic reports for failed checks, and data profiling for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit, max_by, when

from orderloom.functions.amounts import zero_if_null, total
from orderloom.functions.sql_text import alias_expressions, inline_records, literal
from orderloom.models.staging import STAGING_MODELS, StagingModel
from orderloom.operators.joins import union_all
from orderloom.operators.ranking import heavy_hitters, most_frequent
from orderloom.quality.checks import (
    NotNull,
    RowCheck,
    Suite,
    Unique,
    load_bundled_suites,
)
from orderloom.session import create_small_df
from orderloom.sources.registry import LOADED_AT, RAW_TABLES, RawTable
from orderloom.warehouse import Source, open_latest_models

# Raw columns whose hot keys can skew joins and aggregations.
SKEW_PRONE_COLUMNS = (
    ("raw_order_items", "seller_id"),
    ("raw_order_items", "product_id"),
    ("raw_geolocation", "geolocation_zip_code_prefix"),
)


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report keys that fail source uniqueness tests, distinguishing exact duplicates from conflicting versions.

    A key is ``ambiguous`` if its latest load contains multiple versions and so requires a tiebreaker.
    """
    models = open_latest_models(spark, source)

    def select_key_versions(table: str, key_col: str) -> DataFrame:
        non_key_cols = [
            column for column in RAW_TABLES[table].columns if column != key_col
        ]
        return models.table(table).select(
            lit(table).alias("table_name"),
            col(key_col).alias("key_value"),
            array(*non_key_cols).alias("version"),
            LOADED_AT,
        )

    group_cols = ["table_name", "key_value"]
    records_df = union_all(
        select_key_versions(suite.table, check.column)
        for suite in load_bundled_suites("sources")
        for check in suite.of_kind(Unique)
    ).dropna(subset="key_value")
    # Count each row in its own load, and each distinct version in the latest load that contains it.
    versions_df = records_df.groupBy(*group_cols, "version").agg(
        F.max(LOADED_AT).alias(LOADED_AT)
    )
    load_stats_df = (
        union_all(
            [
                records_df.withColumn("row", lit(1)),
                versions_df.withColumn("last_seen", lit(1)),
            ]
        )
        .groupBy(*group_cols, LOADED_AT)
        .agg(count("row").alias("rows"), count("last_seen").alias("versions"))
    )
    key_stats_df = load_stats_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("load_count"),
        F.sum("versions").alias("version_count"),
        (max_by("versions", LOADED_AT) > 1).alias("ambiguous"),
    )
    return key_stats_df.filter(col("row_count") > 1)


def unexpected_values(spark: SparkSession, source: Source) -> DataFrame:
    """Report raw values that fail a set, range or length check, with counts and first and last load times."""
    models = open_latest_models(spark, source)

    def evaluate_row_checks(suite: Suite) -> DataFrame:
        df = models.table(suite.table)
        checks = [
            check for check in suite.of_kind(RowCheck) if not isinstance(check, NotNull)
        ]
        check_exprs = [
            check.labels | {"raw_value": check.column, "is_faulted": check.faults(df)}
            for check in checks
        ]
        return df.selectExpr(
            f"'{suite.name}' AS suite", inline_records(check_exprs), LOADED_AT
        )

    return (
        union_all(map(evaluate_row_checks, load_bundled_suites("raw")))
        .filter("is_faulted")
        .groupBy("suite", "check_name", "column_name", "raw_value")
        .agg(
            count("*").alias("row_count"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )


def cast_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw values that would fail a strict cast, for each column that staging casts."""
    models = open_latest_models(spark, source)

    def count_cast_failures(model: StagingModel) -> DataFrame:
        unparseable_exprs = {
            f"unreadable_{column}": f"if({target_type.unreadable(column)}, {column}, NULL)"
            for column, target_type in model.types.items()
        }
        metric_exprs = [
            {
                "table_name": literal(model.source),
                "column_name": literal(column),
                "target_type": literal(target_type.name),
                "value_count": f"count({column})",
                "unreadable_count": f"count(unreadable_{column})",
                "first_unreadable": f"min(unreadable_{column})",
            }
            for column, target_type in model.types.items()
        ]
        return (
            models.table(model.source)
            .selectExpr("*", *alias_expressions(unparseable_exprs))
            .selectExpr(inline_records(metric_exprs))
        )

    return union_all(
        count_cast_failures(model) for model in STAGING_MODELS.values() if model.types
    )


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact null and distinct counts, length range and most frequent value for each raw column."""
    models = open_latest_models(spark, source)

    def unpivot_table(table: RawTable) -> DataFrame:
        df = models.table(table.name).withColumn("table_name", lit(table.name))
        return df.unpivot("table_name", list(table.columns), "column_name", "value")

    group_cols = ["table_name", "column_name"]
    value_counts_df = (
        union_all(map(unpivot_table, RAW_TABLES.values()))
        .groupBy(*group_cols, "value")
        .count()
    )
    # Add a placeholder row with a null count per column so that empty tables still appear in the profile.
    table_column_pairs = [
        (table.name, name) for table in RAW_TABLES.values() for name in table.columns
    ]
    all_columns_df = create_small_df(
        spark, table_column_pairs, "table_name string, column_name string"
    )
    is_null = col("value").isNull()
    return (
        union_all([value_counts_df, all_columns_df])
        .groupBy(*group_cols)
        .agg(
            total("count").alias("row_count"),
            total(when(is_null, col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            zero_if_null(F.max(when(~is_null, col("count")))).alias("top_count"),
        )
    )


def dominant_keys_approx(
    spark: SparkSession, source: Source, one_in: int = 100
) -> DataFrame:
    """Estimate which sellers, products and zip prefixes make up at least 1/``one_in`` of their raw column's values."""
    models = open_latest_models(spark, source)
    return union_all(
        heavy_hitters(models.table(table), column, one_in).select(
            lit(column).alias("column_name"),
            col(column).alias("key_value"),
            col("rows").alias("rows_estimate"),
            col("all_rows").alias("column_rows"),
        )
        for table, column in SKEW_PRONE_COLUMNS
    )
