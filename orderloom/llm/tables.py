"""Corpus table helpers: reads, row packing, cumulative offsets, and size-checked broadcasts and collects."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from orderloom.functions.sql_text import aggregate
from orderloom.session import materialize_with_metrics
from orderloom.sources.folders import literal_path

MAX_BROADCAST_BYTES = 32 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{literal_path(folder)}/{name}.parquet")


def document_key(documents: DataFrame) -> Column:
    """Build a non-null join key that distinguishes documents even when their ids are null or duplicated."""
    return struct(
        documents["doc_id"].alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )


def pack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_rows(packed: DataFrame, result_col: str) -> DataFrame:
    """Flatten the ``row`` struct and then the ``result_col`` struct, whose fields replace columns of the same name."""
    result_fields = packed.schema[result_col].dataType.names
    retained_fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_fields
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in retained_fields), f"{result_col}.*"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    return unpack_rows(pack_rows(df, result=struct_col), "result")


def with_start_offset(
    df: DataFrame, group_col: str, section: str, order: str, amount: str
) -> DataFrame:
    """Add ``start``, the running total of ``amount`` over the preceding rows with the same ``group_col`` value.

    ``section`` must be non-decreasing in ``order``. Rows are sorted per section, so no task has to sort a whole group.
    """
    df = df.withColumn("section", expr(section))
    offsets = aggregate(df, [group_col, "section"], total=f"sum({amount})").selectExpr(
        group_col,
        "section",
        f"sum(total) OVER (PARTITION BY {group_col} ORDER BY section) - total AS earlier",
    )
    running_total = f"sum({amount}) OVER (PARTITION BY {group_col}, section ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return df.join(offsets, [group_col, "section"]).withColumn(
        "start", expr(f"earlier + {running_total} - {amount}")
    )


def with_hash_ordered_offsets(
    df: DataFrame, key: str, amount: str, group_expr: str = "0"
) -> DataFrame:
    """Add ``start``, the exclusive running total of ``amount`` per ``group_expr``, ordered by the hash of ``key``."""
    hashed = df.selectExpr("*", f"{group_expr} AS line", f"xxhash64({key}) AS lot")
    return with_start_offset(
        hashed, "line", "lot >> 52", order=f"lot, {key}", amount=amount
    ).select(*df.columns, "start")


def prepare_join_side(df: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Materialize one side of a join, broadcasting it only if the ``row_bytes`` expression sums to within the limit."""
    return prepare_join_side_with_stats(df, row_bytes)[0]


def prepare_join_side_with_stats(
    df: DataFrame, row_bytes: str = "64", **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``prepare_join_side``, but also return the values of ``agg_exprs``, computed in the same pass."""
    materialized, metrics = materialize_with_metrics(
        df, _bytes=f"coalesce(sum({row_bytes}), 0)", **agg_exprs
    )
    return (
        broadcast(materialized)
        if metrics["_bytes"] <= MAX_BROADCAST_BYTES
        else materialized
    ), metrics


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows
