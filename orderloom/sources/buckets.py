"""Bucket tables by a key so that Spark can group and join on it without a shuffle.

Rows are shuffled once on write instead of on every read. A single task reads each bucket, so
heavily skewed tables stay unbucketed, which keeps partial aggregation spread across tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from orderloom.functions.sql_text import quoted
from orderloom.session import parquet_writer, scratch_path
from orderloom.sources.folders import Folder

# Maximum rows for one task to sort in memory. New buckets are at most half full on average.
MAX_BUCKET_ROWS = 2_000_000

# Each write creates a file per bucket, and opening a tiny file costs more than shuffling its rows.
MIN_FILE_ROWS = 2_000

# A table path is used for both reads and writes, so wildcards cannot be escaped and globbing must be disabled.
GLOB_PATHS_OPTION = "__globPaths__"


def bucket_sizes(rows: DataFrame, key: str, earlier: Sequence[int] = ()) -> list[int]:
    """Count the rows with a non-null key per bucket, adding any existing counts in ``earlier``."""
    non_null_rows = rows.filter(col(key).isNotNull())
    sizes = list(earlier) or [0] * _bucket_count(non_null_rows)
    for bucket, size in (
        non_null_rows.groupBy(pmod(F.hash(key), lit(len(sizes)))).count().collect()
    ):
        sizes[bucket] += size
    return sizes


def _bucket_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, so joined tables align, or a multiple if buckets would be too large."""
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = rows.count()
    while row_count > num_buckets * MAX_BUCKET_ROWS / 2:
        num_buckets *= 2
    return num_buckets


def needs_more_buckets(sizes: Sequence[int]) -> bool:
    """Return whether the average bucket size exceeds 75% of ``MAX_BUCKET_ROWS``."""
    return sum(sizes) > len(sizes) * MAX_BUCKET_ROWS * 3 / 4


def should_bucket(sizes: Sequence[int], num_writes: int = 1) -> bool:
    """Return whether these bucket sizes, spread over ``num_writes`` writes, avoid small files and oversized tasks."""
    return (
        sum(sizes) >= num_writes * len(sizes) * MIN_FILE_ROWS
        and max(sizes) <= MAX_BUCKET_ROWS
    )


def write_buckets(
    rows: DataFrame, path: str, key: str, num_buckets: int, database: str
) -> DataFrame:
    """Write rows to a new directory, bucketed by ``key``, and return the bucketed DataFrame.

    Spark only supports bucketed writes to tables, so an external table is created in ``database`` and then dropped.
    """
    spark = rows.sparkSession
    temp_table = f"{quoted(database)}.orderloom_{uuid.uuid4().hex}"
    # Rebalance to avoid small files in each bucket and to spread null-key rows across tasks.
    writer = parquet_writer(rows.hint("rebalance", num_buckets, key)).option(
        GLOB_PATHS_OPTION, False
    )
    writer.bucketBy(num_buckets, key).sortBy(key).option(
        "path", Folder(spark, path).uri()
    ).saveAsTable(temp_table)
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def bucket_if_beneficial(rows: DataFrame, key: str) -> DataFrame:
    """Bucket rows by ``key`` in the scratch directory if worthwhile, otherwise return them unchanged."""
    spark = rows.sparkSession
    sizes = bucket_sizes(rows, key)
    if not should_bucket(sizes):
        return rows
    return write_buckets(
        rows,
        scratch_path(spark, "buckets"),
        key,
        len(sizes),
        spark.catalog.currentDatabase(),
    )
