"""Compute ranks, percentiles and frequent values without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, explode, expr, floor

from orderloom.functions.sql_text import aggregate, quoted
from orderloom.operators.joins import lookup_join


def with_ranks(
    df: DataFrame, value_column: str, rank_partitions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add competition ranks by descending ``value_column``; equal values share a rank.

    ``rank_partitions`` maps each new rank column to its partition columns. Ranks are computed from
    counts per distinct value, so this suits low-cardinality values such as scores.
    """
    group_columns = [
        *dict.fromkeys(
            name
            for partition_columns in rank_partitions.values()
            for name in partition_columns
        ),
        value_column,
    ]
    ranks = df.groupBy(*group_columns).agg(count("*").alias("_rows"))
    for name, partition_columns in rank_partitions.items():
        running_count = F.sum("_rows").over(
            Window.partitionBy(*partition_columns).orderBy(desc(value_column))
        )
        tie_count = F.sum("_rows").over(
            Window.partitionBy(*partition_columns, value_column)
        )
        ranks = ranks.withColumn(name, running_count - tie_count + 1)
    return lookup_join(df, ranks.drop("_rows"), *group_columns, match_nulls=True)


def exact_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    bucket_width: float | None = None,
    weight: str = "1",
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and exact nearest-rank percentiles per group.

    ``percentiles`` maps output columns to percentages. Each result is the smallest value with at
    least that percentage of rows at or below it. ``value_column`` must not contain nulls, and each
    row counts ``weight`` times.

    Rows are first aggregated to counts per distinct value. For high-cardinality values, pass a
    ``bucket_width``: a coarse histogram then locates the bucket that holds each percentile, and
    only that bucket is sorted.
    """
    counts = aggregate(
        df,
        [*group_columns, value_column],
        _rows=f"sum({weight})",
        _sum=f"sum({weight}) * double({quoted(value_column)})",
    )
    if bucket_width is None:
        running_counts = _with_running_count(counts, group_columns, value_column)
    else:
        bucketed_counts = counts.withColumn(
            "_bucket", floor(col(value_column) / bucket_width)
        )
        running_counts = _running_counts_near_percentiles(
            bucketed_counts, group_columns, value_column, list(percentiles.values())
        )
    percentile_exprs = {
        name: f"min({quoted(value_column)}) FILTER (WHERE {_reaches_percentile('_running', percentile)})"
        for name, percentile in percentiles.items()
    }
    return aggregate(
        running_counts,
        group_columns,
        row_count="max(row_count)",
        mean="max(mean)",
        **percentile_exprs,
    )


def _reaches_percentile(running_count: str, percentile: int) -> str:
    return f"{running_count} * 100 >= row_count * {percentile}"


def _partition_by_clause(*columns: str) -> str:
    return f"PARTITION BY {', '.join(map(quoted, columns))}" if columns else ""


def _with_running_count(
    counts: DataFrame, group_columns: Sequence[str], sort_column: str
) -> DataFrame:
    return counts.selectExpr(
        "*",
        f"sum(_rows) OVER ({_partition_by_clause(*group_columns)} ORDER BY {quoted(sort_column)}) AS _running",
        f"sum(_rows) OVER ({_partition_by_clause(*group_columns)}) AS row_count",
        f"sum(_sum) OVER ({_partition_by_clause(*group_columns)}) / sum(_rows) OVER ({_partition_by_clause(*group_columns)}) AS mean",
    )


def _running_counts_near_percentiles(
    counts: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute running counts only for values in buckets that contain a requested percentile."""
    histogram = aggregate(
        counts, [*group_columns, "_bucket"], _rows="sum(_rows)", _sum="sum(_sum)"
    )
    bucket_conditions = [
        f"{_reaches_percentile('_running', percentile)} AND NOT {_reaches_percentile('_below', percentile)}"
        for percentile in percentiles
    ]
    percentile_buckets = (
        _with_running_count(histogram, group_columns, "_bucket")
        .withColumn("_below", expr("_running - _rows"))
        .filter(" OR ".join(bucket_conditions))
        .drop("_rows", "_sum", "_running")
    )
    candidates = lookup_join(
        counts,
        percentile_buckets,
        *group_columns,
        "_bucket",
        how="inner",
        match_nulls=True,
    )
    bucket_running_count = f"sum(_rows) OVER ({_partition_by_clause(*group_columns, '_bucket')} ORDER BY {quoted(value_column)})"
    return candidates.selectExpr("*", f"_below + {bucket_running_count} AS _running")


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, breaking ties by the smallest value."""
    value_column = quoted(value_column)
    count_column = quoted(count_column)
    return expr(
        f"min(if({value_column} IS NULL, NULL, struct(-{count_column} AS rarity, {value_column} AS value))).value"
    )


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return the values that account for at least ``1 / one_in`` of a column's non-null values.

    A frequent-items sketch yields at most ``2 * one_in`` candidates, with no false negatives. A
    second scan counts only the candidates (``rows``) and the overall total (``all_rows``), so rare
    values are never shuffled.
    """
    values = df.select(column).dropna()
    sketch = values.freqItems([column], support=1 / (2 * one_in)).toDF("candidates")
    candidates = sketch.select(explode("candidates").alias("candidate"))
    counts = (
        values.join(broadcast(candidates), col(column) == col("candidate"), "left")
        .groupBy(col("candidate").alias(column))
        .agg(count("*").alias("rows"))
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
    )
    return counts.filter(
        col(column).isNotNull() & (col("rows") * one_in >= col("all_rows"))
    )
