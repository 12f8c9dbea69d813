"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_dates(
    daily_df: DataFrame, date_column: str, series_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each missing date between the first and last date of each series.

    ``daily_df`` holds at most one row per series and date, so its size is bounded by the date range,
    not the source data volume. Each row is exploded to fill the gap to the next, in a single pass.
    """
    next_date = lead(date_column).over(
        Window.partitionBy(*series_columns).orderBy(date_column)
    )
    date_ranges = daily_df.withColumn(
        "_until", coalesce(date_sub(next_date, 1), date_column)
    )
    exploded_df = date_ranges.withColumn(
        "_offset", explode(sequence(lit(0), datediff("_until", date_column)))
    )
    measure_columns = [
        name
        for name in daily_df.columns
        if name != date_column and name not in series_columns
    ]
    return exploded_df.select(
        *series_columns,
        date_add(date_column, "_offset").alias(date_column),
        *[
            when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
            for name in measure_columns
        ],
    )
