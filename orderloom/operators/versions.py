"""Deduplicate versioned records by key, or build their SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from orderloom.functions.sql_text import aggregate, quoted


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values (nulls sort lowest).

    Ties are broken by the highest values in the remaining columns, left to right, so row order and
    duplicates do not affect the result. An aggregation is used instead of a window because it allows
    partial aggregation before the shuffle, lets Catalyst infer key uniqueness and eliminate unused
    outer joins, and supports streaming. Any ``agg_exprs`` are computed over all versions of a key.
    """
    latest_row_expr, select_exprs = _latest_row_expressions(
        df.columns, key_cols, order_by
    )
    return aggregate(df, key_cols, _row=latest_row_expr, **agg_exprs).selectExpr(
        *select_exprs, *agg_exprs
    )


def latest_per_key_query(
    relation: str,
    columns: Sequence[str],
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> str:
    """Return the SQL equivalent of ``latest_per_key`` for the given columns of a table or subquery."""
    (latest_row_expr, select_exprs), keys_sql = _latest_row_expressions(
        columns, key_cols, order_by
    ), ", ".join(map(quoted, key_cols))
    return f"SELECT {', '.join(select_exprs)} FROM (SELECT {keys_sql}, {latest_row_expr} AS _row FROM {relation} GROUP BY {keys_sql})"


def _latest_row_expressions(
    columns: Sequence[str], key_cols: Sequence[str], order_by: Sequence[str]
) -> tuple[str, list[str]]:
    sort_cols = [
        quoted(name)
        for name in dict.fromkeys([*order_by, *columns])
        if name not in key_cols
    ]
    select_exprs = [
        quoted(name) if name in key_cols else f"_row.{quoted(name)}" for name in columns
    ]
    return f"max(struct({', '.join(sort_cols)}))", select_exprs


def build_validity_periods(
    versions_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive versions with equal ``tracked_cols`` into numbered, contiguous validity periods.

    ``versions_df`` must have one row per key and timestamp, so the size of each window partition
    depends on the key's distinct timestamps rather than its raw row count.
    """
    window = Window.partitionBy(*key_cols).orderBy(time_col)
    tracked_struct = struct(*tracked_cols)
    flagged_df = versions_df.withColumn(
        "_continues", tracked_struct.eqNullSafe(lag(tracked_struct).over(window))
    )
    periods_df = flagged_df.filter("NOT _continues").select(
        *key_cols,
        row_number().over(window).alias("period_no"),
        *tracked_cols,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
    )
    return periods_df.selectExpr("*", "valid_to IS NULL AS is_current")
