"""Drift reports for load volume, ingestion latency and value distributions.

A load can be anomalous even when every row passes its checks, so these reports compare loads
over time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from orderloom.functions.dates import (
    calendar_days_between,
    date_of,
    month_index,
    start_of_month,
)
from orderloom.functions.parsing import as_number
from orderloom.functions.sql_text import aggregate, inline_records, literal
from orderloom.models.staging import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, StagingModel
from orderloom.operators.calendars import fill_missing_dates
from orderloom.operators.joins import lookup_join, union_all
from orderloom.operators.ranking import exact_percentiles
from orderloom.quality.checks import (
    Between,
    InSet,
    Length,
    RowCheck,
    Suite,
    load_bundled_suites,
)
from orderloom.sources.registry import LOADED_AT
from orderloom.warehouse import Source, open_latest_models

_DRIFT_CHECK_TYPES = (InSet, Length, Between)
# Ranges up to this width are treated as discrete scales (e.g. scores), with one bin per integer.
_MAX_DISCRETE_RANGE = 100


def load_volume_anomalies(
    spark: SparkSession, source: Source, baseline_days: int = 28, high_factor: float = 2
) -> DataFrame:
    """Classify the daily load volume of each validated raw table as missing, high or ok.

    Uses a trailing average as the baseline, which adapts to growth, unlike fixed row count bounds.
    """
    models = open_latest_models(spark, source)
    load_dates = union_all(
        models.table(suite.table).select(
            lit(suite.table).alias("table_name"), date_of(LOADED_AT).alias("load_date")
        )
        for suite in load_bundled_suites("raw")
    )
    daily_counts = aggregate(
        load_dates, ["table_name", "load_date"], rows_loaded="count(*)"
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-baseline_days, -1)
    )
    baseline = when(
        count("*").over(baseline_window) == baseline_days,
        avg("rows_loaded").over(baseline_window),
    )
    status = (
        when(col("rows_loaded") == 0, "missing")
        .when(col("rows_loaded") > high_factor * col("baseline"), "high")
        .otherwise("ok")
    )
    filled_counts = fill_missing_dates(daily_counts, "load_date", ["table_name"])
    return filled_counts.withColumn("baseline", baseline).withColumn("status", status)


def load_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return percentiles of days from purchase to first load for orders, items and payments.

    Results are grouped by purchase month and show how long to wait before treating a month as final.
    """
    models = open_latest_models(spark, source)

    def count_first_loads(model: StagingModel) -> DataFrame:
        versions = model.typed(
            models.table(model.source).filter(model.is_complete), model.key
        )
        first_loads = aggregate(versions, model.key, first_loaded_at="min(ingested_at)")
        return aggregate(
            first_loads,
            ["order_id", "first_loaded_at"],
            size="count(*)",
            table_name=literal(model.source),
        )

    orders = models.table(
        "fct_orders", "order_id", "purchased_at", "order_month"
    ).dropna()
    loads = lookup_join(
        union_all(map(count_first_loads, (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS))),
        orders,
        "order_id",
        how="inner",
    )
    lags = loads.withColumn(
        "days", calendar_days_between("purchased_at", "first_loaded_at")
    )
    percentiles = {"median_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}
    return exact_percentiles(
        lags, ["table_name", "order_month"], "days", percentiles, weight="size"
    ).drop("mean")


def value_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure month-over-month distribution drift for columns with a set, range or length check.

    ``shift`` is the total variation distance: the fraction of the month's rows that would have to
    change to match the previous calendar month's distribution, or null if that month had no load.
    Codes and discrete scales are compared by value. Other numbers use bins that double in width,
    which exposes unit changes such as prices arriving in cents. Missing, unparseable, too low, too
    high and otherwise unexpected values each get their own bin.
    """
    models = open_latest_models(spark, source)
    group_keys = ["table_name", "column_name"]
    suites = [
        suite
        for suite in load_bundled_suites("raw")
        if suite.of_kind(_DRIFT_CHECK_TYPES)
    ]
    binned = union_all(
        _bin_values(models.table(suite.table), suite) for suite in suites
    )
    counts = aggregate(binned, [*group_keys, "load_month", "band"], size="count(*)")
    shares = counts.withColumn(
        "share",
        col("size") / F.sum("size").over(Window.partitionBy(*group_keys, "load_month")),
    )

    month = month_index("load_month")
    prev_month_bin_window = (
        Window.partitionBy(*group_keys, "band").orderBy(month).rangeBetween(-1, -1)
    )
    deltas = shares.withColumn(
        "gain",
        col("share") - coalesce(F.max("share").over(prev_month_bin_window), lit(0)),
    )
    monthly_drift = aggregate(
        deltas,
        [*group_keys, "load_month"],
        row_count="sum(size)",
        shift="sum(greatest(gain, 0))",
    )
    prev_month_window = (
        Window.partitionBy(*group_keys).orderBy(month).rangeBetween(-1, -1)
    )
    return monthly_drift.withColumn(
        "shift", when(count("*").over(prev_month_window) > 0, col("shift"))
    )


def _bin_values(df: DataFrame, suite: Suite) -> DataFrame:
    """Unpivot to one row per input row and monitored column, with the value's bin in ``band``."""
    bins = (
        {"column_name": literal(check.column), "band": _bin_expr(check, df)}
        for check in suite.of_kind(_DRIFT_CHECK_TYPES)
    )
    return df.select(
        lit(suite.table).alias("table_name"),
        start_of_month(LOADED_AT).alias("load_month"),
        expr(inline_records(bins)),
    )


def _bin_expr(check: RowCheck, df: DataFrame) -> str:
    if not isinstance(check, Between):
        return f"if({check.faults(df)}, 'unexpected', {check.column})"
    low = -math.inf if check.minimum is None else check.minimum
    high = math.inf if check.maximum is None else check.maximum
    log_bin = "int(signum(number)) * length(bin(try_cast(abs(number) * 128 AS bigint)))"
    numeric_bin = "floor(number)" if high - low <= _MAX_DISCRETE_RANGE else log_bin
    case_expr = f"""CASE WHEN {check.column} IS NULL THEN NULL WHEN number IS NULL THEN 'unreadable'
        WHEN number < {literal(low)} THEN 'too low' WHEN number > {literal(high)} THEN 'too high'
        ELSE coalesce(string({numeric_bin}), 'too high') END"""
    return f"transform(array({as_number(check.column)}), number -> {case_expr})[0]"
