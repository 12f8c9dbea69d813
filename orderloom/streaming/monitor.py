"""Row-level data quality checks on streaming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderloom.functions.dates import date_of
from orderloom.functions.sql_text import inline_records
from orderloom.quality.checks import (
    RowCheck,
    Suite,
    load_bundled_suites,
    get_suite_for_table,
)
from orderloom.sources.registry import LOADED_AT
from orderloom.sources.store import Transaction
from orderloom.streaming.live_table import LiveTable, StreamReader


def validate_by_load_date(df: DataFrame, suite: Suite) -> DataFrame:
    """Run a suite's row checks per load date on a batch or streaming raw table."""
    result_exprs = [
        check.labels
        | {"row_count": "count(*)", "unexpected_count": f"count_if({check.faults(df)})"}
        for check in suite.of_kind(RowCheck)
    ]
    daily_results_df = df.groupBy(date_of(LOADED_AT).alias("load_date")).agg(
        expr(inline_records(result_exprs))
    )
    return daily_results_df.withColumn("success", col("unexpected_count") == 0)


class PaymentMonitor(LiveTable):
    """The payment suite's row check results by load date. The streaming state holds one row per date."""

    name = "payment_checks_by_day"

    def updates(self, read_stream: StreamReader) -> DataFrame:
        suite = get_suite_for_table("raw_order_payments", load_bundled_suites("raw"))
        return validate_by_load_date(read_stream(suite.table), suite)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(self.name, batch_df, ["load_date", "check_name", "column_name"])


def stream_quality_monitor(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream a folder's raw payments into a table of check results by load date."""
    return PaymentMonitor.follow(spark, folder, target)
