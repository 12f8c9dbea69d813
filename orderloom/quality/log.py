"""Persistent history of validation results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag

from orderloom.functions.sql_text import alias_expressions, literal
from orderloom.sources.store import Store

_RESULTS = "results"


@dataclass(frozen=True)
class ValidationLog:
    """Log of validation runs, each identified by its timestamp and ``subject`` (e.g. the layer checked)."""

    store: Store

    def record(
        self, results: DataFrame, subject: str, run_at: datetime | None = None
    ) -> DataFrame:
        """Write a run's results and return the stored rows.

        Recording the same run again overwrites its results without affecting other runs.
        """
        run_at = run_at or datetime.now(UTC).replace(tzinfo=None)
        run_name = f"{run_at:%Y%m%d-%H%M%S}-{subject}-validation"
        run_metadata = {
            "run_name": literal(run_name),
            "run_at": f"TIMESTAMP_NTZ '{run_at}'",
            "subject": literal(subject),
        }
        # Results have only one row per check, so write a single file per run.
        run_results = results.selectExpr(
            "*", *alias_expressions(run_metadata)
        ).coalesce(1)
        with self.store.change() as transaction:
            return transaction.append(_RESULTS, run_results, label=run_name)

    def has_runs(self) -> bool:
        """Return whether any results have been stored."""
        return _RESULTS in self.store.current()

    def read(self) -> DataFrame:
        """Return all results with ``unexpected_change``, the change in ``unexpected_count`` since each check last ran."""
        check_window = Window.partitionBy(
            "subject", "suite", "check_name", "column_name"
        ).orderBy("run_at")
        count_change = col("unexpected_count") - lag("unexpected_count").over(
            check_window
        )
        return (
            self.store.current()
            .read(_RESULTS)
            .withColumn("unexpected_change", count_change)
        )
