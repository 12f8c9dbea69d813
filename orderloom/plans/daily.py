"""The daily job: load, validate, transform, test."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import Row

from orderloom.models.layers import STANDARD_MARTS, ModelGraph
from orderloom.plans.incremental import INCREMENTAL_MARTS
from orderloom.plans.transform import transform
from orderloom.quality.checkpoints import run_checkpoint, run_tests
from orderloom.quality.checks import Suite
from orderloom.quality.validation import count_failures_by_suite
from orderloom.sources.landing import LandingZone
from orderloom.warehouse import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_PROGRESS_STORE = "daily_job"


@dataclass
class DailyRun:
    """Progress of a daily run, persisted after each step and returned as the final report."""

    run_no: int
    started_at: str
    rows_before: int
    rows_loaded: int = 0
    validated_versions: dict[str, int] = field(default_factory=dict)
    failed_suites: list[str] = field(default_factory=list)
    published: bool = False
    failed_tests: int | None = None
    finished: bool = False


class RunFailedError(RuntimeError):
    """Raised when a run fails the quality gate or the source tests."""

    def __init__(self, run: DailyRun) -> None:
        if run.failed_suites:
            reason = (
                f"nothing was published; failed suites: {', '.join(run.failed_suites)}"
            )
        else:
            reason = f"{run.failed_tests} source tests failed"
        super().__init__(f"Run {run.run_no}: {reason}")
        self.run = run


@dataclass(frozen=True)
class DailyJob:
    """Daily end-to-end pipeline from landing zone files to published marts.

    The quality gate runs ``suites`` (the bundled ones by default) against ``gate_layer``. A source that
    resends updated orders fails the raw uniqueness checks by design; use ``staging`` for such sources.
    With ``incremental``, marts that support it are updated from new loads instead of being rebuilt.
    """

    warehouse: Warehouse
    landing: LandingZone
    suites: Sequence[Suite] | None = None
    gate_layer: str = "raw"
    strict: bool = False
    incremental: bool = False
    retries: int = 1
    retry_delay_seconds: float = 300

    def run(self) -> DailyRun:
        """Start a new run or resume an interrupted one. Raises ``RunFailedError`` if data checks fail."""
        run = self._open_run()
        self._attempt("load", lambda: self.warehouse.raw.load(self.landing))
        models = self.warehouse.fresh_models(self.strict)
        run.rows_loaded = (
            self.warehouse.raw.state(models.versions).rows_loaded - run.rows_before
        )

        check_results = []
        if run.validated_versions != models.versions:
            check_results = self._attempt(
                "validate", lambda: self._validate(run, models)
            )
            run.failed_suites = sorted(
                {result.suite for result in check_results if not result.success}
            )
            run.validated_versions = dict(models.versions)
            self._save(run)
        if not run.failed_suites:
            self._attempt("transform", lambda: self._transform(run, models))
            run.published = True
            run.failed_tests = self._attempt(
                "test", lambda: self._test(run, models, check_results)
            )
        run.finished = True
        self._save(run)
        if run.failed_suites or run.failed_tests:
            raise RunFailedError(run)
        return run

    def _open_run(self) -> DailyRun:
        last_run = self.warehouse.store(_PROGRESS_STORE).current().state
        if last_run and not last_run["finished"]:
            logger.info("Continuing run %d", last_run["run_no"])
            return DailyRun(**last_run)
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        run = DailyRun(
            last_run.get("run_no", 0) + 1, now, self.warehouse.raw.state().rows_loaded
        )
        self._save(run)
        return run

    def _save(self, run: DailyRun) -> None:
        with self.warehouse.store(_PROGRESS_STORE).change() as txn:
            txn.state = asdict(run)

    def _validate(self, run: DailyRun, models: ModelGraph) -> list[Row]:
        """Run the quality gate's suites and return one result row per check."""
        run_at = datetime.fromisoformat(run.started_at)
        return run_checkpoint(
            self.warehouse, models, self.gate_layer, self.suites, run_at
        ).collect()

    def _transform(self, run: DailyRun, models: ModelGraph) -> None:
        """Publish the marts. Each records its build state, so a restart skips those already built."""
        build_state = {"run_no": run.run_no, "raw_versions": run.validated_versions}
        incremental_marts = INCREMENTAL_MARTS if self.incremental else {}
        full_refresh_marts = [
            name for name in STANDARD_MARTS if name not in incremental_marts
        ]
        stale_marts = [
            name
            for name in full_refresh_marts
            if self.warehouse.store(name).current().state != build_state
        ]
        transform(self.warehouse, models, marts=stale_marts, **build_state)
        for mart in incremental_marts.values():
            mart.refresh(self.warehouse, models)
        # A previous attempt may have failed after committing a mart but before registering it in the catalog.
        for name in set(STANDARD_MARTS).difference(stale_marts):
            self.warehouse.register(name)

    def _test(
        self, run: DailyRun, models: ModelGraph, check_results: Sequence[Row]
    ) -> int:
        results_df = run_tests(
            self.warehouse,
            models,
            "sources",
            datetime.fromisoformat(run.started_at),
            check_results,
        )
        return sum(count_failures_by_suite(results_df).values())

    def _attempt(self, task_name: str, task: Callable[[], Result]) -> Result:
        """Run a task, retrying after a delay on any error. This is safe because all tasks are idempotent."""
        for _ in range(self.retries):
            try:
                return task()
            except Exception:
                logger.exception(
                    "Task %s failed; retrying in %g s",
                    task_name,
                    self.retry_delay_seconds,
                )
                time.sleep(self.retry_delay_seconds)
        return task()
