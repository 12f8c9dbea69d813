from __future__ import annotations

from dataclasses import replace

import pytest

from orderloom.catalog import REPORTS
from orderloom.models.layers import STANDARD_MARTS
from orderloom.plans.daily import DailyJob, RunFailedError
from orderloom.quality.checks import load_bundled_suites
from orderloom.session import run_concurrently
from orderloom.sources.raw_layer import LoadError
from orderloom.warehouse import NoPublishedMartsError
from tests.comparison import assert_rows_equal


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash."""


@pytest.fixture
def job(warehouse, landing):
    landing.drop_sound_order(1)
    suites = [suite.with_row_count(minimum=1) for suite in load_bundled_suites("raw")]
    return DailyJob(warehouse, landing, suites, retry_delay_seconds=0)


def inject_fault(job, error, *trigger_event, times=1, **overrides):
    """Return a copy of the job that raises ``error`` on the first ``times`` occurrences of ``trigger_event``."""
    faults = [error] * times

    def listener(*event):
        if event == trigger_event and faults:
            raise faults.pop()

    return replace(
        job, warehouse=replace(job.warehouse, listener=listener, **overrides)
    )


def revenue(warehouse):
    return warehouse.read("fct_orders").select("order_id", "items_revenue")


def test_failed_quality_gate_blocks_publishing_until_moved_to_staging(
    job, warehouse, landing
):
    first_run = job.run()
    assert (
        first_run.run_no,
        first_run.rows_loaded,
        first_run.published,
        first_run.failed_tests,
    ) == (1, 7, True, 0)
    assert warehouse.view("stg_orders").count() == 1

    landing.drop_sound_order(1, day="2025-01-03", price="99.00")
    with pytest.raises(
        RunFailedError,
        match="nothing was published; failed suites: customers_suite, orders_suite",
    ) as excinfo:
        job.run()
    assert (
        excinfo.value.run.run_no,
        excinfo.value.run.rows_loaded,
        excinfo.value.run.failed_tests,
    ) == (2, 7, None)
    assert_rows_equal(revenue(warehouse), [("o1", 10.0)])
    assert warehouse.validations.read().filter("subject = 'raw'").count() == 2 * 28

    with pytest.raises(RunFailedError, match="4 source tests failed"):
        replace(job, gate_layer="staging").run()
    assert_rows_equal(revenue(warehouse), [("o1", 99.0)])


def test_rejected_load_appears_in_diagnostics_but_not_business_reports(
    spark, job, warehouse, landing
):
    reports = [
        report
        for report in REPORTS.values()
        if report.__module__.startswith("orderloom.reports")
    ]

    def collect_reports():
        return run_concurrently(
            spark, lambda report: report(spark, warehouse.root).collect(), reports, 8
        )

    job.run()
    baseline = collect_reports()
    landing.drop("raw_order_items", "o1,1,p1,s1,2024-12-03,-999,2.50", day="2025-01-03")
    landing.drop_sound_order(2, day="2025-01-03")
    with pytest.raises(RunFailedError, match="order_items_suite"):
        job.run()
    for actual, expected in zip(collect_reports(), baseline, strict=True):
        assert_rows_equal(actual, expected)
    assert (
        REPORTS["ticket_by_state_category"](spark, warehouse.root).first().revenue == 10
    )
    assert (
        REPORTS["unexpected_values"](spark, warehouse.root).first().raw_value == "-999"
    )


def test_business_reports_raise_before_marts_are_published(
    spark, job, warehouse, landing
):
    warehouse.raw.load(landing)
    with pytest.raises(NoPublishedMartsError):
        REPORTS["gmv_daily"](spark, warehouse.root)


def test_failed_task_is_retried_once(job, warehouse):
    with pytest.raises(LoadError, match="raw_orders"):
        inject_fault(job, OSError("disk"), "rows written", "raw_orders", times=2).run()
    assert not warehouse.has("fct_orders")
    run = inject_fault(job, OSError("disk"), "rows written", "raw_orders").run()
    assert (run.run_no, run.rows_loaded, run.published) == (1, 7, True)


def test_run_resumes_after_crash(job, warehouse):
    with pytest.raises(SimulatedCrash):
        inject_fault(job, SimulatedCrash(), "rows written", "raw_orders").run()
    assert warehouse.raw.read("raw_orders").isEmpty()
    with pytest.raises(SimulatedCrash):
        inject_fault(job, SimulatedCrash(), "published", "fct_orders", threads=1).run()
    assert list(filter(warehouse.has, STANDARD_MARTS)) == ["fct_orders"]

    run = job.run()
    assert (run.run_no, run.rows_loaded, run.failed_tests) == (1, 7, 0)
    assert [warehouse.store(name).current().version for name in STANDARD_MARTS] == [
        1,
        1,
        1,
        1,
    ]
    assert_rows_equal(revenue(warehouse), [("o1", 10.0)])


def test_files_landed_before_restart_reach_all_marts(job, warehouse, landing):
    with pytest.raises(SimulatedCrash):
        inject_fault(job, SimulatedCrash(), "published", "fct_orders", threads=1).run()
    landing.drop_sound_order(2)
    job.run()
    assert [warehouse.read(name).count() for name in STANDARD_MARTS] == [2, 2, 2, 2]


def test_incremental_mart_updates_are_visible_to_other_sessions_via_catalog(
    spark, job, landing, tmp_path
):
    events = []
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/database'")
    warehouse = replace(
        job.warehouse, database="shop", listener=lambda *event: events.append(event)
    )
    job = replace(job, warehouse=warehouse, incremental=True)
    reader_session = spark.newSession()
    job.run()
    assert_rows_equal(
        reader_session.sql("SELECT order_id FROM shop.fct_orders"), [("o1",)]
    )

    landing.drop_sound_order(2, day="2025-01-03", price="7.00")
    job.run()
    assert {("patched", "fct_orders"), ("patched", "dim_sellers")} <= set(events)
    assert_rows_equal(revenue(warehouse), [("o1", 10.0), ("o2", 7.0)])
    for name in STANDARD_MARTS:
        assert_rows_equal(reader_session.table(f"shop.{name}"), warehouse.read(name))
