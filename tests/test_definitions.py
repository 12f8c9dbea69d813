"""Verify that every job expressible in SQL matches the rows and schema of its SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import REPORTS
from orderloom.models import tables
from orderloom.plans import transform
from orderloom.quality import checkpoints
from orderloom.sources.headers import header_drift
from orderloom.sources.landing import landing_inventory
from orderloom.sql_definitions import read_definitions
from orderloom.streaming import monitor, orders, totals
from tests.comparison import assert_matches_definition

JOBS = {
    job.__name__: job
    for job in (
        tables.stg_orders,
        tables.stg_order_items,
        tables.stg_order_payments,
        tables.stg_order_reviews,
        tables.stg_customers,
        tables.stg_sellers,
        tables.stg_products,
        tables.fct_orders,
        tables.dim_customers,
        tables.dim_products,
        tables.dim_sellers,
        tables.dim_sellers_exact,
        checkpoints.raw_checkpoint,
        checkpoints.staging_checkpoint,
        checkpoints.quality_gate,
        checkpoints.source_tests,
        checkpoints.relationship_tests,
        checkpoints.validation_history,
        transform.build_models,
        transform.mart_tests,
        orders.stream_current_orders,
        orders.stream_overdue_orders,
        orders.stream_unpaid_orders,
        totals.stream_gmv_daily,
        totals.stream_seller_totals,
        monitor.stream_quality_monitor,
        *REPORTS.values(),
    )
}

# Maps job name to SQL definition name where the two differ.
DEFINITION_ALIASES = {
    "stream_current_orders": "stg_orders",
    "stream_overdue_orders": "overdue_orders",
    "stream_unpaid_orders": "unpaid_orders",
    "stream_gmv_daily": "live_gmv_daily",
    "stream_seller_totals": "live_seller_totals",
    "stream_quality_monitor": "payment_checks_by_day",
}
JOBS_WITH_DEFINITIONS = sorted(
    JOBS.keys() & (read_definitions().keys() | DEFINITION_ALIASES.keys())
)

# Expected row counts for jobs that return rows even when all input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "raw_checkpoint": 28,
    "staging_checkpoint": 23,
    "quality_gate": 5,
    "source_tests": 17,
    "relationship_tests": 6,
    "validation_history": 84,
    "build_models": 11,
    "mart_tests": 13,
    "revenue_on_day": 1,
    "cast_failures": 22,
    "raw_column_profile": 52,
    "layer_reconciliation": 7,
    "gmv_forecast": 28,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, odd, empty):
    """Yield a future per selected test case. Cases run concurrently because each uses only one core."""
    data_dirs = {"sample": sample, "odd": odd}

    def run_case(job: str, dataset: str | None) -> int | None:
        if dataset is None:
            return len(JOBS[job](spark, empty).collect())
        return assert_matches_definition(
            JOBS[job](spark, data_dirs[dataset]),
            DEFINITION_ALIASES.get(job, job),
            data_dirs[dataset],
        )

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        cases = [(params["job"], params.get("data")) for params in selected_params]
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(outcomes, job, data):
    outcomes[job, data].result()


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(outcomes, job):
    assert outcomes[job, None].result() == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


@pytest.mark.parametrize("report", [landing_inventory, header_drift])
def test_archived_file_report_matches_sql_definition(spark, sample, report):
    assert_matches_definition(report(spark, sample), report.__name__, sample)
