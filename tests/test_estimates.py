"""Compare sketch-based estimates and adjusted means with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.quality.diagnostics import SKEW_PRONE_COLUMNS, dominant_keys_approx
from orderloom.reports.buyers import distinct_buyers_approx
from orderloom.reports.delivery import cycle_time_approx
from orderloom.reports.sellers import seller_adjusted_delivery_days
from tests.comparison import assert_rows_equal, query_definition, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def deliveries(folder):
    """Map each delivered order's ID to its customer state and days to deliver."""
    states = {
        row["customer_id"]: row["customer_state"]
        for row in query_definition("dim_customers", folder)
    }
    return {
        order["order_id"]: (states.get(order["customer_id"]), order["days_to_deliver"])
        for order in query_definition("fct_orders", folder)
        if order["is_delivered"] and order["days_to_deliver"] is not None
    }


def test_approx_percentiles_have_rank_error_within_one_percent(spark, folder):
    days_by_state = defaultdict(list)
    for state, days in deliveries(folder).values():
        days_by_state[state].append(days)
    rows = cycle_time_approx(spark, folder).collect()
    assert {row.customer_state: row.order_count for row in rows} == {
        key: len(days) for key, days in days_by_state.items()
    }
    for state, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in sorted(days_by_state[state])[min_rank - 1 : max_rank]


def test_approx_distinct_buyers_are_within_tolerance_and_sketches_are_saved(
    spark, folder, warehouse
):
    buyers = defaultdict(list)
    for order in query_definition("buyer_orders", folder):
        buyers[order["order_month"]].append(order["customer_unique_id"])
    rows = sorted(distinct_buyers_approx(spark, folder, warehouse.root).collect())
    seen_buyers = set()
    assert [row.order_month for row in rows] == sorted(buyers)
    for month, order_count, monthly_count, cumulative_count in rows:
        seen_buyers.update(buyers[month])
        assert order_count == len(buyers[month])
        assert (monthly_count, cumulative_count) == pytest.approx(
            (len(set(buyers[month])), len(seen_buyers)), rel=0.03, abs=1
        )
    estimate_df = warehouse.read("monthly_buyer_sketches").selectExpr(
        "hll_sketch_estimate(hll_union_agg(buyers))"
    )
    assert estimate_df.first()[0] == pytest.approx(len(seen_buyers), rel=0.03)


def test_approx_dominant_keys_match_exact_counts(spark, folder):
    expected = []
    for table, column in SKEW_PRONE_COLUMNS:
        counts = Counter(
            run_sql(
                f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL", folder
            ).fetchall()
        )
        total = counts.total()
        expected += [
            (column, key, count, total)
            for (key,), count in counts.items()
            if count * 100 >= total
        ]
    assert_rows_equal(dominant_keys_approx(spark, folder), expected)


def test_adjusted_delivery_days_match_closed_form_ridge_solution(spark, folder):
    delivered = {
        order: delivery
        for order, delivery in deliveries(folder).items()
        if delivery[1] >= 0
    }
    shipments = {
        (item["seller_id"], item["order_id"])
        for item in query_definition("stg_order_items", folder)
    }
    samples = [
        (seller, *delivered[order])
        for seller, order in shipments
        if seller is not None and order in delivered
    ]
    sellers = list({row[0] for row in samples})
    states = list({row[1] for row in samples})
    design = np.array(
        [
            [row[0] == key for key in sellers] + [row[1] == key for key in states]
            for row in samples
        ],
        float,
    )
    days = np.array([row[2] for row in samples], float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (days - days.mean()),
    )
    expected = [
        (
            seller,
            int(indicator.sum()),
            float(indicator @ days / indicator.sum()),
            float(days.mean() + effect),
        )
        for seller, indicator, effect in zip(sellers, design.T, effects, strict=False)
    ]
    assert_rows_equal(seller_adjusted_delivery_days(spark, folder), expected)
