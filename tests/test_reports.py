"""Test that reports reconcile with each other and match hand-calculated results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.models import histories
from orderloom.quality import consistency, drift, reconciliation
from orderloom.reports import promises, sales, sellers
from orderloom.warehouse import open_models
from tests.builders import load, write_raw_tables
from tests.comparison import assert_rows_equal

JANUARY, FEBRUARY, APRIL = (datetime(2024, month, 1) for month in (1, 2, 4))


def make_order(order_id, status, delivered_on=None, **overrides):
    dates = {
        "order_purchase_timestamp": "2024-01-01",
        "order_estimated_delivery_date": "2024-01-05",
    }
    return {
        "order_id": order_id,
        "order_status": status,
        "order_delivered_customer_date": delivered_on,
        **dates,
        **overrides,
    }


def test_sales_breakdowns_reconcile_with_items_of_known_orders(spark, odd):
    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    models = open_models(spark, odd)
    matched_items_df = models.table("stg_order_items").join(
        models.table("stg_orders"), "order_id", "left_semi"
    )
    totals = [
        sum_column(sales.gmv_daily(spark, odd), "gmv"),
        sum_column(sales.ticket_by_state_category(spark, odd), "revenue"),
        sum_column(sales.gmv_subtotals(spark, odd), "gmv") / 8,
        sum_column(
            reconciliation.revenue_reconciliation(spark, odd), "order_mart_revenue"
        ),
    ]
    assert totals == pytest.approx(
        [sum_column(matched_items_df, "price")] * len(totals)
    )


def test_seller_bridge_components_sum_to_monthly_gmv_change(spark, sample):
    monthly = {
        row.order_month: (row.previous_gmv or 0, row.gmv)
        for row in sales.gmv_monthly(spark, sample).collect()
    }
    bridge = sellers.gmv_seller_bridge(spark, sample).collect()
    assert len(bridge) > 12
    for month, previous_gmv, *components, gmv in bridge:
        assert (previous_gmv, gmv) == pytest.approx(monthly[month])
        assert previous_gmv + sum(components) == pytest.approx(gmv)


def test_open_orders_are_right_censored_at_their_current_age(spark, tmp_path):
    orders = [
        make_order("quick", "delivered", "2024-01-03"),
        make_order("slow", "delivered", "2024-01-09"),
        make_order("recent", "shipped", order_purchase_timestamp="2024-01-16"),
        make_order("stuck", None, _loaded_at=load(20)),
        make_order("given up", "canceled"),
    ]
    raw_dir = write_raw_tables(tmp_path, raw_orders=orders)
    assert_rows_equal(
        promises.delivery_survival(spark, raw_dir),
        [(JANUARY, 2, 4, 1, 1 / 4), (JANUARY, 8, 2, 1, 5 / 8)],
    )
    assert_rows_equal(
        promises.promise_calibration(spark, raw_dir), [(None, 4, 2, 1.0, None, 0.5)]
    )
    assert_rows_equal(
        promises.promise_calibration(spark, raw_dir, target_percent=50),
        [(None, 4, 2, 1.0, 5, 0.5)],
    )


def test_resent_earlier_status_is_a_regression_but_cancellation_is_not(spark, tmp_path):
    status_updates = {"resent": "shipped", "returned": "canceled", "garbled": "Shipped"}
    orders = [make_order(order_id, "delivered") for order_id in status_updates]
    orders += [
        make_order(order_id, status, _loaded_at=load(2))
        for order_id, status in status_updates.items()
    ]
    regressions_df = consistency.status_regressions(
        spark, write_raw_tables(tmp_path, raw_orders=orders)
    )
    assert_rows_equal(regressions_df, [("resent", "shipped", "delivered", load(1))])


def test_value_drift_detects_prices_sent_in_cents(spark, tmp_path):
    prices = {
        1: ["10.00", "12.50"],
        32: ["11.00", "1000", "1250", "1100"],
        92: ["10.00"],
    }
    items = [
        {"price": price, "_loaded_at": load(day)}
        for day in prices
        for price in prices[day]
    ]
    drift_df = drift.value_drift(
        spark, write_raw_tables(tmp_path, raw_order_items=items)
    )
    assert_rows_equal(
        drift_df.filter("column_name = 'price'").select(
            "load_month", "row_count", "shift"
        ),
        [(JANUARY, 2, None), (FEBRUARY, 4, 0.75), (APRIL, 1, None)],
    )


def test_value_drift_distinguishes_each_review_score_and_customer_state(
    spark, tmp_path
):
    monthly_scores = [["5", "5"], ["4", "4"], ["7", "7"], ["five", "7"], [None, "7"]]
    reviews = [
        {"review_score": score, "_loaded_at": load(1 + 31 * n)}
        for n in range(5)
        for score in monthly_scores[n]
    ]
    customers = [
        {"customer_state": state, "_loaded_at": load(day)}
        for state, day in [("AA", 1), ("BB", 32)]
    ]
    raw_dir = write_raw_tables(
        tmp_path, raw_order_reviews=reviews, raw_customers=customers
    )
    shifts = (
        drift.value_drift(spark, raw_dir)
        .orderBy("table_name", "load_month")
        .select("shift")
        .collect()
    )
    assert [row[0] for row in shifts] == [None, 1.0, None, 1.0, 1.0, 0.5, 0.5]


@pytest.mark.parametrize(
    ("stuck", "shift", "kept_share"), [(0, 0, 3 / 4), (1, 4, 4 / 5), (2, None, 4 / 6)]
)
def test_overdue_orders_increase_promise_shift_or_make_target_unreachable(
    spark, tmp_path, stuck, shift, kept_share
):
    orders = [
        make_order(f"o{n}", "delivered", f"2024-01-0{day}")
        for n, day in enumerate([4, 4, 4, 8])
    ]
    orders += [
        make_order("dropped", "canceled"),
        make_order("not due", "shipped", order_estimated_delivery_date="2024-03-01"),
    ]
    orders += [make_order(f"stuck{n}", "shipped") for n in range(stuck)]
    raw_dir = write_raw_tables(
        tmp_path, raw_orders=[row | {"_loaded_at": load(20)} for row in orders]
    )
    assert_rows_equal(
        promises.promise_calibration(spark, raw_dir, 75),
        [(None, 4 + stuck, stuck, 0.0, shift, kept_share)],
    )


def test_load_lag_is_measured_from_purchase_to_first_load_per_key(spark, tmp_path):
    item = {"order_id": "o1", "product_id": "p"}
    loads = [("1", 2), ("2", 4), ("3", 11), ("1", 50)]
    raw_dir = write_raw_tables(
        tmp_path,
        raw_orders=[
            make_order("o1", "created", _loaded_at=load(day)) for day in (2, 30)
        ],
        raw_order_items=[
            item | {"order_item_id": n, "_loaded_at": load(day)} for n, day in loads
        ],
    )
    lag_df = drift.load_lag(spark, raw_dir).select(
        "table_name", "order_month", "row_count", "median_days", "max_days"
    )
    assert_rows_equal(
        lag_df,
        [("raw_orders", JANUARY, 1, 1, 1), ("raw_order_items", JANUARY, 3, 3, 10)],
    )


def test_address_conflicts_are_classified_with_suggested_corrections(spark, tmp_path):
    point = {
        "zip_code_prefix": "01234",
        "lat": "-20",
        "lng": "-45",
        "city": "x",
        "state": "AA",
    }
    addresses = [
        ("01234", "AA"),
        ("1234", "AA"),
        ("01234", " aa"),
        ("1234", "BB"),
        ("99999", "AA"),
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        raw_geolocation=[
            {f"geolocation_{name}": value for name, value in point.items()}
        ],
        raw_sellers=[
            {
                "seller_id": f"s{n}",
                "seller_zip_code_prefix": prefix,
                "seller_state": state,
            }
            for n, (prefix, state) in enumerate(addresses)
        ],
    )
    conflicts_df = consistency.address_conflicts(spark, raw_dir)
    actual_df = conflicts_df.select(
        "party_id", "finding", "located_prefix", "located_state"
    )
    repairable = [("s1", "lost_zeros"), ("s2", "misspelt_state"), ("s3", "other_state")]
    assert_rows_equal(
        actual_df,
        [
            *((*row, "01234", "AA") for row in repairable),
            ("s4", "unknown_prefix", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("history", "table", "key", "column"),
    [
        (histories.seller_address_history, "raw_sellers", "seller_id", "seller_city"),
        (
            histories.product_category_history,
            "raw_products",
            "product_id",
            "product_category_name",
        ),
    ],
)
def test_unchanged_value_extends_period_and_reverted_value_starts_new_one(
    spark, tmp_path, history, table, key, column
):
    rows = [
        {key: "k", column: value, "_loaded_at": load(day)}
        for day, value in enumerate(["a", "a", None, "a"], 1)
    ]
    periods_df = history(spark, write_raw_tables(tmp_path, **{table: rows}))
    assert_rows_equal(
        periods_df.select("period_no", column, "valid_from", "valid_to", "is_current"),
        [
            (1, "a", load(1), load(3), False),
            (2, None, load(3), load(4), False),
            (3, "a", load(4), None, True),
        ],
    )
