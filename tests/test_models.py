"""Test staging models and marts against hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from orderloom.models import tables
from orderloom.models.marts import ORDER_FACT_COLUMNS
from orderloom.models.staging import STAGING_MODELS
from orderloom.operators.joins import union_all
from orderloom.warehouse import open_models
from tests.builders import load, write_raw_tables
from tests.comparison import assert_rows_equal


def make_order_item(item_id, price, **overrides):
    return {
        "order_id": "o1",
        "order_item_id": item_id,
        "product_id": "p",
        "seller_id": "s1",
        "price": price,
        **overrides,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    delivered_order = {
        "order_id": "o1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-01-31 23:00:00",
        "order_delivered_customer_date": "2024-02-01 01:00:00",
        "order_estimated_delivery_date": "2024-02-01 01:00:00",
    }
    return write_raw_tables(
        tmp_path_factory.mktemp("shop"),
        raw_orders=[
            delivered_order,
            {"order_id": "bare"},
            {"order_status": "delivered"},
        ],
        raw_order_items=[
            make_order_item("1", "999"),
            make_order_item("01", "10", _loaded_at=load(2)),
            make_order_item("2", "20", freight_value="1,5"),
            make_order_item("1", "7", order_id="unknown"),
        ],
        raw_order_payments=[
            {
                "order_id": "o1",
                "payment_sequential": str(i),
                "payment_type": payment_type,
                "payment_value": "10",
            }
            for i, payment_type in enumerate(["voucher", "credit_card", "voucher"])
        ],
        raw_order_reviews=[
            {"review_id": "r1", "order_id": "o1", "review_score": "1"},
            {
                "review_id": "r2",
                "order_id": "o1",
                "review_score": "2",
                "review_creation_date": "2024-02-02",
            },
            {"review_id": "r3", "order_id": "unknown", "review_score": "5"},
        ],
        raw_sellers=[{"seller_id": "s1"}, {"seller_id": "idle"}],
    )


def test_order_facts(spark, shop):
    facts = {row.order_id: row[8:] for row in tables.fct_orders(spark, shop).collect()}
    day = datetime(2024, 1, 31)
    month = datetime(2024, 1, 1)
    assert facts == {
        "o1": (
            1,
            0,
            2,
            30.0,
            0.0,
            30.0,
            2,
            "credit_card, voucher",
            1,
            None,
            True,
            True,
            day,
            month,
        ),
        "bare": (
            None,
            None,
            0,
            0.0,
            0.0,
            0.0,
            None,
            None,
            None,
            None,
            False,
            False,
            None,
            None,
        ),
    }


def test_review_join_fanout_inflates_revenue_in_dim_sellers_but_not_exact_variant(
    spark, shop
):
    columns = ["seller_id", "total_orders", "total_revenue", "avg_review_score"]
    idle_seller = ("idle", 0, 0.0, None)
    assert_rows_equal(
        tables.dim_sellers(spark, shop).select(columns),
        [("s1", 2, 67.0, 2.2), idle_seller],
    )
    assert_rows_equal(
        tables.dim_sellers_exact(spark, shop).select(columns),
        [("s1", 2, 37.0, 2.67), idle_seller],
    )


def test_strict_staging_fails_only_on_unparseable_values(spark, shop):
    assert tables.stg_orders(spark, shop, strict=True).count() == 2
    with pytest.raises(PySparkException, match="raw_order_items.freight_value"):
        tables.stg_order_items(spark, shop, strict=True).collect()


@pytest.mark.parametrize("model", STAGING_MODELS.values(), ids=STAGING_MODELS)
def test_column_pruning_preserves_staging_values(spark, odd, model):
    models = open_models(spark, odd)
    full_df = models.table(model.name)
    projections = [
        [*model.key, column] for column in full_df.columns if column not in model.key
    ]
    assert_rows_equal(
        union_all(models.table(model.name, *columns) for columns in projections),
        union_all(full_df.select(columns) for columns in projections),
    )


def test_column_pruning_preserves_order_fact_values(spark, odd):
    models = open_models(spark, odd)
    full_rows = models.table("fct_orders").collect()
    for name in ORDER_FACT_COLUMNS[1:]:
        assert_rows_equal(
            models.table("fct_orders", "order_id", name),
            [(row.order_id, row[name]) for row in full_rows],
        )


def test_republishing_overwrites_mart(spark, shop, odd, warehouse):
    tables.dim_sellers(spark, odd, warehouse.root)
    tables.dim_sellers(spark, shop, warehouse.root)
    assert_rows_equal(
        warehouse.read("dim_sellers").select("seller_id"), [("s1",), ("idle",)]
    )
