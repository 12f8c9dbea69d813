"""Test full refreshes, write-audit-publish, incremental refreshes and upserts."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from orderloom.models.layers import STANDARD_MARTS
from orderloom.models.staging import ORDER_ITEMS, ORDERS
from orderloom.plans.incremental import INCREMENTAL_MARTS
from orderloom.plans.merge import upsert_versions
from orderloom.plans.transform import write_audit_publish, transform
from orderloom.sources.store import Transaction
from orderloom.warehouse import open_models
from tests.builders import adopt, load, write_raw_tables
from tests.comparison import assert_matches_definition


def get_input_files(warehouse, table_name):
    return set(warehouse.read(table_name).inputFiles())


def test_layers_can_be_run_independently(spark, odd, warehouse):
    transform(warehouse, open_models(spark, odd), ["staging"])
    assert_matches_definition(
        spark.sql("SELECT * FROM stg_sellers"), "stg_sellers", odd
    )
    assert not any(map(warehouse.has, STANDARD_MARTS))
    with pytest.raises(ValueError, match="mart"):
        transform(warehouse, open_models(spark, odd), ["mart"])


def test_mart_keeps_previous_version_when_audit_fails(spark, warehouse, tmp_path):
    def run_audit(customer_id):
        orders = [{"order_id": f"of {customer_id}", "customer_id": "c1"}]
        customers = [{"customer_id": customer_id}]
        raw_dir = write_raw_tables(
            tmp_path / customer_id, raw_orders=orders, raw_customers=customers
        )
        results_df = write_audit_publish(
            warehouse,
            open_models(spark, raw_dir),
            marts=["fct_orders", "dim_customers"],
        )
        return dict(results_df.select("table_name", "published").collect())

    assert run_audit("c1") == {"fct_orders": True, "dim_customers": True}
    assert run_audit("c2") == {"fct_orders": False, "dim_customers": True}
    assert warehouse.read("fct_orders").first().order_id == "of c1"
    assert warehouse.read("dim_customers").first().customer_id == "c2"


@pytest.mark.parametrize("name", INCREMENTAL_MARTS)
def test_incremental_refresh_matches_full_build(odd, warehouse, name):
    outcomes = []
    for start, end in pairwise([-999, -99, 3, 336, 999]):
        adopt(
            warehouse,
            odd,
            f"_loaded_at >= '{load(start)}' AND _loaded_at < '{load(end)}'",
        )
        outcomes.append(INCREMENTAL_MARTS[name].refresh(warehouse))
    outcomes.append(INCREMENTAL_MARTS[name].refresh(warehouse))
    assert outcomes == ["rebuilt", "patched", "patched", "patched", "unchanged"]
    assert_matches_definition(warehouse.read(name), name, odd)


@pytest.mark.parametrize(
    ("name", "affected"),
    [("fct_orders", ["o1", "o2", "o3"]), ("dim_sellers", ["s1", "s2", "s3", "s4"])],
)
def test_refresh_upserts_only_affected_keys(
    warehouse, tmp_path, monkeypatch, name, affected
):
    items = [
        {"order_id": f"o{n}", "product_id": "p", "seller_id": f"s{n}", "price": "5"}
        for n in range(1, 7)
    ]
    review = {"review_id": "r", "order_id": "o1", "review_score": "4"}
    raw_dir = write_raw_tables(
        tmp_path / "raw_tables",
        raw_orders=[{"order_id": f"o{n}"} for n in range(1, 7)],
        raw_sellers=[{"seller_id": f"s{n}"} for n in range(1, 7)],
        raw_order_items=[*items, items[2] | {"seller_id": "s4", "_loaded_at": load(2)}],
        raw_order_reviews=[review, review | {"order_id": "o2", "_loaded_at": load(2)}],
    )
    upserted_keys = {}
    original_upsert = Transaction.upsert

    def spy_upsert(transaction, table, df, *args, **kwargs):
        upserted_keys[table] = sorted(row[0] for row in df.collect())
        original_upsert(transaction, table, df, *args, **kwargs)

    monkeypatch.setattr(Transaction, "upsert", spy_upsert)
    for day in (1, 2):
        adopt(warehouse, raw_dir, f"_loaded_at = '{load(day)}'")
        INCREMENTAL_MARTS[name].refresh(warehouse)
    assert upserted_keys[name] == affected
    assert_matches_definition(warehouse.read(name), name, raw_dir)


def test_unaffected_month_partitions_are_not_rewritten(warehouse, tmp_path):
    orders = [
        {"order_id": f"o{month}", "order_purchase_timestamp": f"2023-0{month}-15"}
        for month in (1, 2, 3)
    ]
    updated_order = orders[1] | {
        "order_purchase_timestamp": "2023-04-15",
        "_loaded_at": load(2),
    }
    raw_dir = write_raw_tables(
        tmp_path / "raw_tables", raw_orders=[*orders, updated_order]
    )
    file_sets = []
    for day in (1, 2):
        adopt(warehouse, raw_dir, f"_loaded_at = '{load(day)}'")
        INCREMENTAL_MARTS["fct_orders"].refresh(warehouse)
        file_sets.append(get_input_files(warehouse, "fct_orders"))
    assert sorted(
        file.partition("order_month=")[2][:7] for file in file_sets[0] & file_sets[1]
    ) == ["2023-01", "2023-03"]
    assert_matches_definition(warehouse.read("fct_orders"), "fct_orders", raw_dir)
    assert warehouse.store("fct_orders").current().state["reached"][
        "raw_orders"
    ] == str(load(2))


def test_truncate_and_reload_rebuilds_marts_and_noop_refresh_reads_no_tables(
    warehouse, landing, monkeypatch
):
    for price in ("10.00", "77.00"):
        landing.drop_sound_order(1, price=price)
        warehouse.raw.load(landing, truncate=True)
        assert {mart.refresh(warehouse) for mart in INCREMENTAL_MARTS.values()} == {
            "rebuilt"
        }
    assert warehouse.read("fct_orders").first().items_revenue == 77
    assert warehouse.read("dim_sellers").first().total_revenue == 77

    monkeypatch.delattr(SparkSession, "read")
    assert {mart.refresh(warehouse) for mart in INCREMENTAL_MARTS.values()} == {
        "unchanged"
    }


@pytest.mark.parametrize("name", INCREMENTAL_MARTS)
def test_late_arriving_load_is_applied_incrementally(odd, warehouse, name):
    adopt(warehouse, odd, "_loaded_at >= '2024-02-01'")
    INCREMENTAL_MARTS[name].refresh(warehouse)
    adopt(warehouse, odd, "_loaded_at < '2024-02-01'")
    assert INCREMENTAL_MARTS[name].refresh(warehouse) == "patched"
    assert_matches_definition(warehouse.read(name), name, odd)


@pytest.mark.parametrize("model", [ORDERS, ORDER_ITEMS], ids=lambda model: model.name)
def test_upsert_handles_out_of_order_batches_and_replay_is_noop(
    spark, odd, warehouse, model
):
    raw_df = open_models(spark, odd).table(model.source)
    file_sets = []
    for batch in (2, 0, 1, 2):
        upsert_versions(
            warehouse, model, raw_df.filter(pmod(F.hash(*raw_df.columns), 3) == batch)
        )
        file_sets.append(get_input_files(warehouse, model.name))
    assert_matches_definition(warehouse.read(model.name), model.name, odd)
    assert file_sets[-1] == file_sets[-2]
