from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.catalog import LIVE_TABLES
from orderloom.sources.parquet import ParquetExport
from orderloom.sources.registry import RAW_TABLES
from orderloom.sources.store import Snapshot
from orderloom.streaming.orders import CurrentOrders, OverdueOrders, UnpaidOrders
from orderloom.streaming.totals import LINES_PER_SECTION, DailySales, SellerTotals
from tests.builders import load, generate_edge_case_tables, write_rows
from tests.comparison import assert_matches_definition, assert_rows_equal


class Feed:
    """A streaming file source that appends one Parquet file to each raw table per batch."""

    def __init__(self, spark, folder):
        self.folder, self.deliveries = folder, 0
        self.stream = ParquetExport(spark, str(folder)).stream

    def deliver(self, **tables):
        self.deliveries += 1
        for name in RAW_TABLES:
            write_rows(
                self.folder / f"{name}.parquet" / f"{self.deliveries}.parquet",
                name,
                tables.get(name, []),
            )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


def simulate_crash(table, stream, after_commit):
    """Run a live table and inject a failure just before or after its first micro-batch commits."""
    commit = table.store.commit

    def faulty_commit(txn):
        if after_commit:
            commit(txn)
        raise OSError("power cut")

    table.store.commit = faulty_commit
    with pytest.raises(StreamingQueryException, match="power cut"):
        table.catch_up(stream)


def test_live_tables_match_batch_results_despite_out_of_order_rows_and_crashes(
    warehouse, feed
):
    rows = generate_edge_case_tables(seed=11)

    def run_and_verify(table_cls):
        if feed.deliveries > 1:
            simulate_crash(
                table_cls(warehouse), feed.stream, after_commit=feed.deliveries == 2
            )
        definition_name = (
            "stg_orders" if table_cls.name == "current_orders" else table_cls.name
        )
        assert_matches_definition(
            table_cls(warehouse).catch_up(feed.stream), definition_name, feed.folder
        )

    for batch_index in range(3):
        feed.deliver(**{name: rows[name][batch_index::3] for name in RAW_TABLES})
        with ThreadPoolExecutor() as pool:
            list(pool.map(run_and_verify, LIVE_TABLES.values()))


def test_order_becomes_overdue_as_load_time_advances_and_clears_on_delivery(
    warehouse, feed
):
    overdue = OverdueOrders(warehouse)
    order = {
        "order_id": "o1",
        "order_status": "shipped",
        "order_estimated_delivery_date": "2024-01-05",
    }
    assert_rows_equal(overdue.catch_up(feed.deliver(raw_orders=[order])), [])
    assert_rows_equal(
        overdue.catch_up(
            feed.deliver(raw_orders=[{"order_id": None, "_loaded_at": load(8)}])
        ),
        [("o1", "shipped", datetime(2024, 1, 5), 3)],
    )
    delivered = order | {"order_status": "delivered", "_loaded_at": load(2)}
    assert_rows_equal(overdue.catch_up(feed.deliver(raw_orders=[delivered])), [])


def test_late_arriving_payment_loaded_before_deadline_clears_unpaid_order(
    warehouse, feed
):
    unpaid = UnpaidOrders(warehouse)
    feed.deliver(
        raw_orders=[{"order_id": "o1"}],
        raw_order_payments=[{"order_id": "o1", "_loaded_at": load(9)}],
    )
    assert_rows_equal(unpaid.catch_up(feed.stream), [("o1", load(1), load(9))])
    feed.deliver(raw_order_payments=[{"order_id": "o1", "_loaded_at": load(4)}])
    assert_rows_equal(unpaid.catch_up(feed.stream), [])


def test_corrections_update_aggregates_and_delete_empty_groups(warehouse, feed):
    line = {
        "order_id": "o1",
        "order_item_id": "1",
        "product_id": "p",
        "seller_id": "s1",
        "price": "10",
    }
    order = {"order_id": "o1", "order_purchase_timestamp": "unreadable"}
    feed.deliver(raw_orders=[order], raw_order_items=[line])
    assert_rows_equal(DailySales(warehouse).catch_up(feed.stream), [(None, 1, 1, 10.0)])
    assert_rows_equal(
        SellerTotals(warehouse).catch_up(feed.stream), [("s1", 1, 1, 10.0)]
    )
    feed.deliver(
        raw_orders=[
            order
            | {"order_purchase_timestamp": "2023-12-31 08:00:00", "_loaded_at": load(2)}
        ],
        raw_order_items=[
            line | {"seller_id": "s2", "price": "12", "_loaded_at": load(2)}
        ],
    )
    assert_rows_equal(
        DailySales(warehouse).catch_up(feed.stream),
        [(datetime(2023, 12, 31), 1, 1, 12.0)],
    )
    assert_rows_equal(
        SellerTotals(warehouse).catch_up(feed.stream), [("s2", 1, 1, 12.0)]
    )


@pytest.mark.parametrize("kind", [DailySales, SellerTotals])
def test_large_order_is_split_into_bounded_rows_and_updated_incrementally(
    warehouse, feed, monkeypatch, kind
):
    line_counts, original_apply = [], kind.apply

    def spy_apply(table, txn, batch_df):
        line_counts.append(
            [
                row[0]
                for row in batch_df.persist()
                .selectExpr("size(stg_order_items)")
                .collect()
            ]
        )
        original_apply(table, txn, batch_df)

    def make_lines(item_ids, seller, day):
        line = {
            "order_id": "o1",
            "product_id": "p",
            "seller_id": seller,
            "price": str(day),
            "_loaded_at": load(day),
        }
        return [line | {"order_item_id": str(item_id)} for item_id in item_ids]

    def make_orders(day):
        return [
            {
                "order_id": "o1",
                "order_purchase_timestamp": str(load(day)),
                "_loaded_at": load(day),
            }
        ]

    monkeypatch.setattr(kind, "apply", spy_apply)
    for batch in (
        {
            "raw_orders": make_orders(1),
            "raw_order_items": make_lines(range(1000), "s1", 1)
            + make_lines([1000], "s2", 1),
        },
        {
            "raw_order_items": make_lines([1000], "s1", 2)
            + make_lines([-300, 5000], "s3", 2)
        },
        {"raw_orders": make_orders(200), "raw_order_items": make_lines([5], "s3", 3)},
    ):
        assert_matches_definition(
            kind(warehouse).catch_up(feed.deliver(**batch)), kind.name, feed.folder
        )
    assert max(map(max, line_counts)) <= LINES_PER_SECTION + 1
    assert list(map(len, line_counts)) == [4, 4, 1]


@pytest.mark.parametrize(
    "kind", [DailySales, SellerTotals, CurrentOrders, OverdueOrders]
)
def test_small_batch_avoids_full_table_scan(warehouse, feed, monkeypatch, kind):
    def ingest_orders(order_numbers, price):
        orders, lines = [], []
        for number in order_numbers:
            order = {"order_id": f"o{number}", "_loaded_at": load(number * 3)}
            orders.append(
                order
                | {
                    "order_purchase_timestamp": str(load(number * 3)),
                    "order_status": price,
                }
            )
            lines.append(
                order | {"product_id": "p", "seller_id": f"s{number}", "price": price}
            )
        return (
            kind(warehouse)
            .start(feed.deliver(raw_orders=orders, raw_order_items=lines))
            .awaitTermination()
        )

    ingest_orders(range(400), "1")
    ingest_orders(range(400, 800), "1")
    scans, original_read = [], Snapshot.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "read",
            lambda *args: scans.append(original_read(*args)) or scans[-1],
        )
        ingest_orders([7], "2")
    assert scans and sum(df.count() for df in scans) <= 800 / 6
    definition_name = "stg_orders" if kind is CurrentOrders else kind.name
    assert_matches_definition(kind(warehouse).read(), definition_name, feed.folder)


def test_stream_processes_rows_exactly_once_after_checkpoint_loss(
    warehouse, feed, tmp_path
):
    line = {
        "order_id": "o1",
        "order_item_id": "1",
        "product_id": "p",
        "seller_id": "s1",
        "price": "10",
    }
    SellerTotals(warehouse).catch_up(feed.deliver(raw_order_items=[line]))
    restored = shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_stream")
    )
    feed.deliver(raw_order_items=[line | {"order_id": "o2"}])
    assert_rows_equal(
        SellerTotals(replace(warehouse, root=str(restored))).catch_up(feed.stream),
        [("s1", 2, 2, 20.0)],
    )


def test_missing_source_raises_and_empty_source_returns_no_rows(warehouse, feed):
    with pytest.raises(FileNotFoundError):
        SellerTotals(warehouse).catch_up(feed.stream)
    (feed.folder / "raw_order_items.parquet").mkdir(parents=True)
    assert_rows_equal(SellerTotals(warehouse).catch_up(feed.stream), [])
