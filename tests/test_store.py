from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from orderloom.session import create_small_df
from orderloom.sources.store import Store, hash_partition_expr
from tests.comparison import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store [1]"))


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key int, value int")


def test_transactions_provide_snapshot_isolation(spark, store):
    with store.change() as txn:
        txn.replace("table", make_key_value_df(spark, (1, 1)))
    previous_df = store.current().read("table")
    with store.change() as txn:
        txn.replace("table", make_key_value_df(spark, (2, 2)))
        txn.state["step"] = 2
        assert_rows_equal(store.current().read("table"), [(1, 1)])
    assert_rows_equal(store.current().read("table"), [(2, 2)])
    assert_rows_equal(previous_df, [(1, 1)])
    assert store.current().state == {"step": 2}


def test_failed_transaction_is_not_committed(spark, store):
    with pytest.raises(OSError), store.change() as txn:
        txn.append("first", make_key_value_df(spark, (1, 1)))
        raise OSError
    assert "first" not in store.current()


def test_conflicting_commit_is_rejected(spark, store):
    slow_txn = store.begin()
    with store.change() as fast_txn:
        fast_txn.state["writer"] = "fast"
    with pytest.raises(FileExistsError):
        store.commit(slow_txn)
    assert store.current().state == {"writer": "fast"}


def test_append_overwrites_only_rows_with_same_label(spark, store):
    for label, row in [("a", (1, 1)), ("b", (2, 2)), ("a", (3, 3))]:
        with store.change() as txn:
            txn.append("table", make_key_value_df(spark, row), label)
    assert_rows_equal(store.current().read("table"), [(2, 2), (3, 3)])


def test_distribute_routes_each_row_to_exactly_one_table(spark, store):
    destination = when(col("key") > 1, "high").otherwise("low")
    with store.change() as txn:
        columns = {"low": ["key"], "high": ["value", "key"], "none": ["key"]}
        txn.distribute(make_key_value_df(spark, (1, 10), (2, 20)), destination, columns)
    assert [store.current().read(name).collect() for name in columns] == [
        [(1,)],
        [(20, 2)],
        [],
    ]


@pytest.mark.parametrize(
    "partitioning",
    [{}, {"table": "key"}, {"table": hash_partition_expr("key", 3)}],
    ids=str,
)
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, partitioning):
    store, rng, expected = (
        Store(spark, str(tmp_path / "a=store [1]"), partitioning),
        random.Random(1),
        {},
    )
    for _ in range(9):
        batch = {
            key: rng.choice([-1, None, 1, 2, 3])
            for key in rng.sample([None, *range(7)], 4)
        }
        with store.change() as txn:
            txn.upsert(
                "table",
                make_key_value_df(spark, *batch.items()),
                ["key"],
                delete="value < 0",
            )
        expected = {
            key: value for key, value in (expected | batch).items() if value != -1
        }
        assert_rows_equal(store.current().read("table"), expected.items())


def test_upsert_moves_key_between_partitions_without_rewriting_others(spark, tmp_path):
    store = Store(spark, str(tmp_path), {"table": "value"})
    with store.change() as txn:
        txn.replace("table", make_key_value_df(spark, (1, 10), (2, 20)))
    original_partitions = store.current().tables["table"].parts
    with store.change() as txn:
        txn.upsert(
            "table", make_key_value_df(spark, (1, 30)), ["key"], moved_from=["10"]
        )
    assert_rows_equal(store.current().read("table"), [(1, 30), (2, 20)])
    assert store.current().tables["table"].parts["20"] == original_partitions["20"]
    assert store.unused_folders(keep_versions=1) == [
        f"{tmp_path}/{original_partitions['10']}"
    ]
    assert store.unused_folders(keep_versions=1, pinned=[1]) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, 10), (None, 20), (1, 30)]], ids=["empty", "filled"]
)
def test_partitioned_table_round_trips(spark, tmp_path, rows):
    store = Store(spark, str(tmp_path), partitioning={"table": "key"})
    with store.change() as txn:
        txn.replace("table", make_key_value_df(spark, *rows))
    assert_rows_equal(store.current().read("table"), rows)


def test_unused_folders_excludes_retained_versions(spark, store):
    def write_table(txn):
        return str(
            Path(
                txn.replace("table", make_key_value_df(spark, (1, 1))).inputFiles()[0]
            ).parent.name
        )

    orphaned = write_table(store.begin())
    committed = []
    for _ in range(3):
        with store.change() as txn:
            committed.append(write_table(txn))
    write_table(store.begin())
    assert {Path(folder).name for folder in store.unused_folders(keep_versions=2)} == {
        orphaned,
        committed[0],
    }
