"""Tests for tables bucketed by key. All rows are synthetic."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest

from orderloom.models.layers import STANDARD_MARTS
from orderloom.models.staging import STAGING_MODELS
from orderloom.plans.transform import build_models, transform
from orderloom.sources import buckets
from orderloom.sources.raw_layer import ROWS
from orderloom.streaming.ingest import stream_landed_rows
from tests.builders import adopt
from tests.comparison import assert_matches_definition, assert_rows_equal


@pytest.fixture
def named(spark, warehouse, tmp_path, settings, monkeypatch):
    """Return a warehouse with a catalog database and a bucketing threshold of only a few rows."""
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(buckets, "MIN_FILE_ROWS", 2)
    database = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/database'")
    return replace(warehouse, database=database)


def count_shuffles(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def land_sellers(landing, day, ids):
    landing.drop(
        "raw_sellers",
        *(f"s{number},1,city {day},AA" for number in ids),
        day=f"2025-01-{day:02d}",
    )


def test_views_and_marts_group_bucketed_raw_rows_without_shuffle(
    spark, odd, named, settings, capsys
):
    named = replace(named, root=f"{named.root} [100%]")
    adopt(named, odd)
    transform(named, named.fresh_models())
    reader_session = spark.newSession()
    assert len(reader_session.catalog.listTables(named.database)) == 20
    for name in (*STAGING_MODELS, *STANDARD_MARTS):
        df = reader_session.table(f"{named.database}.{name}")
        assert name == "stg_products" or count_shuffles(df, capsys) == 0
        assert_matches_definition(df, name, odd)

    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Only reviews need a shuffle, to repartition from review_id to order_id.
    assert count_shuffles(named.fresh_models().table("fct_orders"), capsys) == 1


def test_rebucketing_a_growing_table_is_transparent_to_readers(
    spark, named, landing, monkeypatch, capsys
):
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 40)
    named.raw.create_missing()
    transform(named, named.fresh_models(), ["staging"])
    reader_session = spark.newSession()
    expected_cities = {}
    rows_loaded = 0
    # In order: too small to bucket, bucketed, appended to, rebucketed, then unbucketed because of a hot key.
    loads = [
        (range(2), 0),
        (range(20), 2),
        (range(15, 25), 2),
        (range(20, 66), 4),
        ([7] * 41, 0),
    ]
    for day, (ids, expected_buckets) in enumerate(loads, 1):
        previous_state = named.raw.state()
        land_sellers(landing, day, ids)
        named.raw.load(landing, ["raw_sellers"])
        expected_cities |= {f"s{number}": f"city {day}" for number in ids}

        table = named.raw.store("raw_sellers").current().tables[ROWS]
        staged_df = reader_session.table(f"{named.database}.stg_sellers").select(
            "seller_id", "seller_city"
        )
        assert (len(table.bucket_sizes) if table.is_bucketed else 0) == expected_buckets
        assert count_shuffles(staged_df, capsys) == (0 if expected_buckets else 1)
        assert_rows_equal(staged_df, list(expected_cities.items()))
        assert previous_state.read("raw_sellers").count() == rows_loaded
        assert named.raw.state().added_since(
            previous_state, "raw_sellers"
        ).count() == len(ids)
        rows_loaded += len(ids)

    land_sellers(landing, 9, range(10))
    named.raw.load(landing, ["raw_sellers"], truncate=True)
    assert reader_session.table(f"{named.database}.raw_sellers").count() == 10


def test_bucketing_does_not_duplicate_rows_in_streaming_feed(spark, named, landing):
    for day, ids in enumerate([range(2), range(20)], 1):
        land_sellers(landing, day, ids)
        stream_landed_rows(named.raw, landing, "raw_sellers")
    store = named.raw.store("raw_sellers")
    assert store.current().tables[ROWS].is_bucketed
    assert (
        spark.read.parquet(f"{store.root}/feed", recursiveFileLookup=True).count() == 22
    )


def test_repeated_builds_reuse_one_shuffle_of_raw_rows(
    spark, odd, warehouse, settings, monkeypatch, capsys
):
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(buckets, "MIN_FILE_ROWS", 2)
    assert_matches_definition(
        build_models(spark, odd, warehouse.root), "build_models", odd
    )
    for name in STAGING_MODELS:
        assert (
            name == "stg_products" or count_shuffles(warehouse.view(name), capsys) == 0
        )
    assert spark.sql("SHOW TABLES LIKE 'orderloom_*'").isEmpty()


@pytest.mark.parametrize(("hot_rows", "expected_shuffles"), [(5, 0), (60, 1)])
def test_bucketing_preserves_rows_and_is_skipped_for_hot_keys(
    spark, monkeypatch, capsys, hot_rows, expected_shuffles
):
    monkeypatch.setattr(buckets, "MIN_FILE_ROWS", 2)
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 50)
    df = spark.range(200).selectExpr(
        f"CASE WHEN id < {hot_rows} THEN 'hot' WHEN id < 130 THEN string(id) END AS key"
    )
    result_df = buckets.bucket_if_beneficial(df, "key")
    assert_rows_equal(result_df, df)
    assert count_shuffles(result_df.groupBy("key").count(), capsys) == expected_shuffles
