"""Test the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, when

from orderloom.operators.joins import lookup_join, semi_join, materialise_keys
from orderloom.operators.versions import latest_per_key
from orderloom.plans.incremental import INCREMENTAL_MARTS
from orderloom.reports import delivery, products, sales
from orderloom.session import scratch_path
from orderloom.warehouse import open_models
from tests.builders import adopt
from tests.comparison import assert_matches_definition


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (delivery.delivery_rate, {"raw_orders"}),
        (delivery.review_score_by_delay, {"raw_orders", "raw_order_reviews"}),
        (sales.gmv_monthly, {"raw_orders", "raw_order_items"}),
        (sales.payment_mix, {"raw_orders", "raw_order_payments"}),
    ],
)
def test_fct_orders_reports_scan_only_required_tables(
    spark, sample, plan_of, report, tables
):
    assert (
        set(re.findall(r"(raw_\w+)\.parquet", plan_of(report(spark, sample)))) == tables
    )


def test_fct_orders_joins_add_no_shuffle(spark, sample, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(open_models(spark, sample).table("fct_orders")),
        re.MULTILINE,
    )
    # One shuffle for each of the four staging tables, plus one for each of the three aggregated by order.
    assert (nodes.count("SortMergeJoin"), nodes.count("Exchange")) == (3, 4 + 3)


def test_dim_sellers_prunes_review_comment_columns(spark, sample, plan_of):
    plan = plan_of(open_models(spark, sample).table("dim_sellers"))
    assert "review_score" in plan and "review_comment" not in plan


def test_delivery_rate_prunes_unused_timestamp_columns(spark, sample, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(delivery.delivery_rate(spark, sample))
    )
    expected = [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "_loaded_at",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected


def test_load_time_cutoff_is_pushed_down_to_scan(spark, sample, plan_of):
    plan = plan_of(
        open_models(spark, sample).loaded_before("2024-01-01").table("stg_orders")
    )
    assert re.search(r"PushedFilters: .*LessThan\(_loaded_at", plan)


def test_recent_loads_filter_on_load_date_for_parquet_data_skipping(
    warehouse, landing, plan_of
):
    for seller_id, day in [
        ("old", "2025-01-02"),
        ("early", "2025-01-03"),
        ("recent", "2025-01-03 06%3A00"),
    ]:
        landing.drop("raw_sellers", f"{seller_id},1,a,AA", day=day)
    warehouse.raw.load(landing, ["raw_sellers"])
    recent_df = warehouse.fresh_models(since="2025-01-03 06:00:00").table(
        "stg_sellers", "seller_id"
    )
    assert "GreaterThanOrEqual(_load_date,2025-01-03)" in plan_of(recent_df)
    assert recent_df.collect() == [("recent",)]


def test_semi_join_uses_bloom_filter_when_keys_are_too_large_to_broadcast(
    spark, sample, settings, plan_of
):
    bloom_filter = "spark.sql.optimizer.runtime.bloomFilter"
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            f"{bloom_filter}.applicationSideScanSizeThreshold": 0,
        }
    )
    items_df = open_models(spark, sample).table("raw_order_items")
    expected_df = items_df.filter("order_id LIKE 'a%'")
    matched_df = semi_join(items_df, materialise_keys(expected_df.select("order_id")))
    assert "might_contain" in plan_of(matched_df)
    assert matched_df.count() == expected_df.count()


def test_revenue_on_day_prunes_month_partitions_after_incremental_refresh(
    spark, odd, warehouse, plan_of
):
    for predicate in ("_loaded_at < '2024-12-01'", "_loaded_at >= '2024-12-01'"):
        adopt(warehouse, odd, predicate)
        INCREMENTAL_MARTS["fct_orders"].refresh(warehouse)
    assert_matches_definition(warehouse.read("fct_orders"), "fct_orders", odd)

    revenue_df = sales.revenue_on_day(spark, warehouse.published_models())
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ = 2024-11-01", plan_of(revenue_df)
    )
    assert_matches_definition(revenue_df, "revenue_on_day", odd)


def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(products.top_products_by_category(spark, sample)),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 150_000, numPartitions=8).select(
        key, md5(col("id").cast("string")).alias("text")
    )
    lookup_df = latest_per_key(
        spark.range(150_000).select(col("id").alias("key"), col("id").alias("value")),
        ["key"],
    )
    result_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.max("text"), count("value").alias("rows"))
    )
    hot_key_df = result_df.filter("rows > 1")
    assert [row.rows for row in hot_key_df.collect()] == [50_000]
    assert "skew=true" in plan_of(hot_key_df)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
