from __future__ import annotations

from datetime import datetime

from orderloom.cli import main
from orderloom.models.staging import STAGING_MODELS
from orderloom.sources.registry import RAW_TABLES
from tests.builders import adopt
from tests.comparison import (
    assert_matches_definition,
    assert_rows_equal,
    query_definition,
)


def test_end_to_end_from_landed_files_to_report(
    spark, warehouse, landing, tmp_path, capsys
):
    def run(command, *options):
        return main([command, *options, "--warehouse", warehouse.root])

    assert run("init", "--landing", landing.root) == 0
    landing.drop_sound_order(1)
    assert run("load", "--landing", landing.root) == 0
    assert "raw_orders: loaded, 1 rows from 1 files" in capsys.readouterr().out
    assert run("validate") == 1
    assert "row_count:*" in capsys.readouterr().out
    assert run("validate", "--min-rows", "1") == 0
    assert run("transform") == 0
    assert run("test") == 0
    assert (
        run(
            "sql",
            "SELECT customer_city FROM fct_orders JOIN stg_customers USING (customer_id)",
        )
        == 0
    )
    assert "Lakeside" in capsys.readouterr().out
    assert (
        run(
            "sql",
            "SELECT file_name, run_name FROM load_history JOIN validation_results USING (table_name)",
        )
        == 0
    )
    assert "export_1.csv" in capsys.readouterr().out

    # Reports read the published marts, so an order that is loaded but not yet published is excluded.
    landing.drop_sound_order(2)
    assert run("load", "--landing", landing.root, "--table", "raw_orders") == 0
    assert (
        main(
            [
                "report",
                "gmv_monthly",
                "--source",
                warehouse.root,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")).select("order_count", "gmv"),
        [(1, 10.0)],
    )


def test_report_accepts_parameters(spark, sample, tmp_path):
    output = str(tmp_path / "report")
    assert (
        main(
            [
                "report",
                "revenue_on_day",
                "--source",
                sample,
                "--set",
                "day=2024-11-28",
                "--output",
                output,
            ]
        )
        == 0
    )
    [day] = [
        row
        for row in query_definition("gmv_daily", sample)
        if row["order_date"] == datetime(2024, 11, 28)
    ]
    assert_rows_equal(
        spark.read.parquet(output),
        [(day["order_date"], day["order_count"], day["total_paid"], day["gmv"])],
    )


def test_merge_upserts_recent_loads_into_materialized_model(spark, warehouse, landing):
    for day, city in [("2025-01-02", "Hillside"), ("2025-01-03", "Lakeside")]:
        landing.drop(
            "raw_sellers", f"moving,1,{city},AA", f"of {day},1,{city},AA", day=day
        )
        warehouse.raw.load(landing, ["raw_sellers"])
        assert (
            main(
                ["merge", "stg_sellers", "--warehouse", warehouse.root, "--since", day]
            )
            == 0
        )
    assert_rows_equal(
        warehouse.read("stg_sellers").select("seller_id", "seller_city"),
        [
            ("moving", "Lakeside"),
            ("of 2025-01-02", "Hillside"),
            ("of 2025-01-03", "Lakeside"),
        ],
    )


def test_follow_streams_landed_files_and_skips_malformed_records(
    spark, warehouse, landing, tmp_path
):
    # All records, including the truncated one, are synthetic.
    landing.drop(
        "raw_order_payments", "o1,1,voucher,1,5.00", ",1,barter,1,5.00", ",cut off"
    )
    assert (
        main(
            [
                "follow",
                "payment_checks_by_day",
                "--warehouse",
                warehouse.root,
                "--landing",
                landing.root,
            ]
        )
        == 0
    )
    warehouse.raw.create_missing()
    failures_sql = "SELECT column_name, row_count, unexpected_count FROM payment_checks_by_day WHERE NOT success"
    assert (
        main(
            [
                "sql",
                failures_sql,
                "--warehouse",
                warehouse.root,
                "--output",
                str(tmp_path / "failed"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "failed")),
        [("order_id", 2, 1), ("payment_type", 2, 1)],
    )


def test_failed_load_reports_all_errors_and_exits_with_code_1(
    spark, warehouse, tmp_path, capsys
):
    assert (
        main(
            [
                "load",
                "--warehouse",
                warehouse.root,
                "--landing",
                str(tmp_path / "nowhere"),
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.count(": ERROR, ") == 9


def test_other_sessions_read_raw_tables_and_staging_views_by_name_across_loads(
    spark, odd, warehouse, landing
):
    spark.sql(f"CREATE DATABASE layers LOCATION '{warehouse.root}/database'")
    adopt(warehouse, odd)
    assert (
        main(
            [
                "transform",
                "--select",
                "staging",
                "--warehouse",
                warehouse.root,
                "--database",
                "layers",
            ]
        )
        == 0
    )
    reader_session = spark.newSession()
    assert {table.name for table in reader_session.catalog.listTables("layers")} == {
        *RAW_TABLES,
        *STAGING_MODELS,
    }
    for name in STAGING_MODELS:
        assert_matches_definition(reader_session.table(f"layers.{name}"), name, odd)

    landing.drop("raw_orders", "latecomer,c1,created,,,,,")
    assert (
        main(
            [
                "load",
                "--warehouse",
                warehouse.root,
                "--landing",
                landing.root,
                "--table",
                "raw_orders",
            ]
        )
        == 0
    )
    assert_rows_equal(
        reader_session.table("layers.raw_orders"), warehouse.raw.read("raw_orders")
    )
    assert (
        reader_session.table("layers.stg_orders")
        .filter("order_id = 'latecomer'")
        .count()
        == 1
    )
