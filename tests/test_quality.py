from __future__ import annotations

from datetime import datetime

import pytest

from orderloom.quality import checkpoints
from orderloom.quality.checks import (
    NotNull,
    Suite,
    Unique,
    load_bundled_suites,
    parse_suites,
)
from orderloom.quality.validation import ValidationError, validate
from orderloom.session import create_small_df
from orderloom.warehouse import open_models
from tests.comparison import assert_rows_equal

SUITE_TOML = """
[parts]
table = "parts"
checks = [
    { check = "not_null", column = "id" },
    { check = "unique", column = "id" },
    { check = "relationships", column = "id", parent = "catalogue", parent_column = "code" },
    { check = "in_set", column = "id", values = ["a", "B"] },
    { check = "between", column = "price", minimum = 0.01, maximum = 5 },
    { check = "length", column = "price", length = 2 },
    { check = "row_count", maximum = 6 },
]
"""


def test_checks_apply_to_any_table(spark):
    parts = [
        ("a", "0.01"),
        ("a", "abc"),
        ("a", None),
        ("b", " 5"),
        (None, "😀😀"),
        (None, "5.001"),
    ]
    tables = {
        "parts": create_small_df(spark, parts, "id string, price string"),
        "catalogue": create_small_df(spark, [("b",), ("b",), (None,)], "code string"),
    }
    results_df = validate(
        parse_suites(SUITE_TOML), lambda name, *columns: tables[name].select(*columns)
    )
    assert_rows_equal(
        results_df.select(
            "check_name",
            "table_rows",
            "checked_rows",
            "unexpected_count",
            "unexpected_keys",
            "success",
        ),
        [
            ("not_null", 6, 4, 2, None, False),
            ("unique", 6, 4, 3, 1, False),
            ("relationships", 6, 4, 3, 1, False),
            ("in_set", 6, 4, 1, None, False),
            ("between", 6, 5, 3, None, False),
            ("length", 6, 5, 3, None, False),
            ("row_count", 6, 6, None, None, True),
        ],
    )


def test_check_passes_within_tolerance_and_still_counts_violations(spark):
    df = spark.range(100).selectExpr("if(id < 29, NULL, least(id, 98)) AS code")
    checks = [
        NotNull("code", tolerance=0.29),
        NotNull("code", tolerance=0.28),
        Unique("code", tolerance=0.02),
    ]
    results_df = validate([Suite("codes", "codes", tuple(checks))], lambda *_: df)
    assert_rows_equal(
        results_df.select("unexpected_count", "success"),
        [(29, True), (29, False), (2, True)],
    )


def test_unknown_check_is_rejected():
    with pytest.raises(ValueError, match="not_nul'"):
        parse_suites(SUITE_TOML.replace("not_null", "not_nul"))


def test_failed_quality_gate_reports_failing_suites_and_persists_results(
    spark, empty, warehouse
):
    suites = load_bundled_suites("raw")
    relaxed_suites = [
        suites[0],
        *[suite.with_row_count(minimum=0) for suite in suites[1:]],
    ]
    with pytest.raises(ValidationError) as exc_info:
        checkpoints.quality_gate(
            spark, empty, warehouse.root, relaxed_suites, enforce=True
        )
    assert exc_info.value.suites == ["orders_suite"]
    assert warehouse.validations.read().count() == 28


def test_source_tests_fail_only_after_all_have_run(spark, odd, warehouse):
    with pytest.raises(ValidationError):
        checkpoints.source_tests(spark, odd, warehouse.root, enforce=True)
    assert warehouse.validations.read().count() == 17


def test_runs_on_different_layers_are_not_compared_with_each_other(
    spark, odd, warehouse
):
    for hour, layer in enumerate(["raw", "staging"]):
        run_at = datetime(2025, 1, 1, hour)
        checkpoints.run_checkpoint(
            warehouse,
            open_models(spark, odd),
            layer,
            load_bundled_suites("raw")[3:4],
            run_at,
        )
    assert_rows_equal(
        warehouse.validations.read().select("run_name", "unexpected_change").distinct(),
        [
            ("20250101-000000-raw-validation", None),
            ("20250101-010000-staging-validation", None),
        ],
    )


def test_quarantine_accounts_for_every_order_item_and_is_idempotent(
    spark, odd, warehouse
):
    for _ in range(2):
        failed_df = checkpoints.order_item_quarantine(spark, odd, warehouse.root)
    passed_df = warehouse.store("raw_order_items_screened").current().read("passed")
    assert_rows_equal(
        passed_df.union(failed_df.drop("failed_columns")),
        open_models(spark, odd).table("raw_order_items"),
    )


def test_unique_check_reuses_previous_duplicate_counts(spark):
    df = create_small_df(spark, [("a",), ("a",), ("b",), (None,)], "id string")
    first, second = (
        Suite(name, "parts", (Unique("id"),)) for name in ("first", "second")
    )
    previous_results = validate([first], lambda *_: df).collect()
    assert_rows_equal(
        validate([second], lambda *_: df.limit(0), previous_results),
        validate([second], lambda *_: df),
    )
