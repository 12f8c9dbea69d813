from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from orderloom.functions.amounts import to_cents, round_to_cents
from orderloom.functions.dates import (
    calendar_days_between,
    elapsed_seconds,
    start_of_day,
    start_of_month,
)
from orderloom.functions.parsing import NUMBER, TIMESTAMP, INTEGER
from orderloom.functions.sql_text import alias_expressions, literal
from orderloom.session import create_small_df

# The malformed inputs are synthetic.
PARSE_CASES = {
    NUMBER: {
        "56.90": 56.9,
        " -1e3 ": -1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "007": 7.0,
        "1E-400": 0.0,
        **dict.fromkeys(
            [None, "", " ", ".", "12,90", "NaN", "Infinity", "1e999", "1d", "0x1p3"]
        ),
        **dict.fromkeys(["\t1", "1\n", "１", "1 2"]),
    },
    INTEGER: {
        "4": 4,
        "01": 1,
        " 3.0 ": 3,
        "2.5": 3,
        "-2.5": -3,
        "0.5": 1,
        "-.4": 0,
        "25e-1": 3,
        "1e2": 100,
        "7.": 7,
        "0e99": 0,
        "1e-999999999": 0,
        "2.49999999999999999999": 2,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                None,
                "",
                "2147483647.5",
                "-2147483649",
                "99999999999",
                "1e999999999",
                "five",
                "\t1",
            ]
        ),
        **dict.fromkeys([" ", ".", "+", "-", "e", "\t"]),
    },
    TIMESTAMP: {
        "2024-03-11 13:34:41": datetime(2024, 3, 11, 13, 34, 41),
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10T02:30:00.1234567": datetime(2024, 3, 10, 2, 30, 0, 123456),
        **dict.fromkeys(
            [
                None,
                "",
                "2023-02-29",
                "0000-01-01",
                "2024-3-1",
                "2024",
                "2024-03-11 13:34",
                "2024-03-11T",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-03-11 24:00:00",
                "2024-03-11 13:34:60",
                "2024-03-11 13:34:41Z",
                "2024-03-11\n",
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", PARSE_CASES, ids=lambda kind: kind.name)
def test_parses_only_well_formed_strings(spark, settings, kind, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    df = create_small_df(
        spark, [(text,) for text in PARSE_CASES[kind]], "text string"
    ).repartition(2)
    assert dict(df.selectExpr("text", kind.read("text")).collect()) == PARSE_CASES[kind]


def test_strict_parsing_allows_nulls_and_reports_invalid_column_and_value(spark):
    def parse(*texts):
        df = create_small_df(spark, [(text,) for text in texts], "text string")
        return [
            row[0]
            for row in df.selectExpr(
                NUMBER.read_strictly("text", "lines.price")
            ).collect()
        ]

    assert parse("1.5", None) == [1.5, None]
    with pytest.raises(
        PySparkException, match="lines.price is not readable as double: 12,90"
    ):
        parse("12,90")


def test_date_arithmetic_ignores_session_time_zone(spark):
    intervals = [(datetime(2024, 3, 9, 23), datetime(2024, 3, 10, 2, 30, 0, 900_000))]
    df = create_small_df(
        spark, intervals, "start timestamp_ntz, end timestamp_ntz"
    ).select(
        calendar_days_between("start", "end"),
        elapsed_seconds("start", "end"),
        start_of_day("end"),
        start_of_month("end"),
    )
    assert tuple(df.first()) == (1, 12_600, datetime(2024, 3, 10), datetime(2024, 3, 1))


def test_half_cents_round_away_from_zero_despite_floating_point_error(spark):
    expected_cents = {
        1.005: 101,
        -1.005: -101,
        0.7 + 0.1 + 0.005: 81,
        0.004: 0,
        19.99: 1999,
        123456789012.345: 12345678901235,
    }
    amounts_df = create_small_df(
        spark, [(amount,) for amount in [*expected_cents, 1e30]], "amount double"
    )
    assert dict(
        amounts_df.selectExpr("amount", to_cents("amount")).collect()
    ) == expected_cents | {1e30: None}
    expected_rounded = {
        amount: cents / 100 for amount, cents in expected_cents.items()
    } | {1e30: 1e30}
    assert (
        dict(amounts_df.selectExpr("amount", round_to_cents("amount")).collect())
        == expected_rounded
    )


def test_identifiers_and_literals_round_trip_through_sql(spark):
    values = {
        "it's": "it's",
        "a`b": "\\n\\",
        "x.y z": "\n😀",
        "price": 0.1 + 0.2,
        "low": float("-inf"),
        "big": 2**40,
    }
    expressions = alias_expressions(
        {name: literal(value) for name, value in values.items()}
    )
    assert spark.range(1).selectExpr(*expressions).first().asDict() == values
