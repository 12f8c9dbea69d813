"""Run validation suites, summarize their results and enforce the quality gate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from orderloom.functions.sql_text import (
    aggregate,
    alias_expressions,
    inline_records,
    literal,
    quoted,
)
from orderloom.functions.text import LIST_SEPARATOR, join_names, join_sorted_names
from orderloom.models.staging import TableReader
from orderloom.operators.joins import union_all
from orderloom.quality.checks import (
    Check,
    Relationships,
    RowCheck,
    RowCount,
    Suite,
    Unique,
    within_bounds,
)


class ValidationError(RuntimeError):
    """Raised when data fails one or more validation suites. Not retryable."""

    def __init__(self, suites: Sequence[str]) -> None:
        super().__init__(f"Failed suites: {LIST_SEPARATOR.join(suites)}")
        self.suites = list(suites)


def validate(
    suites: Iterable[Suite], read_table: TableReader, cached_results: Iterable[Row] = ()
) -> DataFrame:
    """Run the suites and return one row per check. A failed check never stops the others.

    Each row has ``suite``, ``table_name``, ``check_name``, ``column_name`` and ``success``, plus the
    row counts ``table_rows`` (total), ``checked_rows`` (non-null) and ``unexpected_count`` (failing).
    Key checks also set ``unexpected_keys`` (distinct failing values) and, if applicable, ``parent_table``.
    Uniqueness checks reuse counts from ``cached_results``, which must come from the same data.
    """
    uniqueness_cache = {
        (row.table_name, row.column_name): row
        for row in cached_results
        if row.check_name == Unique.name
    }
    return union_all(
        results
        for suite in suites
        for results in _run_suite(suite, read_table, uniqueness_cache)
    )


def _run_suite(
    suite: Suite,
    read_table: TableReader,
    uniqueness_cache: Mapping[tuple[str, str], Row],
) -> Iterator[DataFrame]:
    """Yield a suite's results. Row and row count checks share one scan; each key check adds an aggregation."""
    columns = dict.fromkeys(
        check.column for check in suite.checks if not isinstance(check, RowCount)
    )
    df = read_table(suite.table, *columns)
    if suite.of_kind(RowCheck) or suite.of_kind(RowCount):
        yield df.selectExpr(inline_records(_row_check_exprs(suite, df)))
    for check in suite.of_kind(Unique):
        if cached := uniqueness_cache.get((suite.table, check.column)):
            counts = (
                f"{cached[name]}L"
                for name in ("table_rows", "checked_rows", "unexpected_count")
            )
            exprs = _result_exprs(suite, check, *counts) | {
                "unexpected_keys": f"{cached.unexpected_keys}L"
            }
            yield df.sparkSession.range(1, numPartitions=1).selectExpr(
                *alias_expressions(exprs)
            )
        else:
            yield _evaluate_key_check(
                suite, check, _value_counts(df, check), "occurrences > 1"
            )
    for check in suite.of_kind(Relationships):
        parent_keys = (
            read_table(check.parent, check.parent_column or check.column)
            .toDF("parent_value")
            .distinct()
        )
        counts = _value_counts(df, check)
        joined = counts.join(
            parent_keys, counts["value"] == parent_keys["parent_value"], "left"
        )
        yield _evaluate_key_check(suite, check, joined, "parent_value IS NULL")


def _row_check_exprs(suite: Suite, df: DataFrame) -> Iterator[dict[str, str]]:
    for check in suite.of_kind(RowCheck):
        yield _result_exprs(
            suite,
            check,
            "count(*)",
            f"count({quoted(check.column)})",
            f"count_if({check.faults(df)})",
        )
    for check in suite.of_kind(RowCount):
        exprs = _result_exprs(suite, check, "count(*)", "count(*)", "bigint(NULL)")
        yield exprs | {
            "success": within_bounds("count(*)", check.minimum, check.maximum)
        }


def _value_counts(df: DataFrame, check: Check) -> DataFrame:
    return df.groupBy(quoted(check.column)).count().toDF("value", "occurrences")


def _evaluate_key_check(
    suite: Suite, check: Check, counts: DataFrame, failure_condition: str
) -> DataFrame:
    def count_where(condition: str) -> str:
        return f"coalesce(sum(occurrences) FILTER (WHERE {condition}), 0)"

    is_unexpected = f"value IS NOT NULL AND {failure_condition}"
    exprs = _result_exprs(
        suite,
        check,
        count_where("true"),
        count_where("value IS NOT NULL"),
        count_where(is_unexpected),
    )
    return counts.selectExpr(
        *alias_expressions(exprs | {"unexpected_keys": f"count_if({is_unexpected})"})
    )


def _result_exprs(
    suite: Suite,
    check: Check,
    table_rows: str,
    checked_rows: str,
    unexpected_count: str,
) -> dict[str, str]:
    return {
        "suite": literal(suite.name),
        "table_name": literal(suite.table),
        **check.labels,
        "table_rows": table_rows,
        "checked_rows": checked_rows,
        "unexpected_count": unexpected_count,
        "success": f"{unexpected_count} / greatest({table_rows}, 1) <= {literal(check.tolerance)}",
        "unexpected_keys": "bigint(NULL)",
        "parent_table": (
            literal(check.parent)
            if isinstance(check, Relationships)
            else "string(NULL)"
        ),
    }


def summarize(results: DataFrame) -> DataFrame:
    """Return one row per suite with its failed checks and the overall quality gate status."""
    suite_summaries = aggregate(
        results,
        ["suite"],
        check_count="count(*)",
        failed_count="count_if(NOT success)",
        failed_checks=join_sorted_names(
            "collect_list(check_name || ':' || column_name) FILTER (WHERE NOT success)"
        ),
        success="every(success)",
    )
    return suite_summaries.selectExpr(
        "*",
        "count_if(success) OVER () AS suites_passed",
        "every(success) OVER () AS gate_open",
    )


def count_failures_by_suite(results: DataFrame) -> dict[str, int]:
    """Return the number of failed checks per failing suite, sorted by suite name."""
    failed_checks = results.filter("NOT success").select("suite").collect()
    return dict(Counter(sorted(check.suite for check in failed_checks)))


def enforce_quality_gate(results: DataFrame) -> None:
    """Raise ``ValidationError`` with the failing suite names if any check failed."""
    if failures := count_failures_by_suite(results):
        raise ValidationError(list(failures))


def with_failed_columns(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Add ``failed_columns``, listing each row's failing columns in schema order, or null for valid rows."""
    sorted_checks = sorted(checks, key=lambda check: df.columns.index(check.column))
    name_exprs = ", ".join(
        f"if({check.faults(df)}, {literal(check.column)}, NULL)"
        for check in sorted_checks
    )
    flagged = df.selectExpr(
        "*", f"array_distinct(cast(array({name_exprs}) AS array<string>)) AS _failed"
    )
    return flagged.selectExpr(
        "* EXCEPT (_failed)", f"{join_names('_failed')} AS failed_columns"
    )
