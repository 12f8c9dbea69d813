"""Data quality checks and the suites that group them by table.

Only ``not_null`` treats nulls as violations. All bounds are inclusive.
"""

from __future__ import annotations

import tomllib
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from importlib import resources
from typing import Any, ClassVar, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from orderloom.functions.amounts import round_to_cents
from orderloom.functions.parsing import as_number
from orderloom.functions.sql_text import literal, quoted
from orderloom.models.staging import STAGING_MODELS_BY_SOURCE


@dataclass(frozen=True)
class Check:
    """A validation rule for one column. It fails if the fraction of violating rows exceeds ``tolerance``."""

    name: ClassVar[str]
    column: str
    tolerance: float = field(default=0, kw_only=True)

    @property
    def labels(self) -> dict[str, str]:
        """SQL literals for the ``check_name`` and ``column_name`` that identify this check in results."""
        return {"check_name": literal(self.name), "column_name": literal(self.column)}


class RowCheck(Check, ABC):
    """A check that evaluates each row independently."""

    @abstractmethod
    def faults(self, df: DataFrame) -> str:
        """Return a SQL predicate that is true for violating rows and false otherwise, never null."""


class NotNull(RowCheck):
    """Check that the column is not null."""

    name = "not_null"

    def faults(self, df: DataFrame) -> str:
        return f"{quoted(self.column)} IS NULL"


@dataclass(frozen=True)
class InSet(RowCheck):
    """Check that the column exactly matches one of ``values``."""

    name = "in_set"
    values: tuple[str, ...]

    def faults(self, df: DataFrame) -> str:
        return f"({quoted(self.column)} IN ({', '.join(map(literal, self.values))})) IS FALSE"


@dataclass(frozen=True)
class Length(RowCheck):
    """Check that strings are exactly ``length`` code points long."""

    name = "length"
    length: int

    def faults(self, df: DataFrame) -> str:
        return f"(length({quoted(self.column)}) = {literal(self.length)}) IS FALSE"


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that values are within numeric bounds. Strings are parsed, and fail if unparseable.

    With ``is_money``, values are first rounded to two decimals, as is appropriate for monetary sums.
    """

    name = "between"
    minimum: float | None = None
    maximum: float | None = None
    is_money: bool = False

    def faults(self, df: DataFrame) -> str:
        column_expr = quoted(self.column)
        is_string = isinstance(df.schema[self.column].dataType, StringType)
        numeric_expr = as_number(column_expr) if is_string else column_expr
        in_bounds = within_bounds(
            round_to_cents(numeric_expr) if self.is_money else numeric_expr,
            self.minimum,
            self.maximum,
        )
        return f"coalesce(NOT {in_bounds}, {column_expr} IS NOT NULL)"


class Unique(Check):
    """Check that values are unique. Every row with a duplicated value counts as a violation."""

    name = "unique"


@dataclass(frozen=True)
class Relationships(Check):
    """Check that every value exists in the ``parent`` table, by default in a column of the same name."""

    name = "relationships"
    parent: str
    parent_column: str | None = None


@dataclass(frozen=True)
class RowCount(Check):
    """Check that the row count is within bounds."""

    name = "row_count"
    column: str = "*"
    minimum: int | None = None
    maximum: int | None = None


def within_bounds(
    numeric_expr: str, minimum: float | None, maximum: float | None
) -> str:
    """Return a SQL predicate testing ``numeric_expr`` against the optional bounds. Null input yields null."""
    lower_bound = literal(float("-inf") if minimum is None else minimum)
    return (
        f"({numeric_expr} >= {lower_bound})"
        if maximum is None
        else f"({numeric_expr} BETWEEN {lower_bound} AND {literal(maximum)})"
    )


Kind = TypeVar("Kind", bound=Check)
_CHECK_TYPES = {
    check_type.name: check_type
    for check_type in (NotNull, InSet, Length, Between, Unique, Relationships, RowCount)
}


@dataclass(frozen=True)
class Suite:
    """A named collection of checks for one table."""

    name: str
    table: str
    checks: tuple[Check, ...]

    def of_kind(self, check_type: type[Kind]) -> list[Kind]:
        """Return the checks that are instances of ``check_type``."""
        return [check for check in self.checks if isinstance(check, check_type)]

    def without_row_count(self) -> Suite:
        """Return a copy of the suite without row count checks."""
        return replace(
            self, checks=tuple(c for c in self.checks if not isinstance(c, RowCount))
        )

    def with_row_count(
        self, minimum: int | None = None, maximum: int | None = None
    ) -> Suite:
        """Return a copy of the suite with its row count bounds replaced."""
        row_count_check = RowCount(minimum=minimum, maximum=maximum)
        return replace(self, checks=(*self.without_row_count().checks, row_count_check))

    def for_layer(self, layer: str) -> Suite:
        """Adapt a raw table's suite to the ``raw`` layer or to the table's ``staging`` model.

        Row count checks are dropped for staging because their bounds apply to the raw export, including duplicates.
        """
        if layer == "raw":
            return self
        if layer != "staging":
            raise ValueError(f"A raw suite cannot be aimed at the layer {layer!r}")
        model = STAGING_MODELS_BY_SOURCE[self.table]
        checks = self.without_row_count().checks
        staging_checks = [
            replace(check, column=model.staged_name(check.column)) for check in checks
        ]
        return Suite(self.name, model.name, tuple(staging_checks))


def parse_suites(toml_text: str) -> list[Suite]:
    """Parse suites from TOML in the format used by the files in the ``suites`` directory."""
    return [
        Suite(
            name,
            suite_config["table"],
            tuple(
                _parse_check(**check_config) for check_config in suite_config["checks"]
            ),
        )
        for name, suite_config in tomllib.loads(toml_text).items()
    ]


def _parse_check(check: str, **settings: Any) -> Check:
    if check not in _CHECK_TYPES:
        raise ValueError(
            f"Unknown check {check!r}; the checks are {', '.join(_CHECK_TYPES)}"
        )
    if "values" in settings:
        settings["values"] = tuple(settings["values"])
    return _CHECK_TYPES[check](**settings)


def load_bundled_suites(name: str) -> list[Suite]:
    """Load suites that ship with the library: ``raw``, ``sources``, ``relationships`` or ``marts``."""
    return parse_suites(
        (resources.files(__package__) / "suites" / f"{name}.toml").read_text()
    )


def get_suite_for_table(table: str, suites: Iterable[Suite]) -> Suite:
    """Return the first suite that checks ``table``."""
    for suite in suites:
        if suite.table == table:
            return suite
    raise ValueError(f"No suite checks {table}")
