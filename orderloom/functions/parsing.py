"""Parse raw strings as numbers and timestamps.

Spark's casts are too permissive: they accept ``NaN``, ``1d``, ``2024`` and timestamps with a time zone.
Each parser therefore validates the format first, and unparsable values become null. Parsers take
and return SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from orderloom.functions.sql_text import literal

_NUMBER_PATTERN = literal(r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z")
_TIMESTAMP_PATTERN = literal(
    r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)? *+\z"
)


def as_number(text: str) -> str:
    """Parse a finite decimal as a double, allowing a sign, decimal point, exponent and surrounding spaces."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} AND abs({value}) < double('inf') THEN {value} END"


def as_whole_number(text: str) -> str:
    """Parse a number as an integer, rounding half away from zero. Values that overflow 32 bits become null.

    Most values are a single digit and only need a plain cast. The rest are cast via decimal for exact
    rounding. The magnitude checks guard that cast against extreme exponents, which it would expand digit by digit.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN octet_length({text}) = 1 THEN try_cast({text} AS int)
        WHEN {text} NOT RLIKE {_NUMBER_PATTERN} THEN NULL
        WHEN {magnitude} < 0.1 THEN 0
        WHEN {magnitude} < 1e10 THEN try_cast(try_cast({text} AS decimal(10, 0)) AS int)
    END"""


def as_time(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date, with an optional time of day, as ``TIMESTAMP_NTZ``."""
    return f"CASE WHEN {text} RLIKE {_TIMESTAMP_PATTERN} THEN try_cast({text} AS timestamp_ntz) END"


@dataclass(frozen=True)
class ParsableType:
    """A data type that raw strings can be parsed into."""

    name: str
    read: Callable[[str], str]

    def unreadable(self, text: str) -> str:
        """Return a SQL predicate matching non-null values that cannot be parsed as this type."""
        return f"{text} IS NOT NULL AND {self.read(text)} IS NULL"

    def read_strictly(self, text: str, source_name: str) -> str:
        """Like ``read``, but an unparsable value fails the job with an error that includes ``source_name``."""
        message = literal(f"{source_name} is not readable as {self.name}: ")
        return f"coalesce({self.read(text)}, if({text} IS NULL, NULL, raise_error({message} || {text})))"


NUMBER = ParsableType("double", as_number)
INTEGER = ParsableType("int", as_whole_number)
TIMESTAMP = ParsableType("timestamp", as_time)
