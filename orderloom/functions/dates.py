"""Date arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and Python datetime literals all convert through the session time
zone, which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from orderloom.functions.sql_text import literal

TimestampLike = datetime | date | str


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ {literal(str(value))}")


def date_of(column: str) -> Column:
    """Extract the date from a timestamp."""
    return expr(f"date({column})")


def start_of_day(column: str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return expr(f"cast(date({column}) AS timestamp_ntz)")


def start_of_month(column: str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return expr(f"cast(trunc(date({column}), 'month') AS timestamp_ntz)")


def calendar_days_between(start: str, end: str) -> Column:
    """Count calendar days from ``start`` to ``end``. For example, 23:00 to 01:00 counts as one day."""
    return expr(f"datediff(date({end}), date({start}))")


def month_index(column: str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return expr(f"year(date({column})) * 12 + month(date({column}))")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return expr(f"cast({end} - {start} AS bigint)")
