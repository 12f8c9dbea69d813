"""Expressions for sums, ratios and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def zero_if_null(column: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning zero instead of null if there are none."""
    return zero_if_null(F.sum(column))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds an amount to two decimal places, half away from zero.

    The last digits of a floating-point sum depend on summation order. They are rounded off first,
    so that an exact half cent rounds deterministically.
    """
    return f"round(round({amount}, 6), 2)"


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents, or null on 64-bit overflow."""
    return f"try_cast(rint({round_to_cents(amount)} * 100) AS bigint)"
