"""Maintain totals incrementally by adding new entries and retracting old ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.functions.sql_text import aggregate, alias_expressions
from orderloom.operators.joins import semi_join, union_all

_ENTRY_TYPE = "decimal(28, 10)"
_TOTAL_TYPE = "decimal(38, 10)"


@dataclass(frozen=True)
class RunningTotals:
    """Incremental sums by ``key`` of the integer columns ``counts`` and the double columns ``amounts``.

    Update cost scales with the number of changed entries, not the rows accumulated per key. Amounts
    are stored as decimals: in floating point, retracting a huge mistyped price would lose the cents
    of all other entries. Values that overflow the decimal type are summed in a separate column.
    """

    key: str
    counts: tuple[str, ...]
    amounts: tuple[str, ...]

    def start(self, entries: DataFrame) -> DataFrame:
        """Compute the initial totals from ``entries``, in storage format."""
        return self._sum(self._signed(entries, 1))

    def difference(self, added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
        """Compute the net change in totals for each key with added or removed entries."""
        return self._sum(
            union_all([self._signed(added_df, 1), self._signed(removed_df, -1)])
        )

    def apply(self, stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
        """Return the updated totals for the keys in ``deltas``, in storage format."""
        previous_totals = semi_join(
            stored_totals, deltas.select(self.key), match_nulls=True
        )
        return self._sum(union_all([previous_totals, deltas]))

    def readable(self, stored_totals: DataFrame) -> DataFrame:
        """Return the stored totals with amounts converted to doubles, including any overflow."""
        amount_exprs = {
            name: f"double({name}) + {_excess_column_name(name)}"
            for name in self.amounts
        }
        return stored_totals.selectExpr(
            self.key, *self.counts, *alias_expressions(amount_exprs)
        )

    def _signed(self, entries: DataFrame, sign: int) -> DataFrame:
        signed_exprs = {name: f"{name} * {sign}" for name in self.counts}
        for name in self.amounts:
            decimal_expr = f"try_cast({name} * {sign} AS {_ENTRY_TYPE})"
            signed_exprs |= {
                name: decimal_expr,
                _excess_column_name(
                    name
                ): f"if({decimal_expr} IS NULL, {name} * {sign}, NULL)",
            }
        return entries.selectExpr(self.key, *alias_expressions(signed_exprs))

    def _sum(self, df: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in (*self.counts, *map(_excess_column_name, self.amounts))
        }
        sum_exprs |= {
            name: f"cast(coalesce(sum({name}), 0) AS {_TOTAL_TYPE})"
            for name in self.amounts
        }
        return aggregate(df, [self.key], **sum_exprs)


def _excess_column_name(name: str) -> str:
    return f"{name}_excess"
