"""Refresh stored marts incrementally from new loads.

Each mart commit records the raw table versions it was built from. The commit files are therefore
enough to detect new loads, regardless of load time, and truncated tables. Only new loads are scanned
to find the affected orders. A semi-join retrieves those orders' earlier rows from the raw tables,
and only the partitions that contain them are rewritten.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

from pyspark.sql import DataFrame

from orderloom.models.layers import MART_SOURCES, ModelGraph
from orderloom.models.marts import (
    build_seller_dimension_from_totals,
    build_seller_orders,
)
from orderloom.operators.joins import semi_join, materialise_keys, union_all
from orderloom.operators.running_totals import RunningTotals
from orderloom.session import materialize, materialize_all
from orderloom.sources.raw_layer import RawSnapshot
from orderloom.sources.store import Transaction
from orderloom.warehouse import Warehouse

_SELLER_TOTALS_TABLE = "seller_totals"


@dataclass(frozen=True)
class Increment:
    """The loads between two raw layer snapshots, with ``models`` as of the later snapshot."""

    earlier: RawSnapshot
    later: RawSnapshot
    models: ModelGraph

    def new_rows(self, table: str) -> DataFrame:
        """Return the rows added to a table in this increment."""
        return self.later.added_since(self.earlier, table)

    def affected_orders(self, *tables: str) -> DataFrame:
        """Return the IDs of orders with new rows in ``tables``, or with an added, updated or removed review."""
        affected_dfs = list(map(self.new_rows, tables))
        if self.later.new_loads(self.earlier, "raw_order_reviews"):
            review_ids_df = materialise_keys(
                self.new_rows("raw_order_reviews").select("review_id")
            )
            affected_dfs.append(
                semi_join(self.later.read("raw_order_reviews"), review_ids_df)
            )
        return materialise_keys(union_all(df.select("order_id") for df in affected_dfs))


class IncrementalMart(ABC):
    """A mart that can be updated incrementally, provided its store contains the tables in ``needed``."""

    name: ClassVar[str]
    needed: ClassVar[tuple[str, ...]]

    @abstractmethod
    def rebuild(self, txn: Transaction, models: ModelGraph) -> None:
        """Rebuild the mart in full."""

    @abstractmethod
    def patch(self, txn: Transaction, increment: Increment) -> None:
        """Upsert the rows affected by the increment."""

    def refresh(self, warehouse: Warehouse, models: ModelGraph | None = None) -> str:
        """Refresh the mart from the warehouse's ``fresh_models``; return ``rebuilt``, ``patched`` or ``unchanged``.

        The mart is fully rebuilt on the first run and after a truncation removes source rows.
        Detecting that it is unchanged only requires reading commit files.
        """
        models, txn = (
            models or warehouse.fresh_models(),
            warehouse.store(self.name).begin(),
        )
        if models.versions is None:
            raise ValueError(
                "A mart can only be refreshed from all loads of its own warehouse."
            )
        processed_versions = txn.state.get("raw_versions")
        sources = MART_SOURCES[self.name]
        earlier, later = (
            warehouse.raw.state({table: versions[table] for table in sources})
            for versions in (processed_versions or models.versions, models.versions)
        )
        can_patch = processed_versions and all(name in txn for name in self.needed)
        if not can_patch or any(earlier.new_loads(later, table) for table in sources):
            outcome = "rebuilt"
            self.rebuild(txn, models)
        elif any(later.new_loads(earlier, table) for table in sources):
            outcome = "patched"
            self.patch(txn, Increment(earlier, later, models))
        else:
            outcome = "unchanged"
        if outcome != "unchanged" or processed_versions != models.versions:
            watermarks = {table: later.loaded_until(table) for table in sources}
            txn.state = {"raw_versions": models.versions, "reached": watermarks}
            warehouse.commit(self.name, txn, outcome)
        return outcome


class OrderFacts(IncrementalMart):
    """The order fact table, updated by recomputing each affected order from all its raw rows."""

    name = "fct_orders"
    needed = (name,)

    def rebuild(self, txn: Transaction, models: ModelGraph) -> None:
        txn.replace(self.name, models.table(self.name))

    def patch(self, txn: Transaction, increment: Increment) -> None:
        order_ids_df = increment.affected_orders(
            "raw_orders", "raw_order_items", "raw_order_payments"
        )
        affected_partitions = txn.partitions_of(
            self.name, semi_join(txn.read(self.name), order_ids_df)
        )
        txn.upsert(
            self.name,
            increment.models.for_orders(order_ids_df).table(self.name),
            ["order_id"],
            moved_from=affected_partitions,
        )


class SellerDimension(IncrementalMart):
    """The seller dimension, maintained from running totals.

    High-volume sellers appear in every load, so recomputing them would cost almost as much as a rebuild.
    Instead, the affected orders' previous contributions are subtracted and their current ones are added.
    """

    name = "dim_sellers"
    needed = (name, _SELLER_TOTALS_TABLE)
    _totals = RunningTotals(
        "seller_id", ("orders",), ("revenue", "scores", "score_sum")
    )

    def rebuild(self, txn: Transaction, models: ModelGraph) -> None:
        totals_df = txn.replace(
            _SELLER_TOTALS_TABLE, self._totals.start(build_seller_orders(models.table))
        )
        txn.replace(self.name, self._describe(models, totals_df))

    def patch(self, txn: Transaction, increment: Increment) -> None:
        delta_df = materialize(self._difference(increment))
        txn.upsert(
            _SELLER_TOTALS_TABLE,
            self._totals.apply(self._stored_totals(txn, delta_df), delta_df),
            ["seller_id"],
        )

        seller_id_dfs = [
            df.select("seller_id")
            for df in (delta_df, increment.new_rows("raw_sellers"))
        ]
        seller_ids_df = materialise_keys(union_all(seller_id_dfs))
        affected_models = increment.models.with_raw(
            raw_sellers=semi_join(increment.models.raw("raw_sellers"), seller_ids_df)
        )
        updates_df = self._describe(
            affected_models,
            semi_join(self._stored_totals(txn, seller_ids_df), seller_ids_df),
        )
        txn.upsert(self.name, updates_df, ["seller_id"])

    def _difference(self, increment: Increment) -> DataFrame:
        """Compute the change in seller totals, materializing the affected rows once for both snapshots."""

        @cache
        def read_with_is_old_flag(table: str) -> DataFrame:
            old_df = increment.earlier.read(table)
            new_df = increment.new_rows(table)
            return old_df.selectExpr("*", "true AS is_old").unionByName(
                new_df.selectExpr("*", "false AS is_old")
            )

        tables = ("raw_order_items", "raw_order_reviews")
        affected_models = ModelGraph(read_with_is_old_flag).for_orders(
            increment.affected_orders("raw_order_items")
        )
        affected_by_table = dict(
            zip(tables, materialize_all(*map(affected_models.raw, tables)), strict=True)
        )
        current_models = increment.models.with_raw(**affected_by_table)
        previous_models = increment.models.with_raw(
            **{table: df.filter("is_old") for table, df in affected_by_table.items()}
        )
        return self._totals.difference(
            build_seller_orders(current_models.table),
            build_seller_orders(previous_models.table),
        )

    @staticmethod
    def _stored_totals(txn: Transaction, sellers_df: DataFrame) -> DataFrame:
        return txn.read(
            _SELLER_TOTALS_TABLE, txn.partitions_of(_SELLER_TOTALS_TABLE, sellers_df)
        )

    def _describe(self, models: ModelGraph, totals_df: DataFrame) -> DataFrame:
        return build_seller_dimension_from_totals(
            models.table, self._totals.readable(totals_df)
        )


INCREMENTAL_MARTS = {mart.name: mart for mart in (OrderFacts(), SellerDimension())}
