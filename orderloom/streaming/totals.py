"""Streaming sales totals that retract earlier amounts when corrections arrive.

A streaming sum cannot retract the contribution of a superseded version. Instead, Spark's keyed state
holds each order's versions, tagged with their batch timestamp, and emits only the orders updated in a
micro-batch. Their previous contributions are subtracted and their current ones added, with no history scan.

Very large orders are split by line number into sections, one state row each. Section 0 holds the order
record and is emitted whenever any other section is. Unchanged sections contribute through stored partial sums.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit

from orderloom.functions.dates import start_of_day
from orderloom.functions.sql_text import aggregate
from orderloom.models.staging import STAGING_MODELS
from orderloom.operators.joins import semi_join, anti_join, union_all
from orderloom.operators.running_totals import RunningTotals
from orderloom.session import cached, materialize
from orderloom.sources.store import Transaction, Snapshot, hash_partition_expr
from orderloom.streaming.live_table import LiveTable, StreamReader

LINES_PER_SECTION = 256

_LINES = "stg_order_items"
_SECTION_SUMS = "section_sums"
_SECTION_KEY = ("order_id", "section")
_SECTION_EXPR = f"coalesce(order_item_id DIV {LINES_PER_SECTION}, 0)"


class LiveTotals(LiveTable):
    """Running totals over the latest rows of staging models that all have an ``order_id`` column.

    ``inputs`` maps each model to its required columns. A key is deleted from the table when its
    first count column drops to zero.
    """

    inputs: ClassVar[Mapping[str, tuple[str, ...]]]
    totals: ClassVar[RunningTotals]

    @abstractmethod
    def entries(self, staged_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Return the contributions of entire orders to the totals. Each item row represents ``item_count`` items."""

    def updates(self, read_stream: StreamReader) -> DataFrame:
        def read_versions(name: str) -> DataFrame:
            model = STAGING_MODELS[name]
            typed_df = model.typed(
                read_stream(model.source).filter(model.is_complete), self.inputs[name]
            )
            # In a streaming query, current_timestamp() is the batch timestamp, even when the batch is replayed.
            version = (
                "struct(* EXCEPT (order_id), current_timestamp() AS seen_at) AS version"
            )
            keyed_df = typed_df.selectExpr(
                "order_id",
                version,
                f"{_SECTION_EXPR if name == _LINES else '0L'} AS home",
            )
            exploded_df = keyed_df.withColumn(
                "section", expr("explode(array_distinct(array(0L, home)))")
            )
            return exploded_df.selectExpr(
                *_SECTION_KEY, f"if(section = home, version, NULL) AS {name}"
            )

        agg_exprs = {name: f"collect_set({name})" for name in self.inputs}
        orders = aggregate(
            union_all(map(read_versions, self.inputs)), _SECTION_KEY, **agg_exprs
        )
        return orders.withColumn("batch_at", current_timestamp())

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            unchanged_sums = self._renew_section_sums(txn, batch_df)
            current_df = self.entries(self._staged(batch_df, "true", unchanged_sums))
            if self.name not in txn:
                txn.replace(self.name, self.totals.start(current_df))
                return
            previous_df = self.entries(
                self._staged(batch_df, "seen_at != batch_at", unchanged_sums)
            )
            delta_df = materialize(self.totals.difference(current_df, previous_df))
        existing_df = txn.read(self.name, txn.partitions_of(self.name, delta_df))
        updated_df = self.totals.apply(existing_df, delta_df)
        txn.upsert(
            self.name,
            updated_df,
            [self.totals.key],
            delete=f"{self.totals.counts[0]} = 0",
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        return self.totals.readable(snapshot.read(self.name))

    def _renew_section_sums(
        self, txn: Transaction, batch_df: DataFrame
    ) -> DataFrame | None:
        """Upsert sums for the batch's nonzero sections; return any stored sums for its orders' unchanged sections."""
        unchanged_sums = None
        overflow_sections = batch_df.filter("section != 0")
        if _SECTION_SUMS in txn:
            existing_sums = semi_join(
                txn.read(_SECTION_SUMS),
                batch_df.filter("section = 0").select("order_id"),
            )
            unchanged_sums = anti_join(
                existing_sums, overflow_sections.select(*_SECTION_KEY)
            )
        if overflow_sections.count():
            items = self._staged(overflow_sections, "true")[_LINES].withColumn(
                "section", expr(_SECTION_EXPR)
            )
            group_columns = [
                *_SECTION_KEY,
                *(column for column in self.inputs[_LINES] if column != "price"),
            ]
            partial_sums = aggregate(
                items, group_columns, item_count="count(1)", price="sum(price)"
            )
            txn.upsert(_SECTION_SUMS, partial_sums, _SECTION_KEY)
        return unchanged_sums

    def _staged(
        self, batch_df: DataFrame, condition: str, sums_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return each model's latest rows among versions matching ``condition``, adding ``sums_df`` to the items."""

        def get_latest_records(name: str) -> DataFrame:
            versions = batch_df.selectExpr(
                "order_id", "batch_at", f"inline({name})"
            ).filter(condition)
            return STAGING_MODELS[name].newest(versions.drop("batch_at", "seen_at"))

        staged_dfs = {name: get_latest_records(name) for name in self.inputs}
        items = staged_dfs[_LINES].withColumn("item_count", lit(1))
        return staged_dfs | {
            _LINES: items if sums_df is None else union_all([items, sums_df])
        }


class DailySales(LiveTotals):
    """Order count, item count and GMV by purchase date. An item is counted only after its order arrives."""

    name = "live_gmv_daily"
    partition_by = "trunc(order_date, 'quarter')"
    inputs = {"stg_orders": ("purchased_at",), "stg_order_items": ("price",)}
    totals = RunningTotals("order_date", ("order_count", "item_count"), ("gmv",))

    def entries(self, staged_dfs: Mapping[str, DataFrame]) -> DataFrame:
        items_by_order = staged_dfs["stg_order_items"].groupBy("order_id")
        order_totals = items_by_order.agg(
            F.sum("item_count").alias("item_count"), F.sum("price").alias("gmv")
        )
        orders = staged_dfs["stg_orders"].select(
            "order_id",
            start_of_day("purchased_at").alias("order_date"),
            lit(1).alias("order_count"),
        )
        return orders.join(order_totals, "order_id", "left")


class SellerTotals(LiveTotals):
    """Item count, distinct order count and revenue by seller."""

    name = "live_seller_totals"
    partition_by = hash_partition_expr("seller_id")
    inputs = {"stg_order_items": ("seller_id", "price")}
    totals = RunningTotals(
        "seller_id", ("item_count", "total_orders"), ("total_revenue",)
    )

    def entries(self, staged_dfs: Mapping[str, DataFrame]) -> DataFrame:
        items = staged_dfs["stg_order_items"].dropna(subset="seller_id")
        return items.groupBy("seller_id", "order_id").agg(
            F.sum("item_count").alias("item_count"),
            lit(1).alias("total_orders"),
            F.sum("price").alias("total_revenue"),
        )


def stream_gmv_daily(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream raw orders and order items from ``folder`` into a table of sales by purchase date."""
    return DailySales.follow(spark, folder, target)


def stream_seller_totals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream raw order items from ``folder`` into a table of order counts and revenue by seller."""
    return SellerTotals.follow(spark, folder, target)
