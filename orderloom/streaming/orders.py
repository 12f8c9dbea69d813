"""Streaming tables for the current state of each order and for orders that have missed a deadline.

Spark's state store holds one row per order and emits only the orders updated in each micro-batch.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from orderloom.functions.dates import calendar_days_between
from orderloom.models.marts import ABANDONED_STATUSES, DELIVERED
from orderloom.models.staging import ORDERS
from orderloom.operators.joins import anti_join, union_all
from orderloom.operators.versions import latest_per_key
from orderloom.session import materialize_with_metrics
from orderloom.sources.registry import LOADED_AT
from orderloom.sources.store import Transaction, Snapshot
from orderloom.streaming.live_table import LiveTable, StreamReader

PAYMENT_PERIOD = timedelta(hours=72)

_WAITING = "waiting"


class CurrentOrders(LiveTable):
    """The latest version of each order, deduplicated the same way as in staging.

    Each order is permanently assigned to the partition of the load month in which the stream first
    saw it, so a micro-batch reads and writes only the partitions that contain its orders.
    """

    name = "current_orders"
    partition_by = "first_month"

    def updates(self, read_stream: StreamReader) -> DataFrame:
        versions = ORDERS.typed(read_stream(ORDERS.source).filter(ORDERS.is_complete))
        # current_timestamp() is the batch timestamp, so min(arrival) comes from the order's first batch.
        arrivals = versions.selectExpr(
            "*",
            "struct(current_timestamp(), trunc(ingested_at, 'month') month) AS arrival",
        )
        return latest_per_key(
            arrivals, ORDERS.key, ["ingested_at"], first_month="min(arrival).month"
        ).drop("arrival")

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(self.name, batch_df, ORDERS.key)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name).drop("first_month")


class DeadlineMonitor(LiveTable):
    """Base table of orders whose deadline is earlier than ``clock``, the maximum load timestamp seen.

    Orders with a future deadline are held in a separate table and move to the output table as the
    clock advances, even if they receive no new rows. Orders with no outstanding deadline (nearly all
    of them) are never written. ``updates`` must return each order's latest load timestamp as
    ``ingested_at``; rows with a null order ID only advance the clock.
    """

    @property
    @abstractmethod
    def deadline(self) -> Column:
        """The timestamp after which an order is reported, or null if it has no outstanding deadline."""

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize first so the stateful operator runs only once, however often the batch is read.
        batch_df, metrics = materialize_with_metrics(
            batch_df, clock="string(max(ingested_at))"
        )
        txn.state["clock"] = max(
            filter(None, [metrics["clock"], txn.state.get("clock")]), default=None
        )

        orders = batch_df.dropna(subset="order_id")
        tables = (_WAITING, self.name)
        monitored_dfs = [orders.filter(self.deadline.isNotNull())]
        if self.name in txn:
            monitored_dfs.append(
                anti_join(union_all(map(txn.read, tables)), orders.select("order_id"))
            )
        for table in tables:
            txn.create(table, batch_df.schema)
        target_table = when(self.deadline < self.clock(txn), self.name).otherwise(
            _WAITING
        )
        txn.distribute(
            union_all(monitored_dfs).hint("rebalance"),
            target_table,
            dict.fromkeys(tables, batch_df.columns),
        )

    @staticmethod
    def clock(snapshot: Snapshot) -> Column:
        """Return the maximum load timestamp seen so far."""
        return lit(snapshot.state.get("clock")).cast("timestamp_ntz")


class OverdueOrders(DeadlineMonitor):
    """Open orders that are past their estimated delivery time."""

    name = "overdue_orders"

    @property
    def deadline(self) -> Column:
        is_closed = coalesce(
            col("order_status").isin(DELIVERED, *ABANDONED_STATUSES), lit(False)
        )
        return when(
            col("delivered_at").isNull() & ~is_closed, col("estimated_delivery_at")
        )

    def updates(self, read_stream: StreamReader) -> DataFrame:
        columns = (
            "order_id",
            "order_status",
            "delivered_at",
            "estimated_delivery_at",
            "ingested_at",
        )
        return ORDERS.newest(ORDERS.typed(read_stream(ORDERS.source), columns)).select(
            *columns
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        overdue_df = snapshot.read(self.name).withColumn("clock", self.clock(snapshot))
        days_overdue = calendar_days_between("estimated_delivery_at", "clock").alias(
            "days_overdue"
        )
        return overdue_df.select(
            "order_id", "order_status", "estimated_delivery_at", days_overdue
        )


class UnpaidOrders(DeadlineMonitor):
    """Orders with no payment loaded within the payment period.

    A stream-stream join would have to either drop late rows or keep every row in state. Aggregating
    the union of both streams stores only three timestamps per order and handles payments that
    arrive arbitrarily early or late.
    """

    name = "unpaid_orders"

    @property
    def deadline(self) -> Column:
        due_at = col("first_seen_at") + lit(PAYMENT_PERIOD)
        paid_at = col("first_payment_at")
        return when(paid_at.isNull() | (paid_at > due_at), due_at)

    def updates(self, read_stream: StreamReader) -> DataFrame:
        first_seen_columns = {
            "raw_orders": "first_seen_at",
            "raw_order_payments": "first_payment_at",
        }
        events = union_all(
            read_stream(table).select(
                "order_id", LOADED_AT, col(LOADED_AT).alias(column)
            )
            for table, column in first_seen_columns.items()
        )
        return events.groupBy("order_id").agg(
            *[F.min(column).alias(column) for column in first_seen_columns.values()],
            F.max(LOADED_AT).alias("ingested_at"),
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name).drop("ingested_at")


def stream_current_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream raw orders from ``folder`` into a table of each order's current state."""
    return CurrentOrders.follow(spark, folder, target)


def stream_overdue_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream raw orders from ``folder`` into a table of open orders past their estimated delivery time."""
    return OverdueOrders.follow(spark, folder, target)


def stream_unpaid_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stream raw orders and payments from ``folder`` into a table of orders not paid within three days."""
    return UnpaidOrders.follow(spark, folder, target)
