"""Shared helpers for starting streaming queries and applying each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import create_small_df
from orderloom.sources.parquet import ParquetExport
from orderloom.sources.store import Transaction, Snapshot, Store
from orderloom.warehouse import Warehouse, open_warehouse

# Returns a streaming DataFrame for the named raw table, e.g. ``ParquetExport.stream``.
StreamReader = Callable[[str], DataFrame]


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, with its checkpoint in the store's folder.

    With a trigger ``interval`` such as ``"15 minutes"`` the query keeps running; without one it stops
    after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_stream")
        .trigger(**trigger)
        .start()
    )


class LiveTable(ABC):
    """A warehouse table maintained by a streaming aggregation over raw rows."""

    name: ClassVar[str]
    partition_by: ClassVar[str | None] = None

    def __init__(self, warehouse: Warehouse) -> None:
        self.store = warehouse.store(self.name, self.partition_by)

    @abstractmethod
    def updates(self, read_stream: StreamReader) -> DataFrame:
        """Build the streaming DataFrame of updates to apply to the table."""

    @abstractmethod
    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Write one micro-batch of updates within the transaction."""

    def present(self, snapshot: Snapshot) -> DataFrame:
        """Return the reader-facing view of the table."""
        return snapshot.read(self.name)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.present(self.store.current())

    def start(
        self, read_stream: StreamReader, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""
        return start_foreach_batch(
            self.updates(read_stream), self.store, self._commit_once, "update", interval
        )

    def catch_up(self, read_stream: StreamReader) -> DataFrame:
        """Process all available rows, and return the table."""
        self.start(read_stream).awaitTermination()
        if self.name not in self.store.current():
            with self.store.change() as txn:
                self.apply(
                    txn,
                    create_small_df(txn.spark, [], self.updates(read_stream).schema),
                )
        return self.read()

    @classmethod
    def follow(cls, spark: SparkSession, folder: str, target: str | None) -> DataFrame:
        """Update the table in the warehouse at ``target`` from a folder of exported raw tables, and return it."""
        return cls(open_warehouse(spark, target)).catch_up(
            ParquetExport(spark, str(folder)).stream
        )

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, in one commit that records the query ID and batch ID.

        A committed batch that Spark replays after a restart is skipped. A query that has lost its
        checkpoint reprocesses all input, so it starts from an empty table.
        """
        txn = self.store.begin()
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if txn.state.get("stream_id") != stream_id:
            txn.tables, txn.state = {}, {}
        elif batch_id <= txn.state["batch_no"]:
            # The batch must still be consumed so that the aggregation can restore its state.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(txn, batch_df)
        txn.state |= {"stream_id": stream_id, "batch_no": batch_id}
        self.store.commit(txn)
