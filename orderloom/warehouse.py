"""The warehouse: a single root directory for all data persisted by the jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import TimestampLike
from orderloom.models.layers import MART_SOURCES, MARTS, ModelGraph
from orderloom.models.staging import STAGING_MODELS, build_staging_query
from orderloom.progress import ProgressListener, log_progress
from orderloom.quality.log import ValidationLog
from orderloom.session import scratch_path
from orderloom.sources.database import Database
from orderloom.sources.folders import Folder
from orderloom.sources.parquet import ParquetExport
from orderloom.sources.raw_layer import RawLayer
from orderloom.sources.registry import RAW_TABLES
from orderloom.sources.store import Transaction, Store, hash_partition_expr

# A query's input: a path to a warehouse or to exported raw tables, or an existing model graph.
Source = str | ModelGraph

# Updates rewrite only the affected partitions. Most changes fall in recent months.
_PARTITIONING = {
    "fct_orders": "order_month",
    **dict.fromkeys(("dim_sellers", "seller_totals"), hash_partition_expr("seller_id")),
    **dict.fromkeys(STAGING_MODELS, "trunc(ingested_at, 'month')"),
}


class NoPublishedMartsError(RuntimeError):
    """Raised when a business report is requested from a warehouse with no published marts."""


@dataclass(frozen=True)
class Warehouse:
    """Stores raw tables under ``raw``, derived tables under ``tables`` and validation results under ``validations``.

    Up to ``threads`` tables are processed concurrently. Temporary views are named ``view_prefix``
    plus the table name, so one session can open several warehouses. If ``database`` is set, raw
    tables, staging views and marts are also registered persistently in that Spark catalog database.
    """

    spark: SparkSession
    root: str
    threads: int = len(RAW_TABLES)
    view_prefix: str = ""
    listener: ProgressListener = log_progress
    database: str | None = None

    @property
    def raw(self) -> RawLayer:
        """The raw layer."""
        return RawLayer(
            self.spark, f"{self.root}/raw", self.threads, self.listener, self._database
        )

    @property
    def validations(self) -> ValidationLog:
        """The results of all validation runs."""
        return ValidationLog(Store(self.spark, f"{self.root}/validations"))

    @property
    def _database(self) -> Database | None:
        return Database(self.spark, self.database) if self.database else None

    def with_database(self, database: str | None) -> Warehouse:
        """Return a copy that uses ``database``, defaulting to the last one set so its catalog entries stay current."""
        settings = Store(self.spark, f"{self.root}/settings")
        last_db = settings.current().state.get("database")
        if database is None:
            return replace(
                self,
                database=(
                    last_db
                    if last_db and self.spark.catalog.databaseExists(last_db)
                    else None
                ),
            )
        if database != last_db:
            with settings.change() as txn:
                txn.state["database"] = database
        return replace(self, database=database)

    def store(self, name: str, partition_by: str | None = None) -> Store:
        """Return the store that holds a derived table and its job's state."""
        return Store(
            self.spark,
            f"{self.root}/tables/{name}",
            {name: partition_by} if partition_by else _PARTITIONING,
        )

    def has(self, name: str) -> bool:
        """Return whether a derived table has been published."""
        return name in self.store(name).current()

    def read(self, name: str) -> DataFrame:
        """Read the published version of a derived table."""
        return self.store(name).current().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a derived table and return the stored data."""
        txn = self.store(name).begin()
        stored_df = txn.replace(name, df)
        self.commit(name, txn)
        return stored_df

    def draft(self, name: str, models: ModelGraph, **state: Any) -> Transaction:
        """Write a full mart in an uncommitted transaction, recording its raw table versions and any extra ``state``."""
        txn = self.store(name).begin()
        txn.tables, txn.state = {}, {**state, "raw_versions": models.versions}
        txn.replace(name, models.table(name))
        return txn

    def commit(self, name: str, txn: Transaction, event: str = "published") -> None:
        """Commit a transaction on a derived table, making it visible to readers."""
        self.store(name).commit(txn)
        self.register(name)
        self.listener(event, name)

    def register(self, name: str) -> None:
        """Register a table's files in ``database``, if set. Staging tables are suffixed as their views use the name."""
        if self._database:
            view_name = f"{name}_merged" if name in STAGING_MODELS else name
            self._database.publish_table(view_name, self.store(name).current(), name)

    def publish_staging(self, models: ModelGraph) -> None:
        """Publish the staging models as views. Views in ``database`` also reflect later changes to its raw tables."""
        for name in STAGING_MODELS:
            self.publish_view(name, models.table(name))
        if self._database:
            self.raw.create_missing()
            for name, model in STAGING_MODELS.items():
                self._database.publish_query(
                    name,
                    build_staging_query(model, self._database.qualified, models.strict),
                )

    def publish_view(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a temporary view without persisting it."""
        df.createOrReplaceTempView(self.view_prefix + name)

    def view(self, name: str) -> DataFrame:
        """Read a published view."""
        return self.spark.table(self.view_prefix + name)

    def fresh_models(
        self, strict: bool = False, since: TimestampLike | None = None
    ) -> ModelGraph:
        """Build models from a raw layer snapshot, optionally filtered by ``since``. Later loads do not affect them."""
        raw = self.raw.state()
        return ModelGraph(
            cache(partial(raw.read, since=since)),
            strict=strict,
            versions=None if since else raw.versions,
        )

    def published_models(self) -> ModelGraph:
        """Return the published marts and the raw data they were built from, excluding later loads."""
        marts = {name: self.read(name) for name in MARTS if self.has(name)}
        if not marts:
            raise NoPublishedMartsError(f"No mart has been published in {self.root}")
        return ModelGraph(cache(self.raw.state(self._published_versions()).read), marts)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories in all stores that are not referenced by a recent table version or a published mart."""
        pinned_versions = self._published_versions()
        unused = self.validations.store.unused_folders(keep_versions)
        for name in RAW_TABLES:
            unused += self.raw.store(name).unused_folders(
                keep_versions, [pinned_versions.get(name, 0)]
            )
        for name in Folder(self.spark, f"{self.root}/tables").names():
            unused += self.store(name).unused_folders(keep_versions)
        return unused

    def attach(self) -> None:
        """Register temporary views for all raw tables, staging models, published marts and logs."""
        models = self.fresh_models()
        for name in (*RAW_TABLES, *STAGING_MODELS):
            self.publish_view(name, models.table(name))
        for name in filter(self.has, MARTS):
            self.publish_view(name, self.read(name))
        self.publish_view("load_history", self.raw.history())
        self.publish_view("load_quarantine", self.raw.quarantine())
        if self.validations.has_runs():
            self.publish_view("validation_results", self.validations.read())

    def _published_versions(self) -> dict[str, int]:
        """Map each raw table to the version used by its first dependent mart, or else by the first published mart."""
        lineage = {
            name: self.store(name).current().state.get("raw_versions") for name in MARTS
        }
        marts = [name for name in MARTS if lineage[name]]
        if not marts:
            return {}
        return {
            table: lineage[max(marts, key=lambda name: table in MART_SOURCES[name])][
                table
            ]
            for table in RAW_TABLES
        }


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at ``root``, or an empty one in the shared scratch directory if ``root`` is None."""
    if root is not None:
        return Warehouse(spark, root)
    prefix = f"scratch_{uuid.uuid4().hex[:8]}_"
    return Warehouse(spark, scratch_path(spark, "warehouse"), view_prefix=prefix)


def open_models(spark: SparkSession, source: Source) -> ModelGraph:
    """Return the models for a business report's source. For a warehouse, only published data is included."""
    if _is_warehouse(spark, source):
        return Warehouse(spark, str(source)).published_models()
    return open_latest_models(spark, source)


def open_latest_models(spark: SparkSession, source: Source) -> ModelGraph:
    """Return models over all loaded rows, including those that failed the quality gate, for checks and diagnostics."""
    if _is_warehouse(spark, source):
        return Warehouse(spark, str(source)).fresh_models()
    return (
        source
        if isinstance(source, ModelGraph)
        else ModelGraph(cache(ParquetExport(spark, str(source)).read))
    )


def _is_warehouse(spark: SparkSession, source: Source) -> bool:
    return not isinstance(source, ModelGraph) and Folder(spark, str(source)).has("raw")
