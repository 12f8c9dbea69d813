"""Publish Parquet tables atomically, so that readers never see a partial write.

Overwriting a Parquet folder in place destroys the old table before the new one is complete. Instead,
every write goes to a new folder, and a small commit file, written last, lists the folders that make
up each table. A job that fails before committing has no effect and is safe to rerun.

A store supports one writer at a time. It never deletes data, but can list unreferenced folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from orderloom.functions.sql_text import quoted
from orderloom.operators.joins import anti_join, union_all
from orderloom.session import create_empty_df, materialize_with_metrics, parquet_writer
from orderloom.sources.buckets import (
    bucket_sizes,
    needs_more_buckets,
    should_bucket,
    write_buckets,
)
from orderloom.sources.folders import Folder, literal_path


def hash_partition_expr(key: str, num_partitions: int = 16) -> str:
    """Build a hash partitioning expression for tables without a natural partition column."""
    return f"pmod(xxhash64({quoted(key)}), {num_partitions})"


@dataclass
class StoredTable:
    """Table metadata. ``parts`` maps labels to folders; a partition's label is its partition value.

    ``partition_column`` is stored only in the folder names. ``widened`` means that older parts
    lack some columns. ``bucket_sizes`` holds the per-bucket row counts of the folders in
    ``in_buckets``, which records whether each folder is bucketed by ``bucket_key``.
    """

    schema: dict[str, Any]
    parts: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    widened: bool = False
    bucket_key: str | None = None
    bucket_sizes: list[int] = field(default_factory=list)
    in_buckets: dict[str, bool] = field(default_factory=dict)

    @property
    def is_bucketed(self) -> bool:
        """Whether the table has parts and all of them are bucketed."""
        return bool(self.parts) and all(map(self.in_buckets.get, self.parts.values()))


@dataclass
class Snapshot:
    """The tables of a store as of one commit, and the job ``state`` saved with them."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, StoredTable]
    state: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the parts with the given ``labels``. Later commits do not affect the result."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been published in {self.root}"
            )
        table = self.tables[name]
        folders = [
            folder
            for label, folder in table.parts.items()
            if labels is None or label in labels
        ]
        options = {"basePath": self.root} if table.partition_column else {}
        return self._scan(folders, StructType.fromJson(table.schema), **options)

    def _scan(
        self, folders: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [literal_path(f"{self.root}/{folder}") for folder in folders]
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )


@dataclass
class Transaction(Snapshot):
    """An uncommitted snapshot, visible only to its writer."""

    partitioning: Mapping[str, str]

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self.tables[name] = StoredTable(schema.jsonValue())

    def declare(self, name: str, schema: StructType) -> bool:
        """Create a table or evolve its schema, and return whether it changed. New columns are null in existing rows."""
        table = self.tables.setdefault(name, StoredTable({}))
        if table.schema == schema.jsonValue():
            return False
        table.schema, table.widened = schema.jsonValue(), bool(table.parts)
        return True

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, and return the written rows."""
        self.create(name, rows.schema)
        self._add_parts(name, rows)
        return self.read(name)

    def append(self, name: str, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, replacing any existing part with the same label, and return the written rows."""
        folder = self._write(name, rows)
        table = self.tables.setdefault(name, StoredTable(rows.schema.jsonValue()))
        table.parts[label or folder] = folder
        return self._scan([folder], rows.schema)

    def bucket(self, name: str, key: str, database: str, *new_dfs: DataFrame) -> None:
        """Append any ``new_dfs``, and bucket the table by ``key`` if it would benefit.

        Parts keep their labels. Each is counted and bucketed only once, until the table needs more buckets.
        """
        table = self.tables[name]
        uncounted_labels = {
            label
            for label, folder in table.parts.items()
            if folder not in table.in_buckets
        }
        sizes = bucket_sizes(
            union_all([self.read(name, uncounted_labels), *new_dfs]),
            key,
            table.bucket_sizes,
        )
        if needs_more_buckets(sizes) or table.bucket_key not in (None, key):
            sizes, table.in_buckets = (
                bucket_sizes(union_all([self.read(name), *new_dfs]), key),
                {},
            )
        use_buckets = should_bucket(sizes, len(table.parts) + len(new_dfs))

        def write_bucketed_part(rows: DataFrame, label: str | None = None) -> None:
            folder = self._new_folder(name)
            write_buckets(rows, f"{self.root}/{folder}", key, len(sizes), database)
            table.parts[label or folder], table.in_buckets[folder] = folder, True

        for label, folder in list(table.parts.items()):
            if use_buckets and not table.in_buckets.get(folder):
                write_bucketed_part(self.read(name, [label]), label)
        for rows in new_dfs:
            if use_buckets:
                write_bucketed_part(rows)
            else:
                self.append(name, rows)
        table.bucket_key, table.bucket_sizes = key, sizes
        table.in_buckets = {
            folder: table.in_buckets.get(folder, False)
            for folder in table.parts.values()
        }

    def distribute(
        self,
        rows: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Append each row to the table named by ``destination``, in a single pass.

        ``columns_by_table`` lists the columns of each table. Returns all written rows.
        """
        folder = self._write("split", rows.withColumn("table", destination), "table")
        root = Folder(self.spark, self.root)
        written_parts = []
        for name, columns in columns_by_table.items():
            table = self.tables.setdefault(
                name, StoredTable(rows.select(*columns).schema.jsonValue())
            )
            if root.has(part := f"{folder}/table={name}"):
                table.parts[part] = part
                written_parts.append(part)
        return self._scan(written_parts, rows.schema)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        delete: str = "false",
        moved_from: Iterable[str] = (),
    ) -> None:
        """Upsert rows by ``key``. A row matching the ``delete`` condition deletes its key instead.

        Only the affected partitions are rewritten. If a key can move between partitions,
        ``moved_from`` must list the partitions that currently hold the keys.
        """
        keep_condition = f"({delete}) IS NOT TRUE"
        if name not in self:
            self.replace(name, rows.filter(keep_condition))
            return
        rows, metrics = materialize_with_metrics(
            rows, labels=f"collect_set({self._label(name)})"
        )
        if not metrics["labels"]:
            return
        parts = self.tables[name].parts
        affected_labels = (
            {*metrics["labels"], *moved_from}
            if name in self.partitioning
            else set(parts)
        )
        unchanged_df = anti_join(
            self.read(name, affected_labels), rows.select(*key), match_nulls=True
        )
        for label in affected_labels:
            parts.pop(label, None)
        self._add_parts(name, unchanged_df.unionByName(rows.filter(keep_condition)))

    def partitions_of(self, name: str, rows: DataFrame) -> set[str]:
        """Return the labels of the table partitions that ``rows`` belong to."""
        return {
            row[0] for row in rows.selectExpr(self._label(name)).distinct().collect()
        }

    def _label(self, name: str) -> str:
        """Build SQL for a row's partition value, matching Spark's partition folder naming."""
        return f"coalesce(nullif(string({self.partitioning.get(name, 'NULL')}), ''), '__HIVE_DEFAULT_PARTITION__')"

    def _add_parts(self, name: str, rows: DataFrame) -> None:
        if name not in self.partitioning:
            self.append(name, rows)
            return
        table = self.tables[name]
        partition_expr = self.partitioning[name]
        table.partition_column = (
            partition_expr if partition_expr in rows.columns else None
        )
        column = table.partition_column or "partition"
        # Rebalance to avoid small files and to spread large partitions across tasks.
        rows = rows.withColumn(column, expr(partition_expr)).hint("rebalance", column)
        # Partition discovery across several writes only works if the parent folders also use key=value names.
        folder = self._write(f"write={name}", rows, column)
        for part in Folder(self.spark, f"{self.root}/{folder}").names("*=*"):
            table.parts[unquote(part.partition("=")[2])] = f"{folder}/{part}"

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = self._new_folder(name)
        parquet_writer(rows).partitionBy(*partition_by).save(f"{self.root}/{folder}")
        return folder

    def _new_folder(self, name: str) -> str:
        return f"{name}-{self.version:06d}-{uuid.uuid4().hex[:12]}"


class Store:
    """A folder of tables that are committed together atomically.

    ``partitioning`` maps table names to the column or expression to partition by.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitioning: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._partitioning = partitioning or {}
        self._commits = Folder(spark, f"{self.root}/_commits")

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        latest_commit_file = self._commits.last("*.json")
        return self.at(
            int(latest_commit_file.removesuffix(".json")) if latest_commit_file else 0
        )

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``. Version 0 precedes the first commit and has no tables."""
        if not version:
            return Snapshot(self.spark, self.root, 0, {}, {})
        commit = json.loads(self._commits.read_text(f"{version:012d}.json"))
        tables = {
            name: StoredTable(**metadata) for name, metadata in commit["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, commit["state"])

    def unused_folders(
        self, keep_versions: int = 2, pinned: Iterable[int] = ()
    ) -> list[str]:
        """List the folders left by superseded versions and failed jobs, for a retention policy to remove.

        Excludes folders used by the last ``keep_versions`` commits, the ``pinned`` versions or the next commit.
        """
        latest_version = self.current().version
        root = Folder(self.spark, self.root)
        retained_snapshots = map(
            self.at, {*pinned, *range(latest_version + 1)[-max(keep_versions, 1) :]}
        )
        parts = {
            part
            for snapshot in retained_snapshots
            for table in snapshot.tables.values()
            for part in table.parts.values()
        }
        referenced_folders = parts | {part.split("/")[0] for part in parts}
        folders = [
            folder
            for folder in root.names("*-*-*")
            if int(folder.split("-")[-2]) <= latest_version
        ]
        for folder in referenced_folders - parts:
            folders += [
                f"{folder}/{part}"
                for part in Folder(self.spark, f"{self.root}/{folder}").names("*=*")
            ]
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if folder not in referenced_folders
        ]

    def begin(self) -> Transaction:
        """Begin a transaction. It has no effect until it is committed."""
        snapshot = self.current()
        return Transaction(
            self.spark,
            self.root,
            snapshot.version + 1,
            snapshot.tables,
            snapshot.state,
            self._partitioning,
        )

    def commit(self, txn: Transaction) -> None:
        """Commit a transaction. Fails if another was committed since it began."""
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        self._commits.create_text(
            f"{txn.version:012d}.json",
            json.dumps({"tables": tables, "state": txn.state}),
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Begin a transaction, and commit it if the block exits without an error."""
        txn = self.begin()
        yield txn
        self.commit(txn)
