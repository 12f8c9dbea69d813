"""Publish persistent views in the Spark catalog so other applications can read tables without this library."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.functions.sql_text import alias_expressions, literal, quoted
from orderloom.sources.buckets import GLOB_PATHS_OPTION
from orderloom.sources.folders import Folder, literal_path
from orderloom.sources.store import Snapshot


@dataclass(frozen=True)
class Database:
    """An existing catalog database. Everything is published as a view, since views are replaced atomically.

    Only tables carry bucketing metadata, so the views' backing tables are registered separately in ``<name>_buckets``.
    """

    spark: SparkSession
    name: str

    def qualified(self, view: str) -> str:
        """Return the quoted, database-qualified name of a view for use in SQL."""
        return f"{quoted(self.name)}.{quoted(view)}"

    def publish_query(self, view: str, query: str) -> None:
        """Create or replace a view from a query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def publish_table(
        self,
        view: str,
        snapshot: Snapshot,
        table_name: str,
        schema: StructType | None = None,
    ) -> None:
        """Create or replace a view over a stored table's files, projected to ``schema`` if given."""
        table, from_clause, stored_columns = (
            snapshot.tables[table_name],
            "VALUES (1) LIMIT 0",
            [],
        )
        if table.is_bucketed:
            from_clause, stored_columns = (
                self._buckets(snapshot, table_name),
                StructType.fromJson(table.schema).names,
            )
        elif table.parts:
            root = Folder(self.spark, snapshot.root).uri()
            path_glob = quoted(
                f"{literal_path(root)}/{{{','.join(table.parts.values())}}}"
            )
            base_path_option = (
                f", 'basePath' = {literal(root)}" if table.partition_column else ""
            )
            from_clause = f"parquet.{path_glob} WITH ('mergeSchema' = '{table.widened}'{base_path_option})"
            stored_columns = self.spark.sql(f"SELECT * FROM {from_clause}").columns
        column_types = {
            column.name: column.dataType.simpleString()
            for column in schema or StructType.fromJson(table.schema)
        }
        cast_exprs = {
            name: f"cast({quoted(name) if name in stored_columns else 'NULL'} AS {data_type})"
            for name, data_type in column_types.items()
        }
        self.publish_query(
            view,
            f"SELECT {', '.join(alias_expressions(cast_exprs))} FROM {from_clause}",
        )

    def read(self, snapshot: Snapshot, table_name: str) -> DataFrame:
        """Read a stored table, preserving its bucketing metadata if it is bucketed."""
        if table_name in snapshot and snapshot.tables[table_name].is_bucketed:
            return self.spark.sql(
                f"SELECT * EXCEPT (_folder) FROM {self._buckets(snapshot, table_name)}"
            )
        return snapshot.read(table_name)

    def _buckets(self, snapshot: Snapshot, table_name: str) -> str:
        """Register a table's directories as external table partitions and return a SQL fragment reading only those."""
        table = snapshot.tables[table_name]
        root = Folder(self.spark, snapshot.root).uri()
        schema = StructType.fromJson(table.schema)
        columns_ddl = ", ".join(
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in schema
        )
        table_ddl = f"""({columns_ddl}, _folder string) USING parquet PARTITIONED BY (_folder)
            CLUSTERED BY ({quoted(table.bucket_key)}) INTO {len(table.bucket_sizes)} BUCKETS
            OPTIONS ('{GLOB_PATHS_OPTION}' = 'false') LOCATION {literal(f"{root}/_buckets")}"""
        # Sessions cache table metadata, so hash the DDL to give each new definition a new name.
        bucket_database = quoted(f"{self.name}_buckets")
        external_table = f"{bucket_database}.{quoted(f'{table_name}_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}')}"
        database_location = (
            f"{self.spark.catalog.getDatabase(self.name).locationUri}/_buckets"
        )
        folders = list(table.parts.values())
        partition_specs = [
            f"PARTITION (_folder = {literal(folder)}) LOCATION {literal(f'{root}/{folder}')}"
            for folder in folders
        ]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {bucket_database} LOCATION {literal(database_location)}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")
        self.spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return f"{external_table} WHERE _folder IN ({', '.join(map(literal, folders))})"
