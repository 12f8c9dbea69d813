"""Read raw tables exported by another tool as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.folders import Folder, literal_path
from orderloom.sources.registry import RAW_TABLES

_ARCHIVE_SCHEMA = "file_name string, table_name string, landed_at timestamp_ntz, record_no bigint, record_text string"

# By default a stream would ignore a file that is copied in with an old modification time.
MAX_FILE_AGE = "36500d"
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class ParquetExport:
    """A directory of raw tables, each stored as a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read all rows of a raw table."""
        reader = self.spark.read.schema(RAW_TABLES[table].schema)
        return reader.parquet(f"{literal_path(self.folder)}/{table}.parquet")

    def landing_records(self) -> DataFrame:
        """Read the archive of landed files, which has one row per source record."""
        return self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(
            f"{literal_path(self.folder)}/landing_records.parquet"
        )

    def stream(self, table: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream a table's rows as new files arrive."""
        if not Folder(self.spark, self.folder).has(f"{table}.parquet"):
            raise FileNotFoundError(f"{self.folder}/{table}.parquet")
        # A streaming file source only accepts a single file through a glob pattern, hence the braces.
        path_glob = f"{literal_path(self.folder)}/{{{table}.parquet}}"
        return stream_parquet(self.spark, table, path_glob, bytes_per_batch)


def stream_parquet(
    spark: SparkSession,
    table: str,
    path_glob: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream a raw table from files matching ``path_glob``, splitting any backlog into size-limited micro-batches."""
    reader = spark.readStream.schema(RAW_TABLES[table].schema).options(
        maxFileAge=MAX_FILE_AGE, **options
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path_glob)
