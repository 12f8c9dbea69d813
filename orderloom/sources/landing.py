"""The landing zone for source CSV files, with one directory per raw table or a single shared directory.

A file is identified by its name and landing time, so a redelivery under the same name is a new file.
These default to the physical file's name and modification time. A source that retains every delivery,
or splits a large file into parts that each have a header, encodes them in the path instead::

    raw_orders/orders.csv
    raw_orders/landed_at=2025-01-02/orders.csv
    raw_orders/landed_at=2025-01-02 05%3A16%3A28/file_name=orders.csv/part-0001.csv
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, octet_length

from orderloom.functions.amounts import zero_if_null
from orderloom.functions.dates import date_of
from orderloom.functions.sql_text import alias_expressions, literal
from orderloom.operators.joins import union_all
from orderloom.sources.folders import Folder, literal_path
from orderloom.sources.parquet import MAX_FILE_AGE, ParquetExport
from orderloom.sources.registry import RAW_TABLES, select_tables

BYTES_PER_MB = 2**20

# Keys that identify a landed file, and each of its physical parts, within a table.
FILE_KEY = ("file_name", "landed_at")
PART_KEY = (*FILE_KEY, "part_name")

# Source file metadata for each row, from which the keys above are derived.
FILE_METADATA_COLUMNS = {
    "_uri": "_metadata.file_path",
    "_modified_ms": "unix_millis(_metadata.file_modification_time)",
}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def with_part_key(rows: DataFrame) -> DataFrame:
    """Add the ``PART_KEY`` columns, derived from the input's ``FILE_METADATA_COLUMNS``."""
    base_name = _url_decode_expr("substring_index(_uri, '/', -1)")
    # Spark writes an empty partition value as __HIVE_DEFAULT_PARTITION__.
    partition_file_name = (
        f"replace({_partition_value_expr('file_name')}, '__HIVE_DEFAULT_PARTITION__')"
    )
    modified_at = "TIMESTAMP_NTZ '1970-01-01' + _modified_ms * INTERVAL '0.001' SECOND"
    return rows.selectExpr(
        "*",
        f"coalesce({partition_file_name}, {base_name}) AS file_name",
        f"coalesce(cast({_partition_value_expr('landed_at')} AS timestamp_ntz), {modified_at}) AS landed_at",
        "regexp_extract(_uri, '/file_name=[^/]+/(.*)') AS part_name",
    )


def _listing_to_parts(listing: DataFrame, table: str) -> DataFrame:
    column_exprs = {
        "table_name": literal(table),
        "path": "path",
        "size_bytes": "length",
        **FILE_METADATA_COLUMNS,
    }
    return with_part_key(listing.selectExpr(*alias_expressions(column_exprs)))


def _partition_value_expr(name: str) -> str:
    """Build SQL that extracts a ``name=value`` partition value, decoding both URI and partition path escaping."""
    return _url_decode_expr(
        _url_decode_expr(f"get(regexp_extract_all(_uri, '/{name}=([^/]+)/'), 0)")
    )


def _url_decode_expr(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


@dataclass(frozen=True)
class LandingZone:
    """A landing zone under ``root``.

    A table's directory is ``folder_prefix`` plus its name. In a ``flat`` zone all files land in the
    root instead and are matched to tables by a keyword in the file name.
    """

    spark: SparkSession
    root: str
    folder_prefix: str = ""
    flat: bool = False

    def folder(self, table: str) -> str:
        """Return the landing directory for a table."""
        return (
            self.root
            if self.flat
            else f"{self.root.rstrip('/')}/{self.folder_prefix}{table}"
        )

    def listing_options(self, table: str) -> dict[str, str]:
        """Return the file source options that select only this table's files in its directory."""
        glob_options = (
            {"pathGlobFilter": f"*{RAW_TABLES[table].file_word}*"} if self.flat else {}
        )
        return {"recursiveFileLookup": "true", **glob_options}

    def create_folders(self, tables: Iterable[str] | None = None) -> None:
        """Create the table directories. Loads treat a missing directory as an error but accept an empty one."""
        for table in select_tables(tables):
            Folder(self.spark, self.folder(table.name)).create()

    def parts(self, table: str) -> DataFrame:
        """List a table's physical files, one per row, without opening them. Fails if the directory is missing."""
        listing = self.spark.read.load(
            literal_path(self.folder(table)),
            "binaryFile",
            **self.listing_options(table),
        )
        return _listing_to_parts(listing, table)

    def stream_parts(self, table: str, files_per_batch: int) -> DataFrame:
        """Stream the ``parts`` listing, emitting one row for each new path."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(**self.listing_options(table))
        )
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return _listing_to_parts(reader.load(literal_path(self.folder(table))), table)

    def tables(self) -> list[str]:
        """List the tables that have a landing directory, raising ``FileNotFoundError`` if none do."""
        tables = [
            name
            for name in RAW_TABLES
            if Folder(self.spark, self.folder(name)).exists()
        ]
        if not tables:
            raise FileNotFoundError(f"No table folders in {self.root}")
        return tables

    def inventory(self) -> DataFrame:
        """Return the daily file inventory. Tables without a directory are reported as absent."""
        return daily_inventory(union_all(map(self.parts, self.tables())))


def daily_inventory(file_parts: DataFrame) -> DataFrame:
    """Return the file count and total size for each expected table on every date with a delivery.

    ``file_parts`` has ``table_name``, ``file_name``, ``landed_at`` and ``size_bytes``, with one or more
    rows per file.
    """
    file_sizes = file_parts.groupBy("table_name", *FILE_KEY).agg(
        F.sum("size_bytes").alias("bytes")
    )
    daily_totals = file_sizes.groupBy(
        date_of("landed_at").alias("landing_date"), "table_name"
    ).agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    expected_deliveries = (
        daily_totals.select("landing_date")
        .distinct()
        .withColumn("table_name", explode(lit(list(RAW_TABLES))))
    )
    return expected_deliveries.join(
        daily_totals, ["landing_date", "table_name"], "left"
    ).select(
        "landing_date",
        "table_name",
        zero_if_null("files").alias("file_count"),
        zero_if_null("bytes").alias("size_bytes"),
        (zero_if_null("bytes") / BYTES_PER_MB).alias("size_mb"),
        col("files").isNotNull().alias("present"),
    )


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily inventory of the files archived as individual records in ``landing_records``."""
    records = ParquetExport(spark, str(folder)).landing_records()
    return daily_inventory(
        records.withColumn("size_bytes", octet_length("record_text") + 1)
    )
