"""Detect schema drift by comparing the headers of landed files with the expected columns.

The load maps fields by position and ignores headers. A file with two swapped columns
therefore loads without an error, and only this report detects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql_text import aggregate, alias_expressions, literal
from orderloom.functions.text import join_names
from orderloom.operators.joins import union_all
from orderloom.sources.folders import literal_path
from orderloom.sources.landing import (
    FILE_KEY,
    FILE_METADATA_COLUMNS,
    LandingZone,
    with_part_key,
)
from orderloom.sources.parquet import ParquetExport
from orderloom.sources.registry import RAW_TABLES

# Byte order marks, quotes and whitespace are not significant in column names.
_HEADER_STRIP_PATTERN = literal(r'[\x{FEFF}"\s]')


def compare_headers(headers: DataFrame) -> DataFrame:
    """Compare each file's ``header`` with its table's expected columns, ignoring case.

    ``status`` is the first that applies: ``reordered`` if a known column is in another's position,
    ``shortened``, ``renamed``, ``extended`` if the only difference is extra columns, otherwise ``ok``.
    """
    schema_map_entries = ", ".join(
        f"{literal(table.name)}, array({', '.join(map(literal, table.columns))})"
        for table in RAW_TABLES.values()
    )
    parsed_headers = headers.selectExpr(
        "*",
        f"try_element_at(map({schema_map_entries}), table_name) AS expected",
        f"split(lower(regexp_replace(header, {_HEADER_STRIP_PATTERN}, '')), ',') AS found",
    )
    is_misplaced = "(name, place) -> place < size(expected) AND array_position(expected, name) NOT IN (0, place + 1)"
    return parsed_headers.filter("expected IS NOT NULL").selectExpr(
        "table_name",
        *FILE_KEY,
        f"""CASE
            WHEN size(filter(found, {is_misplaced})) > 0 THEN 'reordered'
            WHEN size(found) < size(expected) THEN 'shortened'
            WHEN slice(found, 1, size(expected)) != expected THEN 'renamed'
            WHEN size(found) > size(expected) THEN 'extended'
            ELSE 'ok'
        END AS status""",
        f"{join_names('array_except(expected, found)')} AS missing_columns",
        f"{join_names('filter(found, name -> NOT array_contains(expected, name))')} AS unknown_columns",
    )


def read_landed_headers(landing: LandingZone) -> DataFrame:
    """Read the first line of every file in a landing zone into a ``header`` column."""

    def read_table_headers(table: str) -> DataFrame:
        reader = landing.spark.read.options(
            lineSep="\n", **landing.listing_options(table)
        )
        lines = reader.text(literal_path(landing.folder(table))).filter(
            "_metadata.file_block_start = 0"
        )
        numbered_lines = lines.selectExpr(
            "value",
            "monotonically_increasing_id() AS line",
            *alias_expressions(FILE_METADATA_COLUMNS),
        )
        return aggregate(
            numbered_lines,
            list(FILE_METADATA_COLUMNS),
            header="min_by(value, line)",
            table_name=literal(table),
        )

    part_headers = with_part_key(union_all(map(read_table_headers, landing.tables())))
    return part_headers.select("table_name", *FILE_KEY, "header").distinct()


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift for the files archived as individual records in ``landing_records``."""
    records = ParquetExport(spark, str(folder)).landing_records()
    return compare_headers(
        records.filter("record_no = 1").withColumnRenamed("record_text", "header")
    )
