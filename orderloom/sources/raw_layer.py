"""The raw layer: loads each landed file exactly once, with its fields stored as strings.

Each raw table has its own store, so tables load concurrently and fail independently. A load's rows,
quarantined records and history entries are committed atomically: a file is either both loaded
and recorded, or neither.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.functions.dates import TimestampLike, timestamp_literal
from orderloom.functions.sql_text import aggregate
from orderloom.operators.joins import union_all
from orderloom.progress import ProgressListener, log_progress
from orderloom.session import run_concurrently
from orderloom.sources.database import Database
from orderloom.sources.delimited import split_fields
from orderloom.sources.landing import FILE_KEY, PART_KEY, LandingZone
from orderloom.sources.records import read_records
from orderloom.sources.registry import (
    LOADED_AT,
    RAW_TABLES,
    SOURCE_FILE,
    RawTable,
    select_tables,
)
from orderloom.sources.store import Transaction, Snapshot, Store

logger = logging.getLogger(__name__)

# The tables in each raw table's store. Retired files were skipped by a full reload because a newer
# file with the same name superseded them; later loads exclude them too.
ROWS = "rows"
QUARANTINE = "quarantine"
HISTORY = "history"
RETIRED = "retired"

# Read a backlog in batches of this many files to bound the path list. All batches share one commit.
FILES_PER_STEP = 10_000

# Spark pushes date filters down to Parquet but not TIMESTAMP_NTZ filters, so rows store both columns.
_LOAD_DATE = "_load_date"
_WITH_LOAD_DATE = ("*", f"date({LOADED_AT}) AS {_LOAD_DATE}")

# Load history metrics, each defined by a predicate on the written records.
_COUNT_CONDITIONS = {
    "record_count": "is_ragged IS NOT NULL",
    "rows_loaded": "is_ragged IS NOT NULL AND reason IS NULL",
    "rows_ragged": "is_ragged AND reason IS NULL",
    "rows_quarantined": "reason IS NOT NULL",
}
_TEXT, _TIME = StringType(), TimestampNTZType()
_AUDIT_SCHEMAS = {
    QUARANTINE: {
        SOURCE_FILE: _TEXT,
        LOADED_AT: _TIME,
        "record_text": _TEXT,
        "reason": _TEXT,
    },
    HISTORY: {
        "file_name": _TEXT,
        "landed_at": _TIME,
        "part_name": _TEXT,
        **dict.fromkeys(_COUNT_CONDITIONS, LongType()),
    },
    RETIRED: {"file_name": _TEXT, "landed_at": _TIME},
}


@dataclass(frozen=True)
class TableLoadResult:
    """The result of one load run for one table."""

    table_name: str
    files_loaded: int = 0
    rows_loaded: int = 0
    error: str | None = None

    @property
    def status(self) -> str:
        """``ERROR`` if the load failed, ``loaded`` if rows were added, otherwise ``skipped``."""
        if self.error is not None:
            return "ERROR"
        return "loaded" if self.rows_loaded else "skipped"


@dataclass(frozen=True)
class RawSnapshot:
    """A snapshot of each raw table. With a ``database``, reads can take advantage of bucketing."""

    snapshots: Mapping[str, Snapshot]
    database: Database | None = None

    @property
    def versions(self) -> dict[str, int]:
        """The commit version of each table."""
        return {name: snapshot.version for name, snapshot in self.snapshots.items()}

    @property
    def rows_loaded(self) -> int:
        """The total number of rows added by file loads."""
        return sum(
            snapshot.state.get("rows_loaded", 0) for snapshot in self.snapshots.values()
        )

    def loaded_until(self, table: str) -> str | None:
        """Return the latest load timestamp among a table's rows."""
        return self.snapshots[table].state.get("loaded_until")

    def read(self, table: str, since: TimestampLike | None = None) -> DataFrame:
        """Read a table, optionally only the rows loaded at or after ``since``, without scanning older loads."""
        snapshot = self.snapshots[table]
        df = (
            self.database.read(snapshot, ROWS) if self.database else snapshot.read(ROWS)
        )
        if since is not None:
            df = df.filter(
                (col(_LOAD_DATE) >= timestamp_literal(since).cast("date"))
                & (col(LOADED_AT) >= timestamp_literal(since))
            )
        return df.drop(_LOAD_DATE)

    def new_loads(self, other: RawSnapshot, table: str) -> set[str]:
        """Return the labels of a table's loads that are in this snapshot but not in ``other``."""
        return (
            self.snapshots[table].tables[ROWS].parts.keys()
            - other.snapshots[table].tables[ROWS].parts.keys()
        )

    def added_since(self, previous: RawSnapshot, table: str) -> DataFrame:
        """Return the rows loaded into a table since the ``previous`` snapshot."""
        return (
            self.snapshots[table]
            .read(ROWS, self.new_loads(previous, table))
            .drop(_LOAD_DATE)
        )


class LoadError(RuntimeError):
    """Raised when any table fails to load. ``report`` also includes the tables that succeeded."""

    def __init__(self, report: Sequence[TableLoadResult]) -> None:
        failures = [
            f"{result.table_name} ({result.error})" for result in report if result.error
        ]
        super().__init__(f"Could not load {', '.join(failures)}")
        self.report = list(report)


@dataclass(frozen=True)
class RawLayer:
    """The raw tables stored under ``root``. With a ``database``, their catalog entries are kept up to date.

    Large tables are then also bucketed, because the staging views select the latest row per key on every read.
    """

    spark: SparkSession
    root: str
    threads: int = len(RAW_TABLES)
    listener: ProgressListener = log_progress
    database: Database | None = None

    def store(self, table: str) -> Store:
        """Return the store that holds a raw table and its audit tables."""
        return Store(self.spark, f"{self.root}/{table}")

    def create_missing(self, tables: Iterable[str] | None = None) -> None:
        """Create missing raw tables as empty tables, and add any new columns to existing ones."""

        def ensure_table(table: RawTable) -> None:
            store = self.store(table.name)
            txn = store.begin()
            altered_tables = [
                name
                for name, schema in _schemas(table).items()
                if txn.declare(name, schema)
            ]
            if altered_tables:
                store.commit(txn)
            self._register(table, txn)

        run_concurrently(self.spark, ensure_table, select_tables(tables), self.threads)

    def read(self, table: str, since: TimestampLike | None = None) -> DataFrame:
        """Read a table's current rows, optionally only those loaded at or after ``since``."""
        return RawSnapshot({table: self.store(table).current()}, self.database).read(
            table, since
        )

    def state(self, versions: Mapping[str, int] | None = None) -> RawSnapshot:
        """Return a snapshot of the layer at the given ``versions``, defaulting to the latest."""
        if versions:
            return RawSnapshot(
                {
                    name: self.store(name).at(version)
                    for name, version in versions.items()
                },
                self.database,
            )
        return RawSnapshot(
            {name: self.store(name).current() for name in RAW_TABLES}, self.database
        )

    def history(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Return one row per loaded file, with its total, loaded, ragged and quarantined record counts."""
        sum_exprs = {name: f"sum({name})" for name in _COUNT_CONDITIONS}
        return aggregate(
            self._across(tables, HISTORY), ["table_name", *FILE_KEY], **sum_exprs
        )

    def quarantine(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Return the quarantined records verbatim, with their source file and ``reason``, for repair."""
        return self._across(tables, QUARANTINE).toDF(
            "table_name", *FILE_KEY, "record_text", "reason"
        )

    def adopt(self, table: str, df: DataFrame) -> None:
        """Append externally loaded rows, preserving their lineage columns."""
        self.create_missing([table])
        txn = self.store(table).begin()
        bucket_key = RAW_TABLES[table].bucket_key
        df = df.select(*RAW_TABLES[table].schema.names).selectExpr(*_WITH_LOAD_DATE)
        max_loaded_at = expr(f"string(max({LOADED_AT})) AS loaded_until")
        if self.database and bucket_key:
            existing_labels = set(txn.tables[ROWS].parts)
            txn.bucket(ROWS, bucket_key, self.database.name, df)
            _update_load_state(
                txn,
                *txn.read(ROWS, txn.tables[ROWS].parts.keys() - existing_labels)
                .agg(max_loaded_at)
                .first(),
            )
        else:
            txn.append(ROWS, df.observe(observation := Observation(), max_loaded_at))
            _update_load_state(txn, **observation.get)
        self._commit(RAW_TABLES[table], txn)

    def load(
        self,
        landing: LandingZone,
        tables: Iterable[str] | None = None,
        truncate: bool = False,
    ) -> list[TableLoadResult]:
        """Load the landed files that are not yet in the load history, for the given tables or all of them.

        With ``truncate``, the tables and their history are rebuilt from only the latest file
        with each name. A table that fails is left unchanged while the others continue; once all
        have finished, ``LoadError`` is raised with the full report.
        """

        def try_load_table(table: RawTable) -> TableLoadResult:
            try:
                return self.load_files(table.name, landing.parts(table.name), truncate)
            except Exception as error:
                logger.error("Loading %s failed: %s", table.name, error)
                short_message = " ".join(str(error).partition("\n\tat ")[0].split())
                return TableLoadResult(
                    table.name, error=f"{type(error).__name__}: {short_message}"
                )

        selected_tables = select_tables(tables)
        self.create_missing(table.name for table in selected_tables)
        report = run_concurrently(
            self.spark, try_load_table, selected_tables, self.threads
        )
        if any(result.error for result in report):
            raise LoadError(report)
        return report

    def load_files(
        self, name: str, landed_df: DataFrame, truncate: bool = False
    ) -> TableLoadResult:
        """Load one table from the new files in ``landed_df``, a file listing as from ``LandingZone.parts``."""
        table = RAW_TABLES[name]
        txn = self.store(name).begin()
        if truncate:
            for stored_name, schema in _schemas(table).items():
                txn.create(stored_name, schema)
            txn.state.pop("loaded_until", None)
            latest_files_df = aggregate(
                landed_df, ["file_name"], landed_at="max(landed_at)"
            )
            txn.append(
                RETIRED,
                landed_df.join(latest_files_df, list(FILE_KEY), "left_anti").select(
                    *FILE_KEY
                ),
            )

        loaded_files = set()
        initial_row_count = txn.state.get("rows_loaded", 0)
        while (
            file_batch := (pending_df := _filter_new_files(landed_df, txn))
            .limit(FILES_PER_STEP)
            .toArrow()
        ):
            with read_records(self.spark, file_batch["path"].to_pylist()) as records_df:
                written_df = _write_records(
                    txn, table, split_fields(records_df, table.columns)
                )
            self.listener("rows written", name)
            _write_history(
                txn,
                written_df,
                self.spark.createDataFrame(file_batch, pending_df.schema),
            )
            loaded_files.update(
                zip(
                    *(file_batch[column].to_pylist() for column in FILE_KEY),
                    strict=True,
                )
            )
            if len(file_batch) < FILES_PER_STEP:
                break
        if loaded_files or truncate:
            if self.database and table.bucket_key:
                txn.bucket(ROWS, table.bucket_key, self.database.name)
            self._commit(table, txn)
            self.listener("loaded", name)
        return TableLoadResult(
            name, len(loaded_files), txn.state.get("rows_loaded", 0) - initial_row_count
        )

    def _commit(self, table: RawTable, txn: Transaction) -> None:
        self.store(table.name).commit(txn)
        self._register(table, txn)

    def _register(self, table: RawTable, snapshot: Snapshot) -> None:
        if self.database:
            self.database.publish_table(table.name, snapshot, ROWS, table.schema)

    def _across(self, tables: Iterable[str] | None, audit_table: str) -> DataFrame:
        return union_all(
            self.store(table.name)
            .current()
            .read(audit_table)
            .selectExpr(f"'{table.name}' AS table_name", "*")
            for table in select_tables(tables)
        )


def _filter_new_files(landed_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the landed files that are neither in the load history (by ``PART_KEY``) nor retired."""
    unprocessed_df = landed_df.select(*PART_KEY, "path").join(
        snapshot.read(HISTORY), list(PART_KEY), "left_anti"
    )
    return unprocessed_df.join(snapshot.read(RETIRED), list(FILE_KEY), "left_anti")


def _write_records(
    txn: Transaction, table: RawTable, records_df: DataFrame
) -> DataFrame:
    """Route parsed records to the raw table or the quarantine, and return the written records.

    A record is quarantined if its quoting is malformed, or if it has the wrong number of fields and
    its first field is also missing, which leaves no key to identify it.
    """
    reason_expr = f"""CASE WHEN is_broken THEN 'broken_quote'
        WHEN is_ragged AND {table.columns[0]} IS NULL THEN 'ragged_without_key' END"""
    output_df = records_df.selectExpr(
        *table.columns,
        f"landed_at AS {LOADED_AT}",
        f"file_name AS {SOURCE_FILE}",
        "part_name",
        "is_ragged",
        f"{reason_expr} AS reason",
        f"if({reason_expr} IS NULL, NULL, text) AS record_text",
    )
    columns_by_table = {
        ROWS: [*table.schema.names, _LOAD_DATE],
        QUARANTINE: list(_AUDIT_SCHEMAS[QUARANTINE]),
    }
    destination = expr(f"if(reason IS NULL, '{ROWS}', '{QUARANTINE}')")
    return txn.distribute(
        output_df.selectExpr(*_WITH_LOAD_DATE), destination, columns_by_table
    )


def _write_history(
    txn: Transaction, written_df: DataFrame, parts_df: DataFrame
) -> None:
    """Append each file part's record counts to the load history, including parts with no records."""
    combined_df = union_all(
        [
            written_df.withColumnsRenamed(
                {SOURCE_FILE: "file_name", LOADED_AT: "landed_at"}
            ),
            parts_df,
        ]
    )
    history_df = aggregate(
        combined_df,
        PART_KEY,
        **{
            name: f"count_if({condition})"
            for name, condition in _COUNT_CONDITIONS.items()
        },
    )
    observation = Observation()
    metric_exprs = (
        "sum(rows_loaded) AS rows_loaded",
        "string(max(if(rows_loaded > 0, landed_at, NULL))) AS loaded_until",
    )
    txn.append(HISTORY, history_df.observe(observation, *map(expr, metric_exprs)))
    _update_load_state(txn, **observation.get)


def _update_load_state(
    txn: Transaction, loaded_until: str | None, rows_loaded: int = 0
) -> None:
    txn.state["rows_loaded"] = txn.state.get("rows_loaded", 0) + rows_loaded
    txn.state["loaded_until"] = max(
        filter(None, [loaded_until, txn.state.get("loaded_until")]), default=None
    )


def _schemas(table: RawTable) -> dict[str, StructType]:
    """Return the schema of each table in a raw table's store."""
    schemas = {ROWS: table.schema.add(_LOAD_DATE, "date")}
    for name, columns in _AUDIT_SCHEMAS.items():
        schemas[name] = StructType([StructField(*column) for column in columns.items()])
    return schemas
