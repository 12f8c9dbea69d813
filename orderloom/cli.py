"""Command-line interface. Exits with code 1 if a load or check fails, so schedulers can detect the failure."""

from __future__ import annotations

import logging
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from orderloom.catalog import LIVE_TABLES, REPORTS
from orderloom.models.layers import MARTS, STANDARD_MARTS
from orderloom.models.staging import STAGING_MODELS
from orderloom.plans.daily import DailyJob, RunFailedError
from orderloom.plans.incremental import INCREMENTAL_MARTS
from orderloom.plans.merge import upsert_versions
from orderloom.plans.transform import LAYERS, write_audit_publish, transform
from orderloom.quality.checkpoints import run_checkpoint, run_tests
from orderloom.quality.checks import Suite, load_bundled_suites, parse_suites
from orderloom.quality.validation import (
    ValidationError,
    enforce_quality_gate,
    summarize,
)
from orderloom.session import build_session, materialize
from orderloom.sources.headers import compare_headers, read_landed_headers
from orderloom.sources.landing import LandingZone
from orderloom.sources.parquet import ParquetExport
from orderloom.sources.raw_layer import LoadError, TableLoadResult
from orderloom.sources.registry import RAW_TABLES
from orderloom.streaming.ingest import start_ingest, stream_landed_rows
from orderloom.warehouse import NoPublishedMartsError, Warehouse

logger = logging.getLogger("orderloom")

Handler = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 50

_RAW_TABLES_ARG_SPEC = {"nargs": "+", "choices": RAW_TABLES, "metavar": "TABLE"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--database": {
        "help": "name all layers in this database of Spark's catalog; later commands keep to it"
    },
    "--landing": {"required": True, "help": "the landing zone's folder"},
    "--flat": {
        "action": "store_true",
        "help": "all files land in one folder and are told apart by name",
    },
    "--source": {
        "required": True,
        "help": "a warehouse, or a folder of exported raw tables",
    },
    "--exported": {
        "action": "store_true",
        "help": "what lands is exported raw tables, not CSV files",
    },
    "--table": {**_RAW_TABLES_ARG_SPEC, "help": "these raw tables only"},
    "--truncate": {
        "action": "store_true",
        "help": "replace the tables by their current files",
    },
    "--layer": {
        "choices": ("raw", "staging"),
        "default": "raw",
        "help": "the layer that the suites check",
    },
    "--suites": {
        "type": Path,
        "help": "a TOML file of suites to use instead of the bundled ones",
    },
    "--min-rows": {"type": int, "help": "accept any table with this many rows or more"},
    "--select": {
        "nargs": "+",
        "choices": LAYERS,
        "default": LAYERS,
        "help": "these layers only",
    },
    "--mart": {
        "nargs": "+",
        "choices": MARTS,
        "default": STANDARD_MARTS,
        "help": "the marts to build",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on text that is no number or time",
    },
    "--incremental": {
        "action": "store_true",
        "help": "patch the marts that allow it instead of rebuilding them",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only the rows loaded from this time on",
    },
    "--tests": {
        "choices": ("sources", "relationships"),
        "default": "sources",
        "help": "which tests",
    },
    "--retry-delay": {
        "type": float,
        "default": 300,
        "help": "seconds before a failed task is retried",
    },
    "--interval": {
        "help": "keep running, a batch every so often, such as '15 minutes'"
    },
    "--output": {
        "help": "write all rows as Parquet to this new folder instead of showing the first"
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "how many versions of each table count as in use",
    },
    "--set": {
        "nargs": "+",
        "type": tomllib.loads,
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "parameters of the report in TOML, such as day=2025-01-31 or top=5",
    },
    "report": {
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": "one of those listed below",
    },
    "model": {"choices": [name for name in STAGING_MODELS if name != "stg_products"]},
    "live_table": {"choices": LIVE_TABLES},
    "statement": {"help": "a query in Spark SQL"},
}
_LANDING_OPTIONS = ("--landing", "--flat")
_PUBLISH_OPTIONS = ("--warehouse", "--database", "--strict")
_QUALITY_GATE_OPTIONS = ("--layer", "--suites", "--min-rows")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_command("init", "--warehouse", "--database", *_LANDING_OPTIONS)
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the landing directories and raw tables, and verify that executors can access the scratch directory."""
    _get_landing_zone(spark, args).create_folders()
    _get_warehouse(spark, args).raw.create_missing()
    num_tasks = spark.sparkContext.defaultParallelism
    if materialize(spark.range(num_tasks)).count() != num_tasks:
        raise RuntimeError(
            "Not all executors share the folder named by spark.checkpoint.dir."
        )
    print(f"Ready: {len(RAW_TABLES)} raw tables in {args.warehouse}")


@_command(
    "daily",
    *_PUBLISH_OPTIONS,
    *_LANDING_OPTIONS,
    *_QUALITY_GATE_OPTIONS,
    "--incremental",
    "--retry-delay",
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load, validate, transform and test, resuming any interrupted run."""
    run = DailyJob(
        _get_warehouse(spark, args),
        _get_landing_zone(spark, args),
        _load_suites(args),
        gate_layer=args.layer,
        strict=args.strict,
        incremental=args.incremental,
        retry_delay_seconds=args.retry_delay,
    ).run()
    print(
        f"Run {run.run_no}: {run.rows_loaded} rows loaded, marts published, all tests passed"
    )


@_command("inventory", *_LANDING_OPTIONS, "--output")
def _inventory(spark: SparkSession, args: Namespace) -> None:
    """Show which files have landed, without loading them."""
    _write_or_show(
        _get_landing_zone(spark, args)
        .inventory()
        .orderBy(desc("landing_date"), "table_name"),
        args.output,
    )


@_command("headers", *_LANDING_OPTIONS, "--output")
def _headers(spark: SparkSession, args: Namespace) -> None:
    """Show landed files with an unexpected header."""
    _write_or_show(
        compare_headers(read_landed_headers(_get_landing_zone(spark, args))).filter(
            "status != 'ok'"
        ),
        args.output,
    )


@_command(
    "load", "--warehouse", "--database", *_LANDING_OPTIONS, "--table", "--truncate"
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new files into the raw layer."""
    raw_layer = _get_warehouse(spark, args).raw
    raw_layer.create_missing()
    try:
        _print_load_report(
            raw_layer.load(_get_landing_zone(spark, args), args.table, args.truncate)
        )
    except LoadError as exc:
        _print_load_report(exc.report)
        raise


@_command("validate", "--warehouse", *_QUALITY_GATE_OPTIONS, "--since")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality suites."""
    warehouse = _get_warehouse(spark, args)
    _enforce_quality_gate(
        run_checkpoint(
            warehouse,
            warehouse.fresh_models(since=args.since),
            args.layer,
            _load_suites(args),
        )
    )


@_command("transform", *_PUBLISH_OPTIONS, "--select", "--mart")
def _transform(spark: SparkSession, args: Namespace) -> None:
    """Build the staging models and replace the marts."""
    warehouse = _get_warehouse(spark, args)
    transform(warehouse, warehouse.fresh_models(args.strict), args.select, args.mart)


@_command("audit", *_PUBLISH_OPTIONS, "--mart")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Build and test the marts, and publish those that pass."""
    warehouse = _get_warehouse(spark, args)
    _enforce_quality_gate(
        write_audit_publish(
            warehouse, warehouse.fresh_models(args.strict), marts=args.mart
        )
    )


@_command("refresh", *_PUBLISH_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the order fact table and seller dimension from new loads."""
    warehouse = _get_warehouse(spark, args)
    models = warehouse.fresh_models(args.strict)
    for name, mart in INCREMENTAL_MARTS.items():
        print(f"{name}: {mart.refresh(warehouse, models)}")


@_command("merge", "model", "--warehouse", "--database", "--since")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw rows into a materialized staging model."""
    warehouse = _get_warehouse(spark, args)
    model = STAGING_MODELS[args.model]
    upsert_versions(warehouse, model, warehouse.raw.read(model.source, args.since))


@_command("test", "--warehouse", "--tests")
def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the source tests or the relationship tests."""
    warehouse = _get_warehouse(spark, args)
    _enforce_quality_gate(run_tests(warehouse, warehouse.fresh_models(), args.tests))


@_command("ingest", "--warehouse", *_LANDING_OPTIONS, "--table", "--interval")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream landed files into the raw layer."""
    raw_layer = _get_warehouse(spark, args).raw
    landing = _get_landing_zone(spark, args)
    raw_layer.create_missing()
    queries = [
        start_ingest(raw_layer, landing, table, args.interval)
        for table in args.table or RAW_TABLES
    ]
    if args.interval:
        # Long-running queries only terminate on failure, and the first failure should end the command.
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


@_command(
    "follow", "live_table", "--warehouse", *_LANDING_OPTIONS, "--exported", "--interval"
)
def _stream_live_table(spark: SparkSession, args: Namespace) -> None:
    """Stream landed rows through the raw layer into a live table."""
    warehouse = _get_warehouse(spark, args)
    landing = _get_landing_zone(spark, args)
    table = LIVE_TABLES[args.live_table](warehouse)
    read_landed_stream = cache(
        partial(stream_landed_rows, warehouse.raw, landing, interval=args.interval)
    )
    read_stream = (
        ParquetExport(spark, landing.root).stream
        if args.exported
        else read_landed_stream
    )
    if args.interval:
        table.start(read_stream, args.interval)
        spark.streams.awaitAnyTermination()
    else:
        _write_or_show(table.catch_up(read_stream))


@_command("report", "report", "--source", "--set", "--output")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report."""
    parameters = {
        name: value for setting in args.set for name, value in setting.items()
    }
    _write_or_show(REPORTS[args.report](spark, args.source, **parameters), args.output)


@_command("sql", "statement", "--warehouse", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the raw tables, staging views, marts, live tables and logs of a warehouse."""
    warehouse = _get_warehouse(spark, args)
    warehouse.attach()
    for name in filter(warehouse.has, LIVE_TABLES):
        warehouse.publish_view(name, LIVE_TABLES[name](warehouse).read())
    _write_or_show(spark.sql(args.statement), args.output)


@_command("unused", "--warehouse", "--keep")
def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List directories not referenced by any recent table version, without deleting them."""
    for path in _get_warehouse(spark, args).unused_folders(args.keep):
        print(path)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse).with_database(args.database)


def _get_landing_zone(spark: SparkSession, args: Namespace) -> LandingZone:
    return LandingZone(spark, args.landing, flat=args.flat)


def _load_suites(args: Namespace) -> list[Suite]:
    suites = (
        parse_suites(args.suites.read_text())
        if args.suites
        else load_bundled_suites("raw")
    )
    return (
        suites
        if args.min_rows is None
        else [suite.with_row_count(args.min_rows) for suite in suites]
    )


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _enforce_quality_gate(results: DataFrame) -> None:
    _write_or_show(summarize(results).orderBy("suite"))
    enforce_quality_gate(results)


def _print_load_report(report: Sequence[TableLoadResult]) -> None:
    for result in report:
        detail = (
            result.error
            or f"{result.rows_loaded} rows from {result.files_loaded} files"
        )
        print(f"{result.table_name}: {result.status}, {detail}")
    print(f"{sum(result.rows_loaded for result in report)} rows in all")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description="Order analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, database=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if "report" in options:
            subparser.formatter_class = RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{key}\n    {report.__doc__.splitlines()[0]}"
                for key, report in REPORTS.items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (LoadError, ValidationError, RunFailedError, NoPublishedMartsError) as exc:
        logger.error("%s", exc)
        return 1
    return 0
