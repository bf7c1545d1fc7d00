"""CLI that runs each job as one Spark application, which a scheduler can start and retry."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.datasets import ORDERS
from tillhouse.dates import DateRange, parse_day
from tillhouse.incremental.audit import audit_merged
from tillhouse.incremental.daily import (
    MERGED_TABLES,
    MergedShop,
    merge_days,
    merged_indexes,
    merged_table,
)
from tillhouse.jobs import compaction, daily, erasure, landing, load, marts, retention
from tillhouse.ml import queries as predictions
from tillhouse.plans import queries as models
from tillhouse.plans import steps
from tillhouse.plans.shop import LakeShop
from tillhouse.plans.staging import stg_orders
from tillhouse.quality import queries as quality
from tillhouse.quality.checks import CheckReport, run_checks
from tillhouse.quality.history import (
    CHECK_RESULTS,
    record_check_results,
    read_check_results,
)
from tillhouse.quality.orders import publish_checked_loads
from tillhouse.quality.quarantine import quarantine_orders, validate_and_write_lines
from tillhouse.quality.suite import MODEL_CHECKS
from tillhouse.session import build_session
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake, publish_view
from tillhouse.sources.object_store import ObjectStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.on_lake import STREAMS, open_stream

# Exit code when the job succeeded but data quality checks failed; retrying will not help.
EXIT_CHECKS_FAILED = 3

REPORTS = {
    name: function
    for module in (models, steps, quality, analytics, predictions)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[Lake, Namespace], CheckReport | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Job failures propagate as exceptions."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    store = None if options.root else ObjectStore.from_environment()
    if not options.root and store is None:
        parser.error("give --root, or set TILLHOUSE_S3_ENDPOINT to use object storage")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    lake = store.open_lake(spark) if store else Lake.under(spark, options.root)
    lake = dataclasses.replace(lake, database=options.database)

    report = options.command(lake, options)
    if report is None:
        return 0
    record_check_results(lake, report)
    for result in report.failed:
        print(
            f"{result.model}.{result.column_name}: {result.check_name} ({result.failures})"
        )
    return 0 if report.passed else EXIT_CHECKS_FAILED


def _land(lake: Lake, options: Namespace) -> None:
    """Write the tables of an extract as raw files."""
    land = load.land_file_lines if options.lines else load.land_raw_tables
    land(lake, Extract(lake.spark, options.extract))


def _screen(lake: Lake, options: Namespace) -> None:
    """Quarantine invalid lines in raw files and orders rejected during cleaning."""
    load_dates = load.find_deliveries(lake, DateRange.of(options.first, options.last))
    root = lake.screened_root
    for dataset, days in load_dates.items():
        validate_and_write_lines(lake.bronze.read_lines(dataset, days), dataset, root)
    quarantine_orders(lake.bronze.read(ORDERS, load_dates[ORDERS]), root)


def _gate(lake: Lake, options: Namespace) -> None:
    """Publish only the daily order loads that pass the quality gate."""
    days = DateRange.of(options.first, options.last)
    staged_orders = stg_orders(lake.silver(ORDERS).read_loads(days), keep=["load_date"])
    publish_checked_loads(staged_orders, lake.mart_path("gated_orders")).sort(
        "load_date"
    ).show(len(days))


def _load(lake: Lake, options: Namespace) -> None:
    """Clean raw files and load them into silver. Rerun for past dates to backfill."""
    load.load_bronze(lake, options.first, options.last)


def _build(lake: Lake, options: Namespace) -> None:
    """Rebuild the marts from silver."""
    marts.build_marts(lake)


def _check(lake: Lake, options: Namespace) -> CheckReport:
    """Run data quality checks on the staging views and the stored marts."""
    return run_checks(marts.open_models(lake), MODEL_CHECKS)


def _run(lake: Lake, options: Namespace) -> CheckReport:
    """Load, copy to the warehouse if one is configured, build and check."""
    warehouse = Warehouse.from_environment(lake.spark)
    return daily.run_day(lake, options.first, options.last, warehouse).checks


def _register(lake: Lake, options: Namespace) -> None:
    """Register the staging views and the current marts in a metastore database."""
    marts.register_models(dataclasses.replace(lake, database=options.name))


def _erase(lake: Lake, options: Namespace) -> None:
    """Erase the personal data of customers from silver, the star schema and the quarantine."""
    erasure.erase_customers(lake, lake.spark.read.parquet(options.requests))


def _expire(lake: Lake, options: Namespace) -> None:
    """Replace page views older than the retention period with daily counts."""
    retention.expire_page_views(lake, options.day, options.keep_days)


def _export(lake: Lake, options: Namespace) -> None:
    """Export the marts to the warehouse, overwriting previous exports."""
    warehouse = Warehouse.from_environment(lake.spark)
    if warehouse is None:
        raise LookupError("set TILLHOUSE_JDBC_URL to the warehouse's address")
    target = dataclasses.replace(warehouse, schema=options.schema)
    landing.export_marts(target, marts.open_models(lake), options.only or marts.MARTS)


def _merge(lake: Lake, options: Namespace) -> None:
    """Merge raw files into the incrementally maintained tables."""
    merge_days(lake, options.first, options.last)


def _audit(lake: Lake, options: Namespace) -> CheckReport:
    """Reconcile the incrementally maintained tables against a full rebuild from silver."""
    return audit_merged(lake, LakeShop(lake))


def _compact(lake: Lake, options: Namespace) -> None:
    """Compact small files in the incrementally maintained tables and their indexes."""
    for name, date_column in MERGED_TABLES.items():
        if date_column:
            compaction.compact(merged_table(lake, name))
    for index in merged_indexes(lake):
        index.compact()


def _superseded(lake: Lake, options: Namespace) -> None:
    """List the folders that marts, merges and streams no longer use. Nothing is removed."""
    tables = [
        *map(lake.mart, marts.MARTS),
        *(merged_table(lake, name) for name in MERGED_TABLES),
    ]
    streams = [open_stream(lake, name) for name in STREAMS]
    for resource in (*tables, *merged_indexes(lake), *streams):
        for folder in resource.superseded_folders():
            print(folder)


def _stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job over the raw files that it has not yet processed."""
    job = open_stream(lake, options.name)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _report(lake: Lake, options: Namespace) -> None:
    """Compute a model, quality report, analysis or prediction."""
    if not lake.is_loaded():
        raise FileNotFoundError(f"nothing has been loaded into {lake.silver_root}")
    dates = DateRange(*options.dates) if options.dates else None
    shop = (
        MergedShop(lake, dates)
        if options.merged
        else LakeShop(lake, dates, options.as_of)
    )
    _write_or_show(REPORTS[options.name](lake.spark, shop), options)


def _sql(lake: Lake, options: Namespace) -> None:
    """Run a SQL query against the staging views, marts and check history."""
    marts.open_models(lake)
    publish_view(CHECK_RESULTS, read_check_results(lake))
    _write_or_show(lake.spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_choice(parser: argparse.ArgumentParser, choices: Mapping[str, object]) -> None:
    """Add a `name` argument restricted to `choices`, and describe each choice in the help."""
    parser.add_argument(
        "name", choices=choices, metavar="NAME", help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:28}{choice.__doc__.splitlines()[0]}" for name, choice in choices.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A lakehouse for an online shop."
    )
    parser.add_argument(
        "--root", help="the lake's root; without it, the configured S3 buckets"
    )
    parser.add_argument(
        "--database", help="the metastore database to publish the models in"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    land = add_command("land", _land)
    land.add_argument("extract", help="the extract's folder")
    land.add_argument(
        "--lines", action="store_true", help="land its tables of file lines instead"
    )

    daily_commands = {
        "run": _run,
        "load": _load,
        "merge": _merge,
        "screen": _screen,
        "gate": _gate,
    }
    for name, command in daily_commands.items():
        daily_parser = add_command(name, command)
        daily_parser.add_argument(
            "first", type=parse_day, help="the day, as YYYY-MM-DD"
        )
        daily_parser.add_argument(
            "last", type=parse_day, nargs="?", help="the last day of a range"
        )

    add_command("build", _build)
    add_command("check", _check)
    add_command("audit", _audit)
    add_command("compact", _compact)
    add_command("superseded", _superseded)
    add_command("register", _register).add_argument("name", metavar="DATABASE")
    add_command("erase", _erase).add_argument(
        "requests", help="a Parquet table with a customer_id column"
    )

    expire = add_command("expire", _expire)
    expire.add_argument("day", type=parse_day, help="the day of the run, as YYYY-MM-DD")
    expire.add_argument("--keep-days", type=int, default=retention.RETENTION_DAYS)

    export = add_command("export", _export)
    export.add_argument("schema", help="an existing schema of the warehouse")
    export.add_argument("--only", choices=marts.MARTS, nargs="+")

    stream = add_command("stream", _stream)
    _add_choice(stream, STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )

    report = add_command("report", _report)
    sql = add_command("sql", _sql)
    _add_choice(report, REPORTS)
    source_group = report.add_mutually_exclusive_group()
    source_group.add_argument(
        "--merged", action="store_true", help="read the tables that merge keeps"
    )
    source_group.add_argument(
        "--as-of", type=parse_day, help="leave out the loads after this day"
    )
    report.add_argument(
        "--dates",
        type=parse_day,
        nargs=2,
        help="the first and last date of orders and page views",
    )
    sql.add_argument("statement")
    for query in (report, sql):
        query.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        query.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
    return parser
