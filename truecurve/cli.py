"""Command-line interface: one subcommand per pipeline step, plus ``run`` for individual jobs."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from truecurve.catalog import JOBS
from truecurve.ingest.files import check_files, load_files
from truecurve.ingest.pages import warn_of_incomplete_fetches
from truecurve.ingest.state import apply_queued_updates, read_state
from truecurve.models import marts
from truecurve.models.export import (
    export_details,
    export_manifest,
    export_whole_mart,
    read_export,
)
from truecurve.models.incremental import refresh_models
from truecurve.models.publishing import publish_views, published_name
from truecurve.operators.frames import frame_from_records
from truecurve.plans import repairs
from truecurve.plans.build import rebuild_and_report, rebuild_checked
from truecurve.plans.daily import run_day
from truecurve.plans.ingest import ingest_pages, ingest_report
from truecurve.plans.predictions import store_predictions, train_models
from truecurve.plans.published import describe_published
from truecurve.plans.reports import REPORTS, store_reports, read_stored_details
from truecurve.plans.streams import STREAMS, start_stream
from truecurve.plans.views import register_all_views
from truecurve.quality.column_tests import run_column_tests, store_failures
from truecurve.schemas import EVENTS, FEEDS, INPUT_SCHEMAS, MARKETS
from truecurve.session import build_session, temporary_results
from truecurve.sources.landing import read_landing_area
from truecurve.sources.warehouse import Warehouse

Arguments = argparse.Namespace


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.show, truncate=60)


def _show_tables(tables: Mapping[str, DataFrame], args: Arguments) -> None:
    for name, df in tables.items():
        print(name)
        _show(df, args)


def _read_input(warehouse: Warehouse, table: str, path: str | None) -> DataFrame:
    if path:
        return warehouse.spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    return warehouse.inherited(table)


def _read_landing_lines(
    warehouse: Warehouse, args: Arguments, skip_loaded: bool = True
) -> DataFrame:
    if args.landing:
        load_history = warehouse.load_history() if skip_loaded else None
        return read_landing_area(warehouse.spark, args.landing, load_history)
    return warehouse.inherited("landing_lines")


def daily(warehouse: Warehouse, args: Arguments) -> None:
    """Load pending files, ingest the saved API pages and update the models."""
    pages = _read_input(warehouse, "api_pages", args.pages)
    warn_of_incomplete_fetches(pages)
    run_day(
        warehouse,
        pages,
        _read_landing_lines(warehouse, args),
        args.clock,
        args.incremental,
    )
    _show(marts.read_mart(warehouse, marts.CALIBRATION), args)


def ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest documents that closed since the watermarks from the saved API pages."""
    pages = _read_input(warehouse, "api_pages", args.pages)
    warn_of_incomplete_fetches(pages)
    _show(ingest_report(warehouse, ingest_pages(warehouse, pages, args.clock)), args)


def backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Backfill overdue markets and missing events from saved API pages, and update the models."""
    pages = _read_input(warehouse, "api_pages", args.pages)
    _show(repairs.backfill(warehouse, pages, args.clock, args.incremental), args)


def withdraw(warehouse: Warehouse, args: Arguments) -> None:
    """Move batches from the raw tables to quarantine and restate the marts."""
    batches = {
        feed: frame_from_records(
            warehouse.spark, ({"batch_id": batch} for batch in batch_ids)
        )
        for feed in FEEDS
        if (batch_ids := getattr(args, feed.name))
    }
    if not batches:
        raise SystemExit("name the batches to withdraw with --events or --markets")
    _show(repairs.withdraw(warehouse, batches).groupBy("change_type").count(), args)


def marks(warehouse: Warehouse, args: Arguments) -> None:
    """Apply any queued watermark updates and show the ingest state."""
    if args.updates:
        apply_queued_updates(
            warehouse, _read_input(warehouse, "metadata_updates", args.updates)
        )
    _show(read_state(warehouse), args)


def check(warehouse: Warehouse, args: Arguments) -> None:
    """Validate landing files and store their malformed lines."""
    _show(
        check_files(warehouse, _read_landing_lines(warehouse, args, skip_loaded=False)),
        args,
    )


def load(warehouse: Warehouse, args: Arguments) -> None:
    """Load pending files from the landing area."""
    for feed, row_count in load_files(
        warehouse, _read_landing_lines(warehouse, args)
    ).items():
        print(f"{feed}: {row_count} rows loaded")


def build(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild all models from the raw tables."""
    if args.checked:
        rebuild_checked(warehouse)
        _show(marts.read_mart(warehouse, marts.CALIBRATION), args)
    else:
        _show(rebuild_and_report(warehouse, args.strict), args)


def refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally update the marts with data loaded since the last refresh."""
    _show(refresh_models(warehouse).groupBy("change_type").count(), args)


def test(warehouse: Warehouse, args: Arguments) -> int:
    """Run the column tests. Exit with status 1 on errors, but not on warnings."""
    results = run_column_tests(warehouse.raw(EVENTS), warehouse.raw(MARKETS))
    _show(results.report, args)
    if args.store_failures:
        store_failures(warehouse)
    return 0 if results.passed else 1


def report(warehouse: Warehouse, args: Arguments) -> None:
    """Compute reports from the stored mart and write them to the warehouse."""
    _show_tables(store_reports(warehouse, sorted(set(args.only))), args)


def train(warehouse: Warehouse, args: Arguments) -> None:
    """Train and save the event category and market outcome models."""
    _show(train_models(warehouse, args.until), args)


def predict(warehouse: Warehouse, args: Arguments) -> None:
    """Apply the saved models to unlabelled events and unresolved markets."""
    _show_tables(store_predictions(warehouse), args)


def stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job over the input tables in the data directory."""
    start_stream(
        warehouse, args.name, args.every, args.files_per_batch
    ).awaitTermination()


def superseded(warehouse: Warehouse, _args: Arguments) -> None:
    """List directories no longer referenced by any table. Nothing is deleted."""
    for path in warehouse.superseded():
        print(path)


def export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the stored market details mart as CSV, partitioned by close month."""
    details = read_stored_details(warehouse)
    if args.months:
        export_details(details, args.output, args.months)
    else:
        export_whole_mart(details, args.output)
    _show(export_manifest(read_export(warehouse.spark, args.output)), args)


def describe(warehouse: Warehouse, args: Arguments) -> None:
    """List every source and model column with its description, tests and null count."""
    if not warehouse.spark.catalog.tableExists(
        published_name(warehouse, marts.DETAILS)
    ):
        publish_views(warehouse)
    _show(describe_published(warehouse), args)


def sql(warehouse: Warehouse, args: Arguments) -> None:
    """Query the warehouse. Use SHOW VIEWS to list the available views."""
    register_all_views(warehouse)
    _show(warehouse.spark.sql(args.query), args)


_COMMANDS = (
    daily,
    ingest,
    backfill,
    withdraw,
    marks,
    check,
    load,
    build,
    refresh,
    test,
    report,
    train,
    predict,
    stream,
    export,
    describe,
    sql,
    superseded,
)


def _run_job(spark: SparkSession, args: Arguments) -> None:
    result = JOBS[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _utc_clock(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="truecurve", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("jobs", help="List the jobs that `run` takes.")
    run_parser = subparsers.add_parser(
        "run", help="Run one job without changing what it reads."
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="data folder or warehouse")
    run_parser.add_argument("--output", help="new folder for the result as Parquet")

    parsers = {}
    for step in _COMMANDS:
        subparser = parsers[step] = subparsers.add_parser(
            step.__name__, help=step.__doc__
        )
        subparser.set_defaults(step=step)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--data", help="data folder for a new warehouse to build on"
        )
        subparser.add_argument(
            "--schema", help="catalog schema for a new warehouse to publish in"
        )
    now = datetime.now(UTC).isoformat()
    for step in (daily, ingest, backfill):
        parsers[step].add_argument("--pages", help="Parquet folder of saved API pages")
        parsers[step].add_argument(
            "--clock",
            type=_utc_clock,
            default=now,
            help="when the fetch began; reuse to restart",
        )
    for step in (daily, check, load):
        parsers[step].add_argument(
            "--landing", help="folder of JSON-lines files, by feed"
        )
    for step in (daily, backfill):
        parsers[step].add_argument(
            "--incremental", action="store_true", help="refresh, not rebuild"
        )
    for feed in FEEDS:
        parsers[withdraw].add_argument(f"--{feed.name}", nargs="+", metavar="BATCH_ID")
    modes = parsers[build].add_mutually_exclusive_group()
    modes.add_argument(
        "--strict", action="store_true", help="fail on an unconvertible value"
    )
    modes.add_argument(
        "--checked", action="store_true", help="quarantine rows that fail tests"
    )
    parsers[test].add_argument(
        "--store-failures", action="store_true", help="keep the failing rows"
    )
    parsers[marks].add_argument(
        "--updates", help="Parquet folder of queued run results"
    )
    parsers[report].add_argument(
        "--only", nargs="+", choices=REPORTS, default=list(REPORTS)
    )
    parsers[train].add_argument(
        "--until",
        required=True,
        type=date.fromisoformat,
        help="first closing day to hold out",
    )
    parsers[stream].add_argument("name", choices=STREAMS)
    parsers[stream].add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parsers[stream].add_argument("--files-per-batch", type=int, metavar="N")
    parsers[export].add_argument(
        "--output", required=True, help="folder of the CSV files"
    )
    parsers[export].add_argument(
        "--months", nargs="+", default=(), help="only these, as 2025-03"
    )
    parsers[sql].add_argument("query")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("truecurve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_results(spark):
        if args.command == "run":
            _run_job(spark, args)
            return 0
        return (
            args.step(
                Warehouse.open(spark, args.warehouse, args.data, args.schema), args
            )
            or 0
        )
