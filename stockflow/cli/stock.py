"""Commands that load and refresh the store."""

import tomllib
from argparse import ArgumentParser, Namespace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow import schemas
from stockflow.cli.options import AddParser, show, add_store_command
from stockflow.history import History
from stockflow.jobs import snapshots
from stockflow.jobs.loads import OperationsSource
from stockflow.jobs.publishing import publish_delivery_audit
from stockflow.jobs.refresh import STEPS, DateOverrides, RefreshInputs, refresh
from stockflow.jobs.screening import quarantine_inputs
from stockflow.plans import quality
from stockflow.sources import inputs
from stockflow.sources.database import Database
from stockflow.sources.reports import FORMATS
from stockflow.sources.store import LAYOUTS, Store
from stockflow.streaming import deliveries, requests, runner, sales, stock

_STREAMS = ("tickets", "operations", "history")


def add_commands(add_parser: AddParser) -> None:
    parser = add_store_command(add_parser, "import", _run_import)
    parser.add_argument(
        "--extracts", required=True, help="a folder of stored_*.parquet"
    )
    parser.add_argument(
        "--by-month", action="store_true", help="fewer files, for a small network"
    )

    parser = add_store_command(add_parser, "refresh", _run_refresh)
    parser.add_argument(
        "--as-of", type=date.fromisoformat, required=True, metavar="DATE"
    )
    parser.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    _add_input_file_arguments(parser, required=False)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--operations", help="the warehouse's operations as Parquet"
    )
    source_group.add_argument(
        "--warehouse", type=Path, help="a TOML file with url, table and properties"
    )
    parser.add_argument(
        "--checkpoint", type=date.fromisoformat, help="the snapshot to resume from"
    )
    parser.add_argument("--format", choices=FORMATS, default="csv")
    parser.add_argument(
        "--tickets-since", type=datetime.fromisoformat, help="skip older tickets"
    )
    parser.add_argument(
        "--reload-start", type=date.fromisoformat, help="the first day to reload"
    )
    parser.add_argument(
        "--ledger-end", type=date.fromisoformat, help="the day of the snapshot"
    )

    parser = add_store_command(add_parser, "screen", _run_screen)
    _add_input_file_arguments(parser, required=True)
    parser.add_argument("--out", required=True, help="a new folder for the faulty rows")

    parser = add_store_command(add_parser, "audit", _run_audit)
    _add_input_file_arguments(parser, required=True)
    parser.add_argument("--out", required=True, help="a new folder for the audit")
    parser.add_argument("--format", choices=FORMATS, default="csv")

    add_store_command(add_parser, "backfill", _run_backfill)
    add_store_command(add_parser, "unused", _run_unused)

    parser = add_store_command(add_parser, "status", _run_status)
    parser.add_argument(
        "--as-of", type=date.fromisoformat, required=True, metavar="DATE"
    )

    parser = add_store_command(add_parser, "stream", _stream)
    parser.add_argument("kind", choices=_STREAMS)
    parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--divisions", help="the division list as workbooks, for regional totals"
    )
    parser.add_argument("--interval", help='keep polling, for example "5 minutes"')


def _add_input_file_arguments(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument("--tickets", required=required, help="ticket exports as CSV")
    auto_group = parser.add_mutually_exclusive_group(required=required)
    auto_group.add_argument("--auto-sheet", help="the replenishment sheet as workbooks")
    auto_group.add_argument("--auto-csv", help="the replenishment sheet as CSV")
    courier_group = parser.add_mutually_exclusive_group(required=required)
    courier_group.add_argument(
        "--urgent-sheet", help="the courier's report as workbooks"
    )
    courier_group.add_argument("--urgent-csv", help="the courier's report as CSV")
    parser.add_argument(
        "--numbered",
        action="store_true",
        help="the files have a row_no column; otherwise later lines and later file names win",
    )


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Create the four stored tables from Parquet extracts."""
    # Infer schemas from the files so that a missing column fails instead of being null-filled.
    paths = {name: f"{options.extracts}/stored_{name}.parquet" for name in LAYOUTS}
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    Store(spark, options.store, coarse=options.by_month).fill(**tables)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Load new inputs, save closing stock and publish the review."""
    new_inputs = RefreshInputs(
        *_read_input_files(spark, options), _get_operations_source(spark, options)
    )
    store = Store(spark, options.store)
    review = refresh(
        store,
        new_inputs,
        options.as_of,
        options.checkpoint,
        options.steps,
        options.format,
        options.settings,
        DateOverrides(options.tickets_since, options.reload_start, options.ledger_end),
    )
    if review:
        print(review.folder)


def _run_screen(spark: SparkSession, options: Namespace) -> None:
    """Validate new inputs without loading them, and quarantine invalid rows."""
    requests_df = Store(spark, options.store).requests.read()
    errors_df = quarantine_inputs(
        *_read_input_files(spark, options), requests_df, options.out, options.settings
    )
    show(
        errors_df.groupBy("source_name", "fault")
        .count()
        .orderBy("source_name", "fault")
    )


def _run_audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile both delivery reports against the requests, without loading any data."""
    sources = (
        *_read_input_files(spark, options),
        Store(spark, options.store).requests.read(),
    )
    audit_df = publish_delivery_audit(
        *sources, options.out, options.format, options.settings
    )
    show(audit_df.groupBy("finding").count().orderBy("finding"))


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill stock snapshots for all past month ends."""
    store = Store(spark, options.store)
    ledger = snapshots.load_ledger(store, settings=options.settings)
    snapshots.backfill_month_ends(store.balances, ledger)


def _run_unused(spark: SparkSession, options: Namespace) -> None:
    """List unused table directories for a retention job to delete."""
    for table in Store(spark, options.store).tables().values():
        for folder in table.unused_folders():
            print(folder)


def _run_status(spark: SparkSession, options: Namespace) -> None:
    """Show recent activity and the data freshness of each stored table."""
    history = Store(spark, options.store).history()
    show(quality.activity_summary(history, options.as_of))
    show(quality.source_freshness(history, options.settings))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update tables from a stream of tickets, operations or history."""
    store = Store(spark, options.store)
    settings = options.settings

    def read_stream(schema: StructType, subfolder: str = "") -> DataFrame:
        return runner.read_parquet_stream(spark, f"{options.inbox}/{subfolder}", schema)

    if options.kind == "tickets":
        tickets_df = read_stream(schemas.TICKET_EXPORT)
        writers = [
            requests.request_upserts(tickets_df, store, settings),
            requests.rejected_tickets(tickets_df, store),
        ]
    elif options.kind == "operations":
        operations_df = read_stream(schemas.OPERATIONS)
        writers = [sales.daily_sales(operations_df, store, settings)]
        if options.divisions:
            divisions_df = inputs.read_divisions(spark, options.divisions)
            writers.append(
                sales.build_region_sales_writer(
                    operations_df, divisions_df, store, settings
                )
            )
    else:
        history = History(
            read_stream(schemas.REQUESTS, "requests"),
            read_stream(schemas.DELIVERIES, "deliveries"),
            read_stream(schemas.SALES, "sales"),
        )
        writers = [
            stock.build_branch_stock_writer(history, store, settings),
            requests.build_request_runs_writer(history.requests, store, settings),
            deliveries.build_distinct_deliveries_writer(
                history.deliveries, store, settings
            ),
            deliveries.build_delivery_matches_writer(
                history.requests, history.deliveries, store
            ),
        ]
    runner.run(*writers, interval=options.interval)


def _read_input_files(
    spark: SparkSession, options: Namespace
) -> list[DataFrame | None]:
    """Read the tickets, replenishment sheet and courier report; omitted inputs are None."""
    read_auto = inputs.read_auto_csv if options.auto_csv else inputs.read_auto_sheet
    read_courier = (
        inputs.read_urgent_csv if options.urgent_csv else inputs.read_urgent_sheet
    )
    sources = [
        (inputs.read_tickets, options.tickets),
        (read_auto, options.auto_csv or options.auto_sheet),
        (read_courier, options.urgent_csv or options.urgent_sheet),
    ]
    return [
        read(spark, path, options.numbered) if path else None for read, path in sources
    ]


def _get_operations_source(
    spark: SparkSession, options: Namespace
) -> OperationsSource | None:
    if options.operations:
        return spark.read.parquet(options.operations)
    if not options.warehouse:
        return None
    db_config = tomllib.loads(options.warehouse.read_text(encoding="utf-8"))
    table = db_config.pop("table")
    return partial(Database(**db_config).read_since, spark, table)
