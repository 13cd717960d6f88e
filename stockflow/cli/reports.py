"""Commands that publish reports."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from stockflow.cli.options import AddParser, assignment, add_command, show
from stockflow.jobs.publishing import publish_directory, publish_schedule
from stockflow.plans.schedule import enrich_hours
from stockflow.queries.catalog import QUERIES
from stockflow.sources import inputs
from stockflow.sources.reports import FORMATS, export_report


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "directory", _directory)
    parser.add_argument("--list", required=True, help="the branch list as workbooks")
    parser.add_argument(
        "--list-sheet", default=0, help="its sheet's name; the first by default"
    )
    parser.add_argument("--master", required=True, help="master data as workbooks")
    parser.add_argument(
        "--divisions", required=True, help="the division list as workbooks"
    )
    _add_output_arguments(parser)

    parser = add_command(add_parser, "schedule", _schedule)
    parser.add_argument(
        "--hours", required=True, help="opening hours as Windows-1251 CSV"
    )
    parser.add_argument(
        "--divisions", required=True, help="the division list as workbooks"
    )
    parser.add_argument("--with-premium", action="store_true")
    parser.add_argument("--with-corporate", action="store_true")
    _add_output_arguments(parser)

    parser = add_command(add_parser, "hours", _hours)
    parser.add_argument(
        "--hours", required=True, help="the branches' hours as workbooks"
    )
    parser.add_argument(
        "--master", required=True, help="master data as Windows-1251 CSV"
    )
    _add_output_arguments(parser)

    parser = add_command(add_parser, "query", _query)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    parser.add_argument(
        "--folder", required=True, help="a store, or a folder of Parquet extracts"
    )
    parser.add_argument(
        "--set", type=assignment, nargs="+", default=[], metavar="PARAMETER=VALUE"
    )
    parser.add_argument(
        "--out", help="a new folder; without it the first rows are shown"
    )
    parser.add_argument("--format", choices=FORMATS, default="parquet")


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="a new folder")
    parser.add_argument("--format", choices=FORMATS, default="csv")


def _directory(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the branch list with master data and publish the directory."""
    publish_directory(
        inputs.read_branch_list(spark, options.list, options.list_sheet),
        inputs.read_master(spark, options.master),
        inputs.read_divisions(spark, options.divisions),
        options.out,
        options.format,
        options.settings,
    )


def _schedule(spark: SparkSession, options: Namespace) -> None:
    """Publish each region's holiday duty schedule."""
    publish_schedule(
        inputs.read_hours(spark, options.hours),
        inputs.read_divisions(spark, options.divisions),
        options.out,
        options.with_premium,
        options.with_corporate,
        options.format,
        options.settings,
    )


def _hours(spark: SparkSession, options: Namespace) -> None:
    """Enrich each branch's open days with master data."""
    hours_df = inputs.read_hours_workbooks(spark, options.hours)
    master_df = inputs.read_master_csv(spark, options.master)
    export_report(enrich_hours(hours_df, master_df), options.out, options.format)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a store or a directory of extracts."""
    query = QUERIES[options.name]
    params = {
        name: _parse_query_parameter(query, name, text) for name, text in options.set
    }
    if "settings" in get_type_hints(query):
        params["settings"] = options.settings
    result_df = query(spark, options.folder, **params)
    if options.out:
        export_report(result_df, options.out, options.format)
    else:
        show(result_df)


def _parse_query_parameter(query: Callable, param_name: str, text: str) -> object:
    hint = get_type_hints(query).get(param_name)
    if hint is None:
        raise SystemExit(f"{query.__name__} has no parameter {param_name!r}")
    value_type, *_ = get_args(hint) or [hint]
    parse = date.fromisoformat if value_type is date else value_type
    return (
        list(map(parse, text.split(",")))
        if get_origin(hint) is Sequence
        else parse(text)
    )
