"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.adhoc import PREVIEW_ROWS

AddParser = Callable[..., ArgumentParser]


def add_command(
    add_parser: AddParser, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
    parser.set_defaults(run=handler)
    return parser


def add_store_command(
    add_parser: AddParser, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    parser = add_command(add_parser, name, handler)
    parser.add_argument(
        "--store", required=True, help="the folder of the stored tables"
    )
    return parser


def assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name.strip(), value


def show(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)
