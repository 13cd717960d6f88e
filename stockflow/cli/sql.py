"""Commands that run ad hoc SQL against the stored tables."""

from argparse import ArgumentParser, Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from stockflow.cli.options import AddParser, assignment, show, add_store_command
from stockflow.jobs import adhoc
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store


def add_commands(add_parser: AddParser) -> None:
    _add_statement_arguments(add_store_command(add_parser, "select", _run_select))

    parser = add_store_command(add_parser, "create", _run_create)
    parser.add_argument("table")
    partitioning = parser.add_mutually_exclusive_group()
    partitioning.add_argument(
        "--by-month-of", metavar="COLUMN", help="the date that splits the table"
    )
    partitioning.add_argument("--by-day-of", metavar="COLUMN")
    _add_statement_arguments(parser)

    parser = add_store_command(add_parser, "insert", _run_insert)
    parser.add_argument("table")
    _add_statement_arguments(parser)

    parser = add_store_command(add_parser, "update", _run_update)
    parser.add_argument("table")
    parser.add_argument(
        "--set", type=assignment, nargs="+", required=True, metavar="COLUMN=SQL"
    )
    parser.add_argument("--where", required=True, metavar="SQL")

    parser = add_store_command(add_parser, "delete", _run_delete)
    parser.add_argument("table")
    parser.add_argument("--where", required=True, metavar="SQL")

    parser = add_store_command(add_parser, "add-column", _run_add_column)
    parser.add_argument("table")
    parser.add_argument("column")
    parser.add_argument("type", help="a Spark SQL type")


def _add_statement_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sql", help="a SELECT or VALUES statement")
    source_group.add_argument("--file", type=Path, help="a file that holds one")
    parser.add_argument(
        "--values", type=assignment, nargs="+", default=[], metavar="NAME=VALUE"
    )


def _run_select(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a query."""
    show(adhoc.preview(_execute_query(spark, options)))


def _run_create(spark: SparkSession, options: Namespace) -> None:
    """Create or replace a table from a query result."""
    df = _execute_query(spark, options)
    partition_col = options.by_day_of or options.by_month_of
    layout = Layout(
        options.table, df.schema, partition_col, daily=bool(options.by_day_of)
    )
    Store(spark, options.store).table(layout).create(df)
    print(f"Created {options.table}")


def _run_insert(spark: SparkSession, options: Namespace) -> None:
    """Append a query result to a table, matching columns by name. Missing columns are null."""
    statement = _read_statement(options)
    params = dict(options.values)
    print(
        f"Rows inserted: {_open_console(spark, options).insert(options.table, statement, params)}"
    )


def _run_update(spark: SparkSession, options: Namespace) -> None:
    """Update rows matching a predicate, which may reference any stored table."""
    count = _open_console(spark, options).update(
        options.table, options.where, dict(options.set)
    )
    print(f"Rows updated: {count}")


def _run_delete(spark: SparkSession, options: Namespace) -> None:
    """Delete rows matching a predicate, which may reference any stored table."""
    print(
        f"Rows deleted: {_open_console(spark, options).delete(options.table, options.where)}"
    )


def _run_add_column(spark: SparkSession, options: Namespace) -> None:
    """Add a nullable column to a table."""
    table = _open_console(spark, options).store.tables()[options.table]
    table.add_column(options.column, DataType.fromDDL(options.type))


def _read_statement(options: Namespace) -> str:
    return options.sql or options.file.read_text(encoding="utf-8")


def _execute_query(spark: SparkSession, options: Namespace) -> DataFrame:
    console = adhoc.SqlConsole(Store(spark, options.store))
    return console.select(_read_statement(options), dict(options.values))


def _open_console(spark: SparkSession, options: Namespace) -> adhoc.SqlConsole:
    """Check that the target table exists and return a SQL console for the store."""
    store = Store(spark, options.store)
    if options.table not in (table_names := sorted(store.tables())):
        raise SystemExit(f"There is no table {options.table!r} among {table_names}")
    return adhoc.SqlConsole(store)
