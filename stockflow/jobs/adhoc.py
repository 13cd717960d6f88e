"""Ad hoc SQL over the stored tables.

Statements use Spark SQL. ``:name`` parameters are bound rather than interpolated, which prevents
SQL injection through their values.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.dates import month_start
from stockflow.functions.quantities import sum_or_zero
from stockflow.sources.store import Store
from stockflow.sources.tables import Table

PREVIEW_ROWS = 200

_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_QUOTED = r"""'(?:\\.|[^'\\])*+'|"(?:\\.|[^"\\])*+"|`[^`]*+`"""
# Match quoted text and comments only to skip any semicolons inside them.
_TRAILING_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?=(?:[\s;]|{_COMMENT})*+\Z)", re.DOTALL
)


@dataclass(frozen=True)
class SqlConsole:
    """Runs SQL against a store. Statements can read the latest version of any table by name.

    Writes return the number of affected rows. A failed write leaves the table unchanged.
    """

    store: Store

    def select(
        self, statement: str, values: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a query, using its date filters to prune the partitions listed for each table."""
        run_query = partial(select, self.store.spark, statement, values=values)
        tables = self.store.tables()
        full_dfs = {name: table.read() for name, table in tables.items()}

        def read_pruned(name: str) -> DataFrame:
            return tables[name].read_for(lambda df: run_query(full_dfs | {name: df}))

        try:
            return run_query(
                full_dfs
                | {
                    name: read_pruned(name)
                    for name in tables
                    if name in statement.lower()
                }
            )
        finally:
            _register_temp_views(full_dfs)

    def insert(
        self, table: str, statement: str, values: Mapping[str, object] | None = None
    ) -> int:
        """Append a query's result, which may have a subset of the table's columns in any order."""
        return self.store.tables()[table].append(self.select(statement, values))

    def update(self, table: str, condition: str, assignments: Mapping[str, str]) -> int:
        values = {column: F.expr(value) for column, value in assignments.items()}
        return self._name_tables()[table].update(F.expr(condition), values)

    def delete(self, table: str, condition: str) -> int:
        return self._name_tables()[table].delete(F.expr(condition))

    def _name_tables(self) -> dict[str, Table]:
        tables = self.store.tables()
        _register_temp_views({name: table.read() for name, table in tables.items()})
        return tables


def select(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single query over the given tables. Raises on invalid or non-query statements."""
    _register_temp_views(tables)
    query = _TRAILING_SEMICOLON.sub(r"\1", statement)
    # Only queries parse inside parentheses, which blocks commands such as DROP and SET.
    return spark.sql(f"({query}\n)", args=dict(values or {}))


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``row_num`` column."""
    first_rows = df.limit(limit).coalesce(1)
    return first_rows.select(
        (F.monotonically_increasing_id() + 1).alias("row_num"), "*"
    )


def purge_sales(sales: Table, condition: str) -> DataFrame:
    """Delete sales matching a SQL condition and return deleted and retained counts by month."""
    before_delete = sales.read()
    sales.delete(F.expr(condition))
    original = before_delete.select("dt", F.lit(1).alias("was_stored"))
    retained = sales.read().select("dt", F.lit(1).alias("is_kept"), "expense_cnt")
    return (
        original.unionByName(retained, allowMissingColumns=True)
        .groupBy(month_start("dt").alias("month_start"))
        .agg(
            (F.count("was_stored") - F.count("is_kept")).alias("deleted_rows"),
            F.count("is_kept").alias("kept_rows"),
            sum_or_zero("expense_cnt").alias("kept_units"),
        )
    )


def _register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
