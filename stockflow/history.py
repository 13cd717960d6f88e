"""The three input tables for all stock computations."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.aggregates import aggregate_in_shards
from stockflow.scratch import materialize, row_count
from stockflow.session import task_count_for_rows


@dataclass(frozen=True)
class History:
    """Historical branch requests, deliveries and sales."""

    requests: DataFrame
    deliveries: DataFrame
    sales: DataFrame

    def by_day(self, sales_row_count: int | None = None) -> History:
        """Return a copy with sales aggregated by branch and day, then materialized.

        The ledger and review only need daily totals, so they can share one scan of the largest
        table. Pass ``sales_row_count`` to skip the count used to choose the number of tasks.
        """
        sales_row_count = (
            row_count(self.sales) if sales_row_count is None else sales_row_count
        )
        num_tasks = task_count_for_rows(self.sales.sparkSession, sales_row_count)
        units_sold = F.sum("expense_cnt").alias("expense_cnt")
        daily_sales = aggregate_in_shards(
            self.sales, ["vsp", "dt"], [units_sold], num_tasks
        )
        return replace(self, sales=materialize(daily_sales))

    def size(self) -> int:
        """Return the total row count of the three tables."""
        return sum(map(row_count, (self.requests, self.deliveries, self.sales)))

    def activity(self) -> DataFrame:
        """Return the union of the three tables as ``(table_name, vsp, dt, cards)``."""
        return (
            to_activity_schema(self.requests, "requests", "dttm", "order_count")
            .unionByName(
                to_activity_schema(self.deliveries, "deliveries", "dt", "delivery_cnt")
            )
            .unionByName(to_activity_schema(self.sales, "sales", "dt", "expense_cnt"))
        )


def to_activity_schema(
    df: DataFrame, table_name: str, date_col: str, cards_col: str
) -> DataFrame:
    """Project a table onto the ``History.activity`` schema."""
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        "vsp",
        f"to_date({date_col}) AS dt",
        f"{cards_col} AS cards",
    )
