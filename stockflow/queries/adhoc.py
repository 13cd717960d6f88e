"""Ad hoc analyst SQL: a query preview and bulk DML run against sandbox copies of tables."""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.jobs import adhoc
from stockflow.queries.report_dates import YEAR_START
from stockflow.sources.extracts import Extracts
from stockflow.sources.store import Store


def sql_preview(
    spark: SparkSession, folder: str, since: date = YEAR_START
) -> DataFrame:
    """Preview a saved query for the branches whose sales most exceed their deliveries."""
    extracts = Extracts(spark, folder)
    tables = {"sales": extracts.sales, "deliveries": extracts.deliveries}
    statement = _read_saved_sql("sales_beyond_deliveries")
    return adhoc.preview(adhoc.select(spark, statement, tables, {"since": since}))


def sql_insert_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries after inserting a planned one for each open urgent request with none."""
    extracts = Extracts(spark, folder)
    deliveries = Store.sandbox(spark, deliveries=extracts.deliveries).deliveries
    tables = {"requests": extracts.requests, "deliveries": deliveries.read()}
    inserted = deliveries.append(
        adhoc.select(spark, _read_saved_sql("planned_deliveries"), tables)
    )
    return _with_counts(deliveries.read(), affected=inserted)


def sql_update_requests(
    spark: SparkSession,
    folder: str,
    where: str = "startswith(vsp, '0029')",
    column: str = "vsp",
    value: str = "'8647' || substr(vsp, 5)",
) -> DataFrame:
    """Return requests after a bulk update. The default maps a retired division to its successor."""
    requests = Store.sandbox(spark, requests=Extracts(spark, folder).requests).requests
    updated = requests.update(F.expr(where), {column: F.expr(value)})
    return _with_counts(requests.read(), affected=updated)


def sql_delete_sales(
    spark: SparkSession,
    folder: str,
    where: str = "dt < DATE '2019-09-15' OR expense_cnt = 0",
) -> DataFrame:
    """Summarize deleted and retained sales per month. The default purges old and zero sales."""
    sales = Store.sandbox(spark, sales=Extracts(spark, folder).sales).sales
    return adhoc.purge_sales(sales, where)


def sql_reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries after reconciling them against requests.

    Delete deliveries with no request, fill missing branches from the request, and insert a delivery
    for each fulfilled request that has none. Every row includes the three affected-row counts.
    """
    extracts = Extracts(spark, folder)
    store = Store.sandbox(
        spark, requests=extracts.requests, deliveries=extracts.deliveries
    )
    console = adhoc.SqlConsole(store)
    matching_request = "FROM requests WHERE requests.id = deliveries.id"
    branch_subquery = f"(SELECT max(vsp) {matching_request})"
    counts = {
        "deleted_rows": console.delete(
            "deliveries", f"NOT EXISTS (SELECT 1 {matching_request})"
        ),
        "updated_rows": console.update(
            "deliveries",
            f"vsp IS NULL AND {branch_subquery} IS NOT NULL",
            {"vsp": branch_subquery},
        ),
        "inserted_rows": console.insert(
            "deliveries", _read_saved_sql("missing_deliveries")
        ),
    }
    return _with_counts(store.deliveries.read(), **counts)


def _read_saved_sql(name: str) -> str:
    return (files(__package__) / "saved" / f"{name}.sql").read_text(encoding="utf-8")


def _with_counts(rows: DataFrame, **counts: int) -> DataFrame:
    return rows.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in counts.items()}
    )
