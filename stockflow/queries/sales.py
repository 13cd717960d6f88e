"""Queries that load card sales from warehouse operations and report on them."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs import loads
from stockflow.plans import audits, estimates, sales, sales_reports
from stockflow.queries.report_dates import MONTH_ENDS
from stockflow.scratch import materialize
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts
from stockflow.sources.store import Store


def refresh_sales(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the sales table after reloading its most recent days from warehouse operations."""
    extracts = Extracts(spark, folder)
    store = Store.sandbox(spark, sales=extracts.sales)
    loads.refresh_sales(store, extracts.operations, start, settings=settings)
    return store.sales.read()


def initial_sales_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly control totals after an initial load of the sales table."""
    store = Store.sandbox(spark)
    loads.refresh_sales(store, Extracts(spark, folder).operations, settings=settings)
    return sales.monthly_control_totals(store.sales.read())


def sales_reload_changes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the branch-date pairs that the next sales reload will insert, delete or update."""
    extracts = Extracts(spark, folder)
    return sales.reload_changes(extracts.sales, extracts.operations, settings)


def missed_late_sales(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[date] = MONTH_ENDS,
    reload_days: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return late-arriving sales missed by successive refreshes, per branch and month.

    Pass ``reload_days`` to override the setting and find the lookback window a reload needs.
    Each run's start date is logged.
    """
    if reload_days is not None:
        settings = replace(settings, reload_days=reload_days)
    store = Store.sandbox(spark)
    operations_df = Extracts(spark, folder).operations
    loads.replay_sales_refreshes(store, operations_df, run_dates, settings)
    return audits.reconcile_sales(store.sales.read(), operations_df, settings)


def sales_by_employee(
    spark: SparkSession,
    folder: str,
    first_month: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate cards sold by day, named employee, branch code and position."""
    return sales.sales_by_employee(
        Extracts(spark, folder).operations, first_month, settings
    )


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly card and seller counts by branch, division, region and network."""
    extracts = Extracts(spark, folder)
    return sales_reports.sales_rollup(extracts.sales, extracts.divisions)


def top_sellers(spark: SparkSession, folder: str, places: int = 3) -> DataFrame:
    """Return the top sellers per division and month."""
    return sales_reports.top_sellers(Extracts(spark, folder).sales, places)


def sales_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a branch's sales far exceed its trailing four-week baseline."""
    return sales_reports.sales_spikes(Extracts(spark, folder).sales)


def employee_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each employee's branch assignments and transfer dates from their sales."""
    return sales_reports.employee_postings(Extracts(spark, folder).sales)


def approx_active_sellers(
    spark: SparkSession, folder: str, sketch_folder: str | None = None
) -> DataFrame:
    """Estimate distinct sellers by division and month by merging materialized sketches.

    Pass a new ``sketch_folder`` to persist the sketches for merging with those of later runs.
    """
    sketches_df = estimates.seller_sketches(Extracts(spark, folder).sales)
    return estimates.estimate_active_sellers(materialize(sketches_df, sketch_folder))


def approx_daily_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles for typical and peak daily branch sales in each division."""
    return estimates.estimate_daily_sales_quantiles(Extracts(spark, folder).sales)


def approx_busiest_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent branch-product pairs in warehouse operations."""
    return estimates.find_busiest_branches(Extracts(spark, folder).operations)
