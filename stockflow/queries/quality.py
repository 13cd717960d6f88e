"""Data quality reports on the stored tables and on branch codes across all sources."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans import quality
from stockflow.queries.report_dates import LAST_LOAD
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts


def activity_summary(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD
) -> DataFrame:
    """Summarize this and last month's requests and deliveries, with each table's latest date."""
    prev_month_start = (as_of - timedelta(as_of.day)).replace(day=1)
    return quality.activity_summary(
        Extracts(spark, folder).recent_history(prev_month_start), as_of
    )


def source_freshness(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored table's latest date and the start date of the next sales reload."""
    return quality.source_freshness(Extracts(spark, folder).history, settings)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, branch count, latest date and card total for each stored table."""
    extracts = Extracts(spark, folder)
    return quality.control_totals(extracts.history, extracts.balances)


def unknown_branches(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find branch keys that have activity but are missing from the branch list or master data."""
    extracts = Extracts(spark, folder)
    return quality.unknown_branches(
        extracts.history, extracts.branch_list, extracts.master, settings
    )


def branch_code_crosswalk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map every branch code variant in the six sources to its canonical key."""
    extracts = Extracts(spark, folder)
    activity_dfs = extracts.tickets, extracts.auto_sheet, extracts.operations
    reference_dfs = extracts.branch_list, extracts.master, extracts.hours
    return quality.branch_code_crosswalk(*activity_dfs, *reference_dfs, settings)
