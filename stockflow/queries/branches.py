"""Queries on the branch list, master data and opening hours."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans import directory, links, schedule
from stockflow.queries.report_dates import DUTY_DAY
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts


def branch_list_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the key, division and last committee note date for each listed or planned branch."""
    normalized_df = directory.normalize_branch_list(
        Extracts(spark, folder).branch_list, settings
    )
    return normalized_df.select("urf_code", "vsp_mod", "gosb", "kun", "dt_kun")


def master_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return master data with canonical keys and a concatenated street address."""
    return directory.master_addresses(Extracts(spark, folder).master)


def address_check(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each branch's legal address contains its town and house number."""
    addresses_df = Extracts(spark, folder).master.select(
        "vsp_code", "ul_address", "city", "house"
    )
    return directory.with_address_match_flag(addresses_df, settings)


def directory_conflicts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find missing, duplicate or mismatched branches in the branch list and master data."""
    extracts = Extracts(spark, folder)
    return directory.directory_conflicts(
        extracts.branch_list, extracts.master, settings
    )


def branch_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group branch keys linked by shared departments to find typos, renumberings and mergers."""
    return links.branch_identity_groups(Extracts(spark, folder).requests)


def match_request_addresses(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match requests with a missing or unknown key to branches by free-text address."""
    extracts = Extracts(spark, folder)
    return links.match_request_addresses(extracts.requests, extracts.master, threshold)


def schedule_caption(spark: SparkSession, folder: str) -> DataFrame:
    """Format the date range covered by the opening hours as a caption."""
    return schedule.schedule_caption(Extracts(spark, folder).hours)


def full_duty_schedule(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the numbered regional schedule for all offices, including premium and corporate."""
    extracts = Extracts(spark, folder)
    return schedule.duty_schedule(
        extracts.hours,
        extracts.divisions,
        with_premium=True,
        with_corporate=True,
        settings=settings,
    )


def opening_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of open branches and their opening minutes per division and day."""
    return schedule.opening_minutes(Extracts(spark, folder).hours)


def towns_without_duty(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the towns and dates with no branch open to standard retail customers."""
    return schedule.towns_without_duty(Extracts(spark, folder).hours, settings)


def operations_on_closed_days(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find operations booked on days when the published hours show the branch as closed."""
    extracts = Extracts(spark, folder)
    return schedule.operations_on_closed_days(
        extracts.operations, extracts.hours, settings
    )


def nearest_duty_branch(
    spark: SparkSession, folder: str, day: date = DUTY_DAY
) -> DataFrame:
    """Find the first open branch in each branch's nearest-neighbour chain to refer customers to."""
    extracts = Extracts(spark, folder)
    return links.nearest_duty_branch(extracts.master, extracts.hours, day)
