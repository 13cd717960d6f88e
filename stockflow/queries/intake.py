"""Queries that clean and validate the next load's inputs without storing them."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.screening import quarantine_inputs
from stockflow.plans import intake
from stockflow.scratch import create_scratch_folder
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts


def ticket_fields(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the six labelled fields from each ticket's free text."""
    return intake.extract_ticket_fields(Extracts(spark, folder).tickets, settings)


def parse_tickets(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each exported ticket into a typed request with a canonical branch key."""
    return intake.parse_tickets(Extracts(spark, folder).tickets, settings=settings)


def clean_auto_deliveries(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the automatic-replenishment sheet to typed deliveries with quantities in cards."""
    return intake.clean_auto_deliveries(Extracts(spark, folder).auto_sheet, settings)


def clean_urgent_deliveries(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the courier report to typed deliveries, taking each branch from its request."""
    extracts = Extracts(spark, folder)
    return intake.clean_urgent_deliveries(
        extracts.urgent_sheet, extracts.requests, settings
    )


def input_quality_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report all data quality issues in the ticket export and the two delivery sheets."""
    extracts = Extracts(spark, folder)
    quarantine = create_scratch_folder(spark, "quarantine")
    return quarantine_inputs(
        extracts.tickets,
        extracts.auto_sheet,
        extracts.urgent_sheet,
        extracts.requests,
        quarantine,
        settings,
    )
