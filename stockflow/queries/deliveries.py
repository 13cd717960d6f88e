"""Queries on stored deliveries."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans import deliveries
from stockflow.sources.extracts import Extracts


def latest_deliveries(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Return each branch's latest deliveries with its lifetime total."""
    return deliveries.latest_deliveries(Extracts(spark, folder).deliveries, count)


def merged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate same-day deliveries, which the ledger counts only once."""
    return deliveries.merged_deliveries(Extracts(spark, folder).deliveries)


def delivery_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return fulfilled request counts and lead times per division."""
    extracts = Extracts(spark, folder)
    return deliveries.lead_times(extracts.requests, extracts.deliveries)


def delivery_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date each delivery sold out, using FIFO allocation."""
    extracts = Extracts(spark, folder)
    return deliveries.sell_through(extracts.deliveries, extracts.sales)
