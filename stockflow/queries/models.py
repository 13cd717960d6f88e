"""Models trained on the stored history and evaluated on its most recent period.

Pass a new ``model_folder`` to persist a model with its scores and metrics. Otherwise they are
deleted when the application exits.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockflow.models import demand, fulfilment, lead_time, segments, topics
from stockflow.queries.report_dates import LAST_LOAD, YEAR_START
from stockflow.scratch import create_scratch_folder
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts

# The latest cutoff that leaves a full period of stored sales to evaluate the forecast against.
_LATEST_CUTOFF = LAST_LOAD - timedelta(days=demand.PERIOD_DAYS)


def demand_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = _LATEST_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Return each branch's two-week sales forecast with actual and prior-period sales."""
    sales_df = Extracts(spark, folder).sales
    return demand.forecast_demand(
        sales_df, cutoff, model_folder or create_scratch_folder(spark, "model")
    )


def fulfilment_model(
    spark: SparkSession,
    folder: str,
    split: date = YEAR_START,
    model_folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the fulfilment probability and actual outcome for each recent urgent request."""
    history = Extracts(spark, folder).history
    model_path = model_folder or create_scratch_folder(spark, "model")
    return fulfilment.rank_requests(history, split, model_path, settings)


def lead_time_model(
    spark: SparkSession,
    folder: str,
    split: date = YEAR_START,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the predicted and actual lead time in days for each recent delivery."""
    extracts = Extracts(spark, folder)
    model_path = model_folder or create_scratch_folder(spark, "model")
    return lead_time.predict_lead_times(
        extracts.requests, extracts.deliveries, split, model_path
    )


def branch_segments(
    spark: SparkSession, folder: str, count: int = 4, model_folder: str | None = None
) -> DataFrame:
    """Cluster branches by their day-of-week sales pattern."""
    sales_df = Extracts(spark, folder).sales
    return segments.segment_branches(
        sales_df, model_folder or create_scratch_folder(spark, "model"), count
    )


def request_reason_topics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract topics from the reasons given in urgent tickets and count them per region."""
    return topics.extract_reason_topics(
        Extracts(spark, folder).tickets, settings=settings
    )
