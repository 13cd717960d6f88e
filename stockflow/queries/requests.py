"""The review of open requests and other request queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.publishing import publish_review
from stockflow.plans import links, requests, review
from stockflow.plans.ledger import build_ledger
from stockflow.queries.report_dates import LAST_LOAD, YEAR_START
from stockflow.scratch import create_scratch_folder
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts


def review_requests(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD,
    checkpoint: date = YEAR_START,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return open urgent requests with their history, computed stock and review flags."""
    extracts = Extracts(spark, folder)
    history = extracts.history.by_day()
    ledger = build_ledger(
        history, checkpoint, balances=extracts.balances, settings=settings
    )
    report_path = f"{create_scratch_folder(spark, 'report')}/review"
    return publish_review(history, ledger, as_of, report_path, settings=settings)


def review_as_filed(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a point-in-time review using only the request, delivery and stock before each request."""
    history = Extracts(spark, folder).history.by_day()
    # Avoid the default end date (the last complete day), because it shifts as later rows arrive.
    ledger = build_ledger(history, end=date.max, settings=settings)
    return review.review_as_filed(history, ledger, as_of, settings)


def open_requests(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return open requests of both types with a related request, the latest delivery and sales."""
    return review.open_requests(Extracts(spark, folder).history, as_of, settings)


def review_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count past urgent requests that would have been flagged, and those fulfilled anyway."""
    history = Extracts(spark, folder).history
    return review.review_backtest(
        history, build_ledger(history, settings=settings), settings
    )


def previous_request(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each request to the previous recent request from the same branch or department."""
    requests_df = Extracts(spark, folder).requests
    return requests_df.select("id").join(
        requests.previous_requests(requests_df, settings), "id", "left"
    )


def stock_before_request(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each request's reported stock with computed stock on the day before it was filed."""
    history = Extracts(spark, folder).history
    return requests.stock_before_request(
        history.requests, build_ledger(history, settings=settings)
    )


def sales_before_request(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Return each request with its branch's sales and deliveries over the preceding ``days``."""
    history = Extracts(spark, folder).history
    requests_df = history.requests.select("id", "vsp", "dttm", "order_count")
    turnover_df = requests.with_recent_turnover(requests_df, history, days)
    return turnover_df.select(
        "id", "vsp", "order_count", "sold", "selling_days", "delivered"
    )


def request_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's status history across successive exports."""
    return requests.status_history(Extracts(spark, folder).tickets)


def request_backlog(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the count and age of open requests per region."""
    extracts = Extracts(spark, folder)
    return requests.summarize_backlog(
        extracts.requests, extracts.divisions, as_of, settings
    )


def repeat_request_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster urgent requests by applying the repeat rule transitively."""
    return links.repeat_request_clusters(Extracts(spark, folder).requests, settings)


def audit_sample(
    spark: SparkSession,
    folder: str,
    per_division: int = 20,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a reproducible random sample of closed urgent requests, stratified by division."""
    return requests.audit_sample(
        Extracts(spark, folder).requests, per_division, seed, settings
    )
