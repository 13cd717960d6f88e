"""Publish user-facing reports.

Each report is computed once, written sorted to a new folder, and returned for reuse. The returned
rows are the only data a job leaves in the scratch folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.history import History
from stockflow.plans.audits import audit_deliveries
from stockflow.plans.directory import build_branch_directory
from stockflow.plans.ledger import Ledger
from stockflow.plans.review import review_requests
from stockflow.plans.schedule import duty_schedule
from stockflow.scratch import cached, materialize, run_and_materialize
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.reports import GroupedReport, export_report


def publish_review(
    history: History,
    ledger: Ledger,
    as_of: date,
    folder: str,
    file_format: str = "csv",
    settings: Settings = DEFAULTS,
    archive_path: str | None = None,
) -> DataFrame:
    """Review the open urgent requests against a ledger and export the review.

    Set ``archive_path`` to a new folder to store the returned rows there permanently as Parquet.
    """
    build_review = partial(review_requests, history, ledger, as_of, settings=settings)
    review = run_and_materialize(
        history.requests.sparkSession, build_review, archive_path
    )
    export_report(review.orderBy("vsp", "dttm", "id"), folder, file_format)
    return review


def publish_delivery_audit(
    tickets: DataFrame,
    auto_sheet: DataFrame,
    urgent_sheet: DataFrame,
    requests: DataFrame,
    folder: str,
    file_format: str = "csv",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check both delivery reports against the requests and export the audit, sorted by finding."""
    audit = materialize(
        audit_deliveries(tickets, auto_sheet, urgent_sheet, requests, settings)
    )
    export_report(audit.orderBy("finding", "vsp", "id"), folder, file_format)
    return audit


def publish_directory(
    branch_list: DataFrame,
    master_data: DataFrame,
    divisions: DataFrame,
    folder: str,
    file_format: str = "csv",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the branch list with master data and export the directory."""
    directory = materialize(
        build_branch_directory(branch_list, master_data, divisions, settings)
    )
    # Salt the sort with the partition id so that a skewed key can be split across partitions.
    sorted_df = directory.orderBy(
        "tb_name", "gosb_name", "vsp_mod", F.spark_partition_id()
    )
    export_report(sorted_df, folder, file_format)
    return directory


def publish_schedule(
    hours: DataFrame,
    divisions: DataFrame,
    folder: str,
    with_premium: bool = False,
    with_corporate: bool = False,
    file_format: str = "csv",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each region's numbered and captioned duty schedule to ``folder/tb_code=CODE``."""
    with cached(hours):
        build_schedule = partial(
            duty_schedule, hours, divisions, with_premium, with_corporate, settings
        )
        schedule = run_and_materialize(hours.sparkSession, build_schedule)
    report = GroupedReport(
        "tb_code", "row_num", "caption", ["fa_metro"], settings.metro_regions
    )
    report.export(schedule, folder, file_format)
    return schedule
