"""Streaming writers for requests."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockflow.jobs.loads import REJECTED_TICKETS, set_aside
from stockflow.operators.series import number_runs
from stockflow.plans import intake
from stockflow.plans.requests import is_urgent
from stockflow.schemas import LOCAL_TIME, LONG, TEXT, columns
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from stockflow.streaming.runner import (
    build_checkpointed_writer,
    replace_rows_idempotently,
    upsert_changes,
)

# Single-request runs are stored too, since a new or late-arriving request can make them a burst.
REQUEST_RUNS = Layout(
    "request_runs",
    columns(
        vsp=TEXT, first_dttm=LOCAL_TIME, last_dttm=LOCAL_TIME, requests=LONG, cards=LONG
    ),
    "last_dttm",
    daily=True,
)


def request_upserts(
    tickets: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that upserts incoming ticket exports into the requests table.

    Each ticket's latest version is kept in streaming state, so a late-arriving older export
    cannot overwrite a newer one.
    """
    requests = intake.parse_tickets(tickets, settings=settings).drop("reason", "tb")
    return upsert_changes(
        intake.get_latest_versions(requests), store, store.requests.layout, ["id"]
    )


def rejected_tickets(tickets: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that quarantines rows without an id in the same table as batch loads."""
    rejected_table = store.table(REJECTED_TICKETS)
    writer = build_checkpointed_writer(tickets, store, REJECTED_TICKETS.name)
    return writer.foreachBatch(lambda batch_df, _: set_aside(batch_df, rejected_table))


def build_request_runs_writer(
    requests: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that sessionizes urgent requests per branch, with the repeat period as gap.

    Without a watermark, Spark's session window would emit every session in every batch. Instead,
    each batch is merged with the stored runs it could extend, and a late request can merge two
    runs. Partitions older than the batch's earliest request minus the gap are not read.
    """
    urgent_df = requests.filter(
        is_urgent() & F.col("vsp").isNotNull() & F.col("dttm").isNotNull()
    )
    single_request_runs = urgent_df.select(
        "vsp", "dttm", "dttm", F.lit(1), "order_count"
    )
    runs_table = store.table(REQUEST_RUNS)
    gap = F.make_dt_interval(F.lit(settings.repeat_days))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_by_branch = batch_df.groupBy("vsp").agg(
            F.min("first_dttm").alias("earliest")
        )
        (start_date,) = batch_df.agg(F.to_date(F.min("first_dttm") - gap)).first()
        is_candidate = F.col("last_dttm") + gap >= F.col("earliest")
        recent_runs = runs_table.read_between(start_date or date.max)
        candidate_runs = (
            recent_runs.join(earliest_by_branch, "vsp")
            .filter(is_candidate)
            .drop("earliest")
        )
        merged_runs = _merge_runs(candidate_runs.unionByName(batch_df), gap)
        replace_rows_idempotently(
            runs_table, candidate_runs, merged_runs, ["vsp", "last_dttm"], batch_id
        )

    new_runs = single_request_runs.toDF(*REQUEST_RUNS.schema.names)
    return build_checkpointed_writer(new_runs, store, REQUEST_RUNS.name).foreachBatch(
        merge_batch
    )


def read_bursts(store: Store) -> DataFrame:
    """Return the stored runs with at least two requests."""
    return store.table(REQUEST_RUNS).read().filter(F.col("requests") >= 2)


def _merge_runs(runs: DataFrame, gap: Column) -> DataFrame:
    # Runs starting on the same day always merge, so the window needs one row per branch and day.
    daily_runs = _aggregate_runs(
        runs.groupBy("vsp", F.to_date("first_dttm").alias("dt"))
    )
    preceding_window = (
        Window.partitionBy("vsp")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    session_end = F.max("last_dttm").over(preceding_window) + gap
    numbered_runs = number_runs(
        daily_runs, ["vsp"], ["dt"], F.col("first_dttm") > session_end, "run"
    )
    return _aggregate_runs(numbered_runs.groupBy("vsp", "run"))


def _aggregate_runs(grouped_runs: GroupedData) -> DataFrame:
    return grouped_runs.agg(
        F.min("first_dttm").alias("first_dttm"),
        F.max("last_dttm").alias("last_dttm"),
        F.sum("requests").alias("requests"),
        F.sum("cards").alias("cards"),
    )
