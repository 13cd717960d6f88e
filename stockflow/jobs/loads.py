"""Load new requests, deliveries and sales into the store."""

import logging
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.functions.dates import date_literal
from stockflow.functions.text import is_non_empty
from stockflow.operators.ranking import last_per_key
from stockflow.plans import intake, sales
from stockflow.scratch import cached
from stockflow.session import run_concurrently
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from stockflow.sources.tables import Table

# Quarantine tables for raw rows that cannot be loaded because they have no id.
REJECTED_TICKETS = Layout("rejected_tickets", schemas.TICKET_EXPORT)
REJECTED_AUTO_ROWS = Layout("rejected_auto_rows", schemas.AUTO_SHEET)
REJECTED_URGENT_ROWS = Layout("rejected_urgent_rows", schemas.URGENT_SHEET)

# A DataFrame of warehouse operations, or a function that fetches them from a given start date.
OperationsSource = DataFrame | Callable[[date], DataFrame]

logger = logging.getLogger(__name__)


def load_requests(
    store: Store,
    tickets: DataFrame,
    since: date | datetime | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert the latest version of each exported ticket into the requests table by id.

    ``since`` is the earliest registration time to load. Rows without an id are quarantined.
    """
    with cached(tickets):
        set_aside(tickets, store.table(REJECTED_TICKETS))
        requests = intake.parse_tickets(tickets, since, settings).drop("reason", "tb")
        store.requests.upsert(intake.get_latest_versions(requests), ["id"])


def load_deliveries(
    store: Store,
    auto_sheet: DataFrame | None = None,
    urgent_sheet: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert the latest version of each delivery from one or both sheets.

    Both sheets are written in one atomic commit. If an id appears in both, the courier's row
    (``urgent_sheet``) takes precedence. Load requests first, as they supply the branch for
    courier rows.
    """
    if auto_sheet is None and urgent_sheet is None:
        raise ValueError("Give the automatic sheet, the courier's report or both")
    cleaned_dfs, quarantine_jobs = [], []
    if auto_sheet is not None:
        quarantine_jobs.append(
            partial(set_aside, auto_sheet, store.table(REJECTED_AUTO_ROWS))
        )
        cleaned_dfs.append(intake.clean_auto_deliveries(auto_sheet, settings))
    if urgent_sheet is not None:
        quarantine_jobs.append(
            partial(set_aside, urgent_sheet, store.table(REJECTED_URGENT_ROWS))
        )
        requests = store.requests.read_near(urgent_sheet.select("id"))
        cleaned_dfs.append(
            intake.clean_urgent_deliveries(urgent_sheet, requests, settings)
        )
    run_concurrently(store.spark, *quarantine_jobs)
    deliveries = reduce(DataFrame.unionByName, cleaned_dfs).filter(
        F.col("id").isNotNull()
    )
    store.deliveries.upsert(
        last_per_key(deliveries, ["id"], ["delivery_type", "row_no"]), ["id"]
    )


def refresh_sales(
    store: Store,
    operations: OperationsSource,
    start: date | None = None,
    run: str = "",
    settings: Settings = DEFAULTS,
) -> date:
    """Overwrite sales from ``start`` onward with warehouse data and return the start date used.

    ``start`` defaults to a lookback from the latest stored sale to catch late-arriving rows, or to
    the start of history if the table is empty. That default shifts after a write, so a retry with
    the same ``run`` label reuses the start date recorded by the first attempt.
    """
    metadata = store.sales.notes()
    if start is None and run and metadata.get("run") == run:
        start = date.fromisoformat(metadata["reload_start"])
    start = start or sales.reload_start(store.sales.latest_date(), settings)
    operations_df = (
        operations if isinstance(operations, DataFrame) else operations(start)
    )
    batch = sales.build_sales_batch(operations_df, start, settings)
    store.sales.replace_since(
        start, batch, {"run": run, "reload_start": start.isoformat()}
    )
    return start


def replay_sales_refreshes(
    store: Store,
    operations: DataFrame,
    run_dates: Iterable[date],
    settings: Settings = DEFAULTS,
) -> dict[date, date]:
    """Replay the sales refresh for past run dates and return each run's reload start date.

    Each run sees only operations whose booking month started on or before its run date.
    """
    start_dates = {}
    for run_date in run_dates:
        booked = operations.filter(F.col("date_month") <= date_literal(run_date))
        start_dates[run_date] = refresh_sales(
            store, booked, run=str(run_date), settings=settings
        )
        logger.info(
            "The run of %s reloaded sales from %s", run_date, start_dates[run_date]
        )
    return start_dates


def set_aside(raw: DataFrame, rejected: Table) -> int:
    """Quarantine raw rows without an id for manual review and return the number of new rows."""
    return rejected.append(
        raw.filter(~is_non_empty(F.col("id"))).subtract(rejected.read())
    )
