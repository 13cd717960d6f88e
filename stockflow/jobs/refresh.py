"""Daily pipeline: load new inputs, save closing stock, and review the open urgent requests."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from stockflow.jobs import loads
from stockflow.jobs.publishing import publish_review
from stockflow.jobs.snapshots import save_closing_stock, load_snapshot
from stockflow.plans.ledger import build_ledger
from stockflow.scratch import scratch_scope
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.store import Store

STEPS = ("requests", "deliveries", "sales", "snapshot", "review")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshInputs:
    """New data since the last run. Only the inputs for the selected steps are required."""

    tickets: DataFrame | None = None
    auto_sheet: DataFrame | None = None
    urgent_sheet: DataFrame | None = None
    operations: loads.OperationsSource | None = None

    def missing_for(self, steps: Collection[str]) -> list[str]:
        """Return the selected load steps that have no input."""
        sources = {
            "requests": [self.tickets],
            "deliveries": [self.auto_sheet, self.urgent_sheet],
            "sales": [self.operations],
        }
        return [
            step
            for step in sources
            if step in steps and all(x is None for x in sources[step])
        ]


@dataclass(frozen=True)
class DateOverrides:
    """Overrides for the earliest ticket date, the sales reload start and the ledger end date."""

    tickets_since: date | datetime | None = None
    reload_start: date | None = None
    ledger_end: date | None = None


@dataclass(frozen=True)
class PublishedReview:
    """The review rows archived under the store's ``reviews`` folder, and the report's location."""

    rows: DataFrame
    folder: str


@scratch_scope()
def refresh(
    store: Store,
    inputs: RefreshInputs,
    as_of: date,
    checkpoint: date | None = None,
    steps: Collection[str] = STEPS,
    file_format: str = "csv",
    settings: Settings = DEFAULTS,
    dates: DateOverrides = DateOverrides(),
) -> PublishedReview | None:
    """Run the selected steps in ``STEPS`` order. Each step sees the writes of earlier steps.

    The snapshot is always rebuilt from full history, so errors in earlier snapshots do not
    propagate. The review resumes from the ``checkpoint`` snapshot, if given.

    A failed step raises, leaves its table unchanged and aborts the run. Retrying with the same
    ``as_of`` produces the same tables as an uninterrupted run. The run's scratch files are removed
    on both success and failure.
    """
    if unknown_steps := sorted(set(steps) - set(STEPS)):
        raise ValueError(f"Unknown steps {unknown_steps}; choose from {STEPS}")
    if steps_without_input := inputs.missing_for(steps):
        raise ValueError(f"No input was given for the steps {steps_without_input}")

    if "requests" in steps:
        loads.load_requests(store, inputs.tickets, dates.tickets_since, settings)
        logger.info("Loaded requests")
    if "deliveries" in steps:
        loads.load_deliveries(store, inputs.auto_sheet, inputs.urgent_sheet, settings)
        logger.info("Loaded deliveries")
    if "sales" in steps:
        run_id = str(as_of)
        start = loads.refresh_sales(
            store, inputs.operations, dates.reload_start, run_id, settings
        )
        logger.info("Reloaded sales from %s", start)
    if "snapshot" not in steps and "review" not in steps:
        return None

    history = store.history()
    end = dates.ledger_end or store.horizon()
    if "review" in steps:
        history = history.by_day(store.sales.size())
    if "snapshot" in steps:
        save_closing_stock(
            store.balances, build_ledger(history, end=end, settings=settings)
        )
        logger.info("Saved the closing stock of %s", end)
    if "review" not in steps:
        return None
    name = f"review-{as_of}-{uuid4().hex[:8]}"
    folder = f"{store.root}/reports/{name}"
    archive_path = f"{store.root}/reviews/{name}"
    snapshot = load_snapshot(store, checkpoint)
    ledger = build_ledger(history, checkpoint, end, snapshot, settings=settings)
    review = publish_review(
        history, ledger, as_of, folder, file_format, settings, archive_path
    )
    logger.info("Published the review to %s", folder)
    return PublishedReview(review, folder)
