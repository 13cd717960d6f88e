"""Balance snapshots that let a ledger resume from a checkpoint instead of replaying all history."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from stockflow.plans.ledger import Ledger, build_ledger
from stockflow.plans.stock import month_end_stock
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.store import Store
from stockflow.sources.tables import Table

logger = logging.getLogger(__name__)


def load_ledger(
    store: Store, checkpoint: date | None = None, settings: Settings = DEFAULTS
) -> Ledger:
    """Build a store's ledger from full history, or resume it from the ``checkpoint`` snapshot."""
    history = store.history(since=checkpoint)
    snapshot = load_snapshot(store, checkpoint)
    return build_ledger(
        history, checkpoint, store.horizon(), snapshot, settings=settings
    )


def load_snapshot(store: Store, checkpoint: date | None) -> DataFrame | None:
    """Return the balances saved for ``checkpoint``, or ``None`` if no date is given."""
    snapshot = (
        store.balances.read_between(checkpoint, checkpoint) if checkpoint else None
    )
    if checkpoint and not snapshot.inputFiles():
        logger.warning(
            "No snapshot is saved for %s, so every branch resumes from 0", checkpoint
        )
    return snapshot


def save_closing_stock(balances: Table, ledger: Ledger) -> None:
    """Overwrite only the snapshot for the ledger's last day with its closing stock."""
    balances.replace_periods(ledger.closing_stock())


def backfill_month_ends(balances: Table, ledger: Ledger) -> None:
    """Save a snapshot for each month end in the ledger, overwriting any existing one."""
    balances.replace_periods(month_end_stock(ledger))
