"""The stock ledger and the reports derived from it."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs import snapshots
from stockflow.jobs.refresh import STEPS, DateOverrides, RefreshInputs, refresh
from stockflow.plans import corrections, stock
from stockflow.plans.ledger import Ledger, build_ledger
from stockflow.queries.report_dates import LAST_LOAD, YEAR_START
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.extracts import Extracts
from stockflow.sources.store import LAYOUTS, Store


def stock_ledger(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each branch's stock after each day's sales and after each day's deliveries."""
    return build_ledger(
        Extracts(spark, folder).history, start, end, settings=settings
    ).rows


def stock_ledger_net(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ledger with one row per branch and day, netting deliveries against sales."""
    history = Extracts(spark, folder).history
    return build_ledger(history, net_same_day=True, settings=settings).rows.drop(
        "phase"
    )


def resume_ledger(
    spark: SparkSession,
    folder: str,
    checkpoint: date = YEAR_START,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume the ledger from a saved snapshot."""
    extracts = Extracts(spark, folder)
    return build_ledger(
        extracts.history, checkpoint, balances=extracts.balances, settings=settings
    ).rows


def closing_stock(
    spark: SparkSession,
    folder: str,
    end: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each branch's closing stock on the last complete day."""
    return build_ledger(
        Extracts(spark, folder).history, end=end, settings=settings
    ).closing_stock()


def save_closing_stock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the balances table after saving a closing stock snapshot for the last complete day."""
    balances = Store.sandbox(spark, balances=Extracts(spark, folder).balances).balances
    snapshots.save_closing_stock(balances, _build_full_ledger(spark, folder, settings))
    return balances.read()


def backfill_month_end_stock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a snapshot for every past month end. A ledger can resume from any of them."""
    balances = Store.sandbox(spark).balances
    snapshots.backfill_month_ends(balances, _build_full_ledger(spark, folder, settings))
    return balances.read().select("vsp", "dt", "balance")


def stock_discrepancies(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the discrepancies between each branch's reported and computed stock."""
    return stock.compute_discrepancies(
        _build_full_ledger(spark, folder, settings), settings
    )


def stockout_spells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find every period of consecutive days in which a branch was out of stock."""
    return stock.find_stockout_periods(_build_full_ledger(spark, folder, settings))


def daily_division_stock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total stock and the out-of-stock branch count per division and calendar day."""
    return stock.daily_division_stock(_build_full_ledger(spark, folder, settings))


def stock_roll_forward(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each branch's monthly roll-forward from opening to closing stock."""
    return stock.roll_forward(_build_full_ledger(spark, folder, settings))


def snapshot_drift(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each snapshot's drift from the ledger to show whether it is safe to resume from."""
    extracts = Extracts(spark, folder)
    ledger = build_ledger(extracts.history.by_day(), settings=settings)
    return stock.snapshot_drift(ledger, extracts.balances)


def days_of_cover(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each branch's days of cover and the packs needed to cover four weeks."""
    deliveries_df = Extracts(spark, folder).deliveries
    return stock.days_of_cover(
        _build_full_ledger(spark, folder, settings), deliveries_df, settings
    )


def stock_transfer_plan(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan transfers from overstocked to understocked branches within each division."""
    return stock.plan_transfers(_build_full_ledger(spark, folder, settings))


def undelivered_stock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the portion of each branch's computed stock that comes from undelivered shipments."""
    extracts = Extracts(spark, folder)
    return corrections.undelivered_stock(
        extracts.history.by_day(), extracts.delivery_statuses, settings
    )


def retired_key_impact(
    spark: SparkSession,
    folder: str,
    retired: str = "0029",
    successor: str = "8647",
    as_of: date = LAST_LOAD,
    checkpoint: date = YEAR_START,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Show how remapping a retired division's requests to its successor affects stock and flags."""
    extracts = Extracts(spark, folder)
    remap_settings = replace(settings, division_successors={retired: successor})
    return corrections.retired_key_impact(
        extracts.history, extracts.balances, as_of, checkpoint, remap_settings
    )


def restate_closing_stock(
    spark: SparkSession,
    folder: str,
    first: date = LAST_LOAD.replace(day=1),
    day: date = LAST_LOAD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare a past snapshot before and after reloading tickets and sales since ``first``."""
    extracts = Extracts(spark, folder)
    store = Store.sandbox(
        spark, **{name: extracts.read_stored(name) for name in LAYOUTS}
    )
    inputs = RefreshInputs(
        extracts.tickets,
        extracts.auto_sheet,
        extracts.urgent_sheet,
        extracts.operations,
    )
    dates = DateOverrides(tickets_since=first, reload_start=first, ledger_end=day)
    refresh(
        store,
        inputs,
        day,
        steps=set(STEPS) - {"review"},
        settings=settings,
        dates=dates,
    )
    restated_df = store.balances.read()
    return corrections.compare_restated_balances(
        extracts.balances, restated_df, store.history(), first, day
    )


def _build_full_ledger(spark: SparkSession, folder: str, settings: Settings) -> Ledger:
    return build_ledger(Extracts(spark, folder).history, settings=settings)
