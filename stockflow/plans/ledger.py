"""Rebuild each branch's stock history from sales, deliveries and reported balances."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal
from stockflow.functions.quantities import from_hundredths, sum_or_zero, to_hundredths
from stockflow.history import History
from stockflow.operators.aggregates import aggregate_in_shards
from stockflow.operators.joins import lookup
from stockflow.operators.ranking import last_per_key
from stockflow.operators.series import with_floored_balance
from stockflow.session import task_count_for_rows
from stockflow.settings import DEFAULTS, Settings

# Within a day, trading is applied before deliveries.
TRADING_PHASE = 0
DELIVERY_PHASE = 1
STEP_ORDER = ("dt", "phase")


@dataclass(frozen=True)
class Ledger:
    """Stock movements and resulting balances from ``start`` (exclusive) to ``end`` (inclusive).

    ``most_moves`` is an upper bound on the number of movements, excluding opening balances.
    """

    moves: DataFrame
    start: date
    end: date | None
    most_moves: int

    @property
    def tasks(self) -> int:
        """Number of tasks to spread branches across, scaled to keep partition size bounded."""
        return task_count_for_rows(self.moves.sparkSession, self.most_moves)

    @cached_property
    def rows(self) -> DataFrame:
        """Ledger entries, one per branch, active day and phase."""
        return replay_movements(self.moves, self.tasks)

    def of_branches(self, branches: DataFrame) -> Ledger:
        """Filter the ledger to the ``vsp`` keys in ``branches``, so only those are replayed."""
        return replace(self, moves=self.moves.join(branches, "vsp", "left_semi"))

    @property
    def last_day(self) -> Column:
        return date_literal(self.end)

    def closing_stock(self) -> DataFrame:
        """Return each branch's balance as of the ledger's end date, as ``(vsp, balance, dt)``.

        A stock report resets the balance, so each branch is replayed from its latest report.
        """
        reports = self.moves.filter(F.col("reported").isNotNull())
        last_resets = (
            reports.groupBy("vsp")
            .agg(F.max("dt").alias("reset_dt"))
            .hint("shuffle_hash")
        )
        movements = lookup(
            self.moves.dropna(subset="vsp"), last_resets, ["vsp"], self.most_moves
        )
        entries = replay_movements(
            movements.filter(F.col("dt") >= F.coalesce("reset_dt", "dt")), self.tasks
        )
        closing = entries.groupBy("vsp").agg(closing_balance().alias("balance"))
        return closing.withColumn("dt", self.last_day)

    def days(self) -> DataFrame:
        """Return ``sales`` and closing ``balance`` per branch and active day.

        The balance is valid through ``until_dt``: the day before the next active day, or the
        ledger's end date.
        """
        # A day's two phases are adjacent rows, so lag/lead can merge them without grouping by day.
        window = Window.partitionBy("vsp").orderBy(*STEP_ORDER)
        prev_sales = F.when(
            F.lag("dt").over(window) == F.col("dt"), F.lag("sales").over(window)
        )
        sales = F.col("sales") + F.coalesce(prev_sales, F.lit(0))
        next_dt = F.lead("dt").over(window)
        return (
            self.rows.withColumns({"sales": sales, "next_dt": next_dt})
            .filter(~F.col("next_dt").eqNullSafe(F.col("dt")))
            .withColumn("until_dt", F.coalesce(F.date_sub("next_dt", 1), self.last_day))
            .select("vsp", "dt", "sales", "balance", "until_dt")
        )


def phase(number: int) -> Column:
    return F.lit(number).alias("phase")


def closing_balance() -> Column:
    """Return an aggregate expression for the latest balance in a group of one branch's entries."""
    # A numeric ordering key keeps this a hash aggregate; a struct would force a sort.
    return F.max_by("balance", F.unix_date("dt") * 2 + F.col("phase"))


def get_last_complete_date(history: History) -> date | None:
    """Return the last date all three tables are complete: the earliest of their latest dates."""
    dates = (
        history.requests.select(F.to_date("dttm").alias("asked"))
        .unionByName(
            history.deliveries.select(F.col("dt").alias("sent")),
            allowMissingColumns=True,
        )
        .unionByName(
            history.sales.select(F.col("dt").alias("sold")), allowMissingColumns=True
        )
    )
    return dates.agg(F.least(*map(F.max, dates.columns))).first()[0]


def build_ledger(
    history: History,
    start: date | None = None,
    end: date | None = None,
    balances: DataFrame | None = None,
    net_same_day: bool = False,
    settings: Settings = DEFAULTS,
) -> Ledger:
    """Build the ledger from ``start`` (exclusive) to ``end`` (inclusive).

    The bounds default to the start of history and the last complete date. If ``balances`` is
    given, its snapshot dated ``start`` supplies opening balances, so earlier history need not be
    replayed. With ``net_same_day``, deliveries are netted against same-day sales instead of being
    applied after them.
    """
    start = start or settings.history_start
    end = end or get_last_complete_date(history)
    movements = build_movements(history).filter(F.col("dt") > date_literal(start))
    if balances is not None:
        snapshot = balances.filter(F.col("dt") == date_literal(start))
        opening = snapshot.select(
            "vsp", "dt", phase(TRADING_PHASE), F.col("balance").alias("opening")
        )
        movements = movements.unionByName(opening, allowMissingColumns=True)
    if net_same_day:
        movements = movements.withColumn("phase", F.lit(TRADING_PHASE))
    return Ledger(
        movements.filter(F.col("dt") <= date_literal(end)), start, end, history.size()
    )


def build_movements(history: History) -> DataFrame:
    """Union sales, deduplicated deliveries and the latest stock report per branch and day.

    Deliveries are deduplicated by branch, date and quantity, because the same parcel is often
    listed under two ids. No status filter is applied.
    """
    sales = history.sales.select(
        "vsp", "dt", phase(TRADING_PHASE), F.col("expense_cnt").alias("sales")
    )
    deliveries = history.deliveries.select(
        "vsp", "dt", phase(DELIVERY_PHASE), F.col("delivery_cnt").alias("delivery")
    ).distinct()
    reports = history.requests.select(
        "vsp", F.to_date("dttm").alias("dt"), "dttm", "id", "balance"
    )
    latest_reports = last_per_key(reports, ["vsp", "dt"], ["dttm", "id"]).select(
        "vsp", "dt", phase(TRADING_PHASE), F.col("balance").alias("reported")
    )
    movements = sales.unionByName(deliveries, allowMissingColumns=True)
    return movements.unionByName(latest_reports, allowMissingColumns=True)


def replay_movements(movements: DataFrame, num_partitions: int) -> DataFrame:
    """Compute ledger entries from movements and optional ``opening`` balances.

    A stock report resets the balance and already accounts for that day's sales. Balances are
    floored at zero. ``real_balance`` is the result of the step without the reset or the floor.
    Balances are exact, or null if they depend on a value that overflows.

    Movements are pre-aggregated by branch, day and phase before repartitioning by branch, which
    limits window skew to two rows per branch and day. Each shuffle uses ``num_partitions``.
    """
    opening = F.col("opening") if "opening" in movements.columns else F.lit(0)
    amounts = {
        "delivery": to_hundredths(F.col("delivery")),
        "opening": to_hundredths(opening),
    }
    totals = (sum_or_zero(name).alias(name) for name in ("sales", *amounts))
    aggregated = aggregate_in_shards(
        movements.filter(F.col("vsp").isNotNull()).withColumns(amounts),
        ["vsp", *STEP_ORDER],
        [*totals, F.max("reported").alias("reported")],
        num_partitions,
    )
    change = F.try_subtract("delivery", to_hundredths(F.col("sales")))
    reported = F.col("reported")
    running_balances = with_floored_balance(
        aggregated.repartition(num_partitions, "vsp"),
        "vsp",
        STEP_ORDER,
        F.try_add(change, "opening"),
        reset=to_hundredths(reported),
        is_reset=reported.isNotNull(),
    )
    return running_balances.select(
        "vsp",
        *STEP_ORDER,
        "sales",
        from_hundredths(F.col("delivery")).alias("delivery"),
        F.zeroifnull("reported").alias("order_balance"),
        reported.isNotNull().cast("int").alias("is_order_balance"),
        from_hundredths(F.col("balance")).alias("balance"),
        from_hundredths(F.try_add("previous_balance", change)).alias("real_balance"),
    )
