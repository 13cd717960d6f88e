"""Stock reports from the ledger: discrepancies, stockouts, totals, days of cover and transfers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal, month_start
from stockflow.functions.keys import extract_division_code
from stockflow.functions.quantities import cast_card_count, sum_or_zero, to_hundredths
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.series import asof_join, number_runs, cumulative_window
from stockflow.plans.ledger import Ledger, closing_balance
from stockflow.plans.review import is_surplus
from stockflow.settings import DEFAULTS, Settings

COVER_DAYS = 28


def compute_discrepancies(ledger: Ledger, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize the differences between reported and expected stock for each branch.

    A report gives the day's opening stock, so it is compared with the previous entry's balance.
    """
    previous_balance = F.col("real_balance") - F.col("delivery") + F.col("sales")
    gap = F.col("expected") - F.col("order_balance")
    max_gap = F.max(F.struct(gap.alias("gap"), "dt"))
    return (
        ledger.rows.withColumn("expected", previous_balance)
        .filter((F.col("is_order_balance") == 1) & F.col("expected").isNotNull())
        .withColumn(
            "is_doubtful",
            is_surplus(F.col("expected"), F.col("order_balance"), settings),
        )
        .groupBy("vsp")
        .agg(
            F.count("*").alias("checks"),
            cast_card_count(F.sum(gap)).alias("net_gap"),
            (F.sum(to_hundredths(F.abs(gap))) / (100 * F.count("*"))).alias(
                "mean_abs_gap"
            ),
            cast_card_count(max_gap["gap"]).alias("max_gap"),
            max_gap["dt"].alias("max_gap_dt"),
            F.count_if("is_doubtful").alias("doubtful"),
        )
    )


def find_stockout_periods(ledger: Ledger) -> DataFrame:
    """Find each branch's periods of zero closing stock and the sales recorded during them."""
    previous_balance = F.lag("balance").over(Window.partitionBy("vsp").orderBy("dt"))
    runs = number_runs(ledger.days(), ["vsp"], ["dt"], previous_balance != 0, "spell")
    return (
        runs.filter(F.col("balance") == 0)
        .groupBy("vsp", "spell")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("until_dt").alias("last_dt"),
            (F.datediff(F.max("until_dt"), F.min("dt")) + 1).alias("day_count"),
            (F.sum("sales") - F.min_by("sales", "dt")).alias("sold_meanwhile"),
            (F.max("until_dt") == ledger.last_day).alias("ongoing"),
        )
        .drop("spell")
    )


def daily_division_stock(ledger: Ledger) -> DataFrame:
    """Return branch count, stock and out-of-stock branch count per division and calendar day.

    Branch deltas are aggregated per division before inactive days are forward-filled, which avoids
    generating branch-level rows for days with no activity.
    """
    metrics = {
        "branches": F.lit(1),
        "stock": F.col("balance"),
        "empty_branches": (F.col("balance") == 0).cast("int"),
    }
    branch_window = Window.partitionBy("vsp").orderBy("dt")
    deltas = (
        ledger.days()
        .withColumns(metrics)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(branch_window)
                for name in metrics
            }
        )
        .groupBy(extract_division_code("vsp").alias("division"), "dt")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    running_window = cumulative_window(["division"], ["dt"])
    next_change = F.lead("dt").over(Window.partitionBy("division").orderBy("dt"))
    return (
        deltas.withColumns({name: F.sum(name).over(running_window) for name in metrics})
        .withColumn("until_dt", F.coalesce(F.date_sub(next_change, 1), ledger.last_day))
        .withColumn("dt", F.explode(F.sequence("dt", "until_dt")))
        .withColumn("stock", cast_card_count(F.col("stock")))
        .select("division", "dt", *metrics)
    )


def month_end_stock(ledger: Ledger) -> DataFrame:
    """Return each branch's balance at every month end since its first activity."""
    month_end_count = F.months_between(
        month_start(F.date_add("until_dt", 1)), month_start("dt")
    )
    return (
        ledger.days()
        .withColumn("months", month_end_count.cast("int"))
        .filter(F.col("months") > 0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .select("vsp", F.last_day(F.add_months("dt", "ahead")).alias("dt"), "balance")
    )


def roll_forward(ledger: Ledger) -> DataFrame:
    """Build each branch's stock roll-forward for every month in which it was active.

    ``opening + delivered - sold + adjusted = closing``. The adjustment is the net effect of stock
    reports and clamping at zero, so it measures the change not explained by deliveries and sales.
    """
    opening = F.lag("closing", 1, 0).over(
        Window.partitionBy("vsp").orderBy("month_start")
    )
    adjustment = (
        F.col("closing") - F.col("opening") - F.col("delivered") + F.col("sold")
    )
    return (
        ledger.rows.groupBy("vsp", month_start("dt").alias("month_start"))
        .agg(
            cast_card_count(F.sum("delivery")).alias("delivered"),
            F.sum("sales").alias("sold"),
            closing_balance().alias("closing"),
        )
        .withColumn("opening", opening)
        .withColumn("adjusted", cast_card_count(adjustment))
        .select(
            "vsp", "month_start", "opening", "delivered", "sold", "adjusted", "closing"
        )
    )


def snapshot_drift(ledger: Ledger, balances: DataFrame) -> DataFrame:
    """Measure the drift between each saved snapshot and the ledger's stock on the same date.

    Late-arriving rows change history after a snapshot is taken, so resuming from it is safe only
    if ``drifted`` is 0. As when resuming, a branch's saved balances are summed and floored at 0,
    and a branch absent from the snapshot defaults to 0. Absent branches that have stock count as
    ``missing`` and ``drifted``, but are excluded from ``max_abs_drift``. Drift metrics are null for
    snapshots outside the ledger's date range.
    """
    snapshots = (
        balances.groupBy("vsp", "dt")
        .agg(F.greatest(F.sum("balance"), F.lit(0)).alias("saved"))
        .withColumn("morning", F.date_add("dt", 1))
    )
    entries = ledger.rows.select(
        "vsp", F.col("dt").alias("morning"), "phase", "balance"
    )
    ledger_balance = F.zeroifnull("balance")
    comparison = (
        asof_join(
            snapshots,
            entries,
            "vsp",
            "morning",
            within_day=["phase"],
            tasks=ledger.tasks,
        )
        .groupBy("dt")
        .agg(
            F.count("*").alias("branches"),
            F.count_if(F.col("saved") != ledger_balance).alias("unequal"),
            F.count_if(ledger_balance > 0).alias("stocked_and_saved"),
            F.sum(ledger_balance).alias("stock_of_saved"),
            F.sum("saved").alias("saved"),
            F.max(F.abs(F.col("saved") - ledger_balance)).alias("worst"),
        )
    )
    network_totals = _network_stock(
        ledger, [day for (day,) in balances.select("dt").distinct().collect()]
    )
    missing_count = F.zeroifnull("stocked") - F.col("stocked_and_saved")
    metrics = {
        "drifted": F.col("unequal") + missing_count,
        "missing": missing_count,
        "missing_cards": cast_card_count(
            F.zeroifnull("stock") - F.col("stock_of_saved")
        ),
        "net_drift": cast_card_count(F.col("saved") - F.zeroifnull("stock")),
        "max_abs_drift": cast_card_count(F.col("worst")),
    }
    in_ledger_range = F.col("dt").between(date_literal(ledger.start), ledger.last_day)
    metric_columns = (
        F.when(in_ledger_range, value).alias(name) for name, value in metrics.items()
    )
    return comparison.join(network_totals, "dt", "left").select(
        "dt", "branches", *metric_columns
    )


def days_of_cover(
    ledger: Ledger, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's days of cover and the packs it needs for the next four weeks.

    Deliveries dated after the ledger's last day are in transit and reduce the shortfall.
    """
    in_transit = (
        deliveries.filter((F.col("dt") > ledger.last_day) & (F.col("delivery_cnt") > 0))
        .groupBy("vsp")
        .agg(F.sum("delivery_cnt").alias("incoming"))
    )
    cover_days = F.try_divide(
        (F.col("stock") * COVER_DAYS).cast("double"), F.col("sold_28")
    )
    shortfall = F.greatest(
        F.col("sold_28") - F.col("stock") - F.col("incoming"), F.lit(0)
    )
    return (
        _stock_and_demand(ledger)
        .withColumn("cover_days", cover_days)
        .join(in_transit, "vsp", "left")
        .withColumn("incoming", cast_card_count(F.zeroifnull("incoming")))
        .withColumn("packs", F.ceil(shortfall / settings.pack_size).cast("bigint"))
    )


def plan_transfers(ledger: Ledger) -> DataFrame:
    """Allocate surplus cards to understocked branches in the same division, largest amounts first.

    Running sums assign consecutive quantity intervals to senders and, separately, to receivers.
    The overlap between a sender's and a receiver's interval is the quantity to transfer. Every
    overlap starts where one of the two intervals starts, so each branch only needs the latest
    interval on the opposite side, which avoids a cross join.
    """
    surplus = F.floor("stock").cast("bigint") - F.col("sold_28")
    branches = _stock_and_demand(ledger).filter(surplus != 0)
    imbalances = branches.select(
        extract_division_code("vsp").alias("division"),
        "vsp",
        (surplus > 0).alias("gives"),
        F.abs(surplus).alias("amount"),
    )
    intervals = (
        OrderedGroups.of(imbalances, ["division", "gives"], [F.desc("amount"), "vsp"])
        .running_sum("stop", F.col("amount"))
        .rows.withColumn("start", F.col("stop") - F.col("amount"))
    )
    is_sender = F.col("gives")
    current_interval = F.struct("stop", "vsp")
    candidates = (
        OrderedGroups.of(intervals, ["division"], ["start", "gives"])
        .max_before("giver", F.when(is_sender, current_interval))
        .max_before("taker", F.when(~is_sender, current_interval))
    )
    sender = F.when(is_sender, current_interval).otherwise(F.col("giver"))
    receiver = F.when(~is_sender, current_interval).otherwise(F.col("taker"))
    overlaps = (sender["stop"] > F.col("start")) & (receiver["stop"] > F.col("start"))
    return candidates.rows.filter(overlaps).select(
        "division",
        sender["vsp"].alias("from_vsp"),
        receiver["vsp"].alias("to_vsp"),
        (F.least(sender["stop"], receiver["stop"]) - F.col("start")).alias("cards"),
    )


def _network_stock(ledger: Ledger, days: Sequence[date]) -> DataFrame:
    """Return the ``stocked`` branch count and total ``stock`` at the end of each given day.

    Deltas are aggregated per day before being exploded to the target dates, which avoids a cross
    join of branches and dates.
    """
    metrics = {"stocked": (F.col("balance") > 0).cast("int"), "stock": F.col("balance")}
    branch_window = Window.partitionBy("vsp").orderBy("dt")
    target_dates = F.array(*map(date_literal, days)).cast("array<date>")
    return (
        ledger.days()
        .withColumns(
            {
                name: value - F.lag(value, 1, 0).over(branch_window)
                for name, value in metrics.items()
            }
        )
        .groupBy("dt")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn(
            "dt", F.explode(F.filter(target_dates, lambda day: day >= F.col("dt")))
        )
        .groupBy("dt")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _stock_and_demand(ledger: Ledger) -> DataFrame:
    is_recent = F.col("dt") > F.date_sub(ledger.last_day, COVER_DAYS)
    recent_sales = F.greatest(sum_or_zero(F.when(is_recent, F.col("sales"))), F.lit(0))
    return ledger.rows.groupBy("vsp").agg(
        closing_balance().alias("stock"), recent_sales.alias("sold_28")
    )
