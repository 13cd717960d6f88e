"""Measure how correcting known errors in the history affects stock and flags."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal
from stockflow.functions.keys import remap_prefix
from stockflow.functions.quantities import cast_card_count, sum_or_zero
from stockflow.history import History
from stockflow.operators.joins import lookup
from stockflow.plans.ledger import build_ledger, get_last_complete_date
from stockflow.plans.review import review_requests
from stockflow.settings import DEFAULTS, Settings

CANCELLED, ON_THE_WAY = "cancelled", "on_the_way"


def undelivered_stock(
    history: History, statuses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much of each branch's calculated stock is from cancelled or in-transit parcels.

    The ledger counts every parcel. It is replayed without these, and the closing and peak
    differences are reported, with the number of days stock was overstated. A status with several
    outcomes uses the first alphabetically, and an unmapped status counts as delivered.
    """
    outcomes = statuses.groupBy("status").agg(F.min("outcome").alias("outcome"))
    parcels = history.deliveries.select("vsp", "dt", "delivery_cnt", "status")
    parcels = lookup(parcels, outcomes, ["status"])
    outcome = F.col("outcome")
    # Null out the quantity instead of dropping the parcel, so both ledgers have the same rows.
    quantity = F.when(outcome.isin(CANCELLED, ON_THE_WAY), None).otherwise(
        F.col("delivery_cnt")
    )
    delivered = History(
        history.requests, parcels.withColumn("delivery_cnt", quantity), history.sales
    )
    ledger = build_ledger(history, settings=settings)
    corrected = build_ledger(delivered, end=ledger.end, settings=settings).days()
    corrected = corrected.select("vsp", "dt", F.col("balance").alias("corrected"))

    excess = F.col("balance") - F.col("corrected")
    stock = (
        ledger.days()
        .unionByName(corrected, allowMissingColumns=True)
        .repartition(ledger.tasks, "vsp")
        .groupBy("vsp", "dt")
        .agg(
            *(F.max(name).alias(name) for name in ("balance", "corrected", "until_dt"))
        )
        .groupBy("vsp")
        .agg(
            F.max_by("balance", "dt").alias("stock"),
            F.max_by("corrected", "dt").alias("corrected_stock"),
            cast_card_count(F.max_by(excess, "dt")).alias("undelivered"),
            cast_card_count(F.greatest(F.max(excess), F.lit(0))).alias(
                "peak_undelivered"
            ),
            sum_or_zero(F.when(excess > 0, F.datediff("until_dt", "dt") + 1)).alias(
                "overstated_days"
            ),
        )
    )
    conditions = {
        "cancelled_parcels": outcome == CANCELLED,
        "on_the_way_parcels": outcome == ON_THE_WAY,
        "unknown_parcels": outcome.isNull(),
    }
    parcel_counts = (
        parcels.filter(
            (F.col("dt") > date_literal(ledger.start))
            & (F.col("dt") <= ledger.last_day)
        )
        .groupBy("vsp")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return stock.join(parcel_counts, "vsp", "left").fillna(0, list(conditions))


def retired_key_impact(
    history: History,
    balances: DataFrame,
    as_of: date,
    checkpoint: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the branches and reviewed requests that change if retired division codes are remapped.

    Requests and deliveries are remapped with ``settings.division_successors``; sales and snapshots
    are not. Only retired divisions and their successors can be affected, so only they are replayed.
    """
    successors = settings.division_successors
    end = get_last_complete_date(history)
    codes = (*successors, *successors.values())
    is_affected = reduce(or_, map(F.col("vsp").startswith, codes), F.lit(False))
    deliveries = history.deliveries.filter(is_affected)
    sales = history.sales.filter(is_affected)
    # Keep all requests, since a request from any branch can be related through its department.
    baseline = History(history.requests, deliveries, sales).by_day()
    remapped = (
        df.withColumn("vsp", remap_prefix(F.col("vsp"), successors))
        for df in (baseline.requests, baseline.deliveries)
    )

    def replay(scenario: History, name: str) -> DataFrame:
        closing_stock = build_ledger(
            scenario, end=end, settings=settings
        ).closing_stock()
        resumed_ledger = build_ledger(
            scenario, checkpoint, end, balances, settings=settings
        )
        review = review_requests(scenario, resumed_ledger, as_of, settings)
        branches = closing_stock.select(
            F.lit("branch"), "vsp", "vsp", "balance", F.lit(None)
        )
        requests = review.select(F.lit("request"), "id", "vsp", "calc_balance", "flags")
        items = branches.union(requests).toDF("kind", "item", "vsp", "stock", "flags")
        state = F.struct("vsp", "stock", "flags").alias(name)
        return items.filter(is_affected).select("kind", "item", state)

    old = replay(baseline, "old")
    new = replay(History(*remapped, baseline.sales), "new")
    changed = old.join(new, ["kind", "item"], "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    fields = (
        (side, name) for name in ("vsp", "stock", "flags") for side in ("old", "new")
    )
    return changed.select(
        "kind", "item", *(F.col(s)[n].alias(f"{s}_{n}") for s, n in fields)
    )


def compare_restated_balances(
    old_balances: DataFrame,
    new_balances: DataFrame,
    history: History,
    start: date,
    as_of: date,
) -> DataFrame:
    """Compare each branch's ``as_of`` balance snapshot before and after a reload from ``start``.

    Also reports the total cards the branch has requested, and the cards delivered and sold from
    ``start`` through ``as_of``.
    """
    on_date = F.col("dt") == date_literal(as_of)
    in_range = F.col("dt").between(date_literal(start), date_literal(as_of))

    def sum_by_branch(df: DataFrame, column: str, output_col: str) -> DataFrame:
        return df.groupBy("vsp").agg(F.sum(column).alias(output_col))

    return (
        sum_by_branch(old_balances.filter(on_date), "balance", "old_balance")
        .join(
            sum_by_branch(new_balances.filter(on_date), "balance", "new_balance"),
            "vsp",
            "full",
        )
        .join(
            sum_by_branch(history.requests, "order_count", "requested"), "vsp", "left"
        )
        .join(
            sum_by_branch(
                history.deliveries.filter(in_range), "delivery_cnt", "delivered"
            ),
            "vsp",
            "left",
        )
        .join(
            sum_by_branch(history.sales.filter(in_range), "expense_cnt", "sold"),
            "vsp",
            "left",
        )
        .fillna(0, ["requested", "delivered", "sold"])
        .withColumns(
            {
                n: cast_card_count(F.col(n))
                for n in ("old_balance", "new_balance", "delivered")
            }
        )
    )
