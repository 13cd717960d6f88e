"""Open requests set against their branch's history, and the rules that flag doubtful ones."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal, in_report_month, month_start
from stockflow.functions.quantities import cast_card_count, sum_or_zero
from stockflow.functions.text import concat_matching_labels
from stockflow.history import History
from stockflow.operators.joins import lookup
from stockflow.operators.ranking import top_per_key
from stockflow.operators.series import asof_join
from stockflow.plans.ledger import Ledger, closing_balance
from stockflow.plans.requests import (
    explode_request_keys,
    is_open,
    is_urgent,
    previous_requests,
    with_stock_before,
)
from stockflow.scratch import materialize, row_count
from stockflow.settings import DEFAULTS, Settings

_REQUEST_COLUMNS = (
    "id",
    "dttm",
    "dep_id",
    "vsp",
    "status",
    "address",
    "client_short",
    "phone",
)
_LAST_DELIVERY_COLUMNS = ("id_prev_delivery", "dt_prev_delivery", "count_prev_delivery")
_MONTHLY_SALES_COLUMNS = ("sales_current", "sales_prev1", "sales_prev2")


def open_requests(
    history: History, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Open requests of both kinds with a related request, the latest delivery and recent sales."""
    pending = materialize(history.requests.filter(is_open(settings)))
    branches = _with_branch_metrics(_get_pending_branches(pending), history, as_of)
    described = _with_related_request(pending, history, branches, settings)
    return described.select(
        *_REQUEST_COLUMNS,
        "id_prev_14",
        *_LAST_DELIVERY_COLUMNS,
        "sales_all",
        *_MONTHLY_SALES_COLUMNS,
    )


def review_requests(
    history: History, ledger: Ledger, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Open urgent requests with their branch's history, its computed stock and ``flags``.

    A request is flagged if it repeats another, if its branch's latest delivery falls in the month
    of ``as_of``, or if the ledger shows far more stock than the branch reports.

    A branch's requests are judged together: the related request may be a later one, and all share
    the stock before the latest of them. Only the branches that have such requests are replayed.
    """
    pending = materialize(history.requests.filter(is_open(settings) & is_urgent()))
    stocked = _stock_before_latest_request(
        _get_pending_branches(pending), ledger.of_branches(pending)
    )
    branches = _with_branch_metrics(stocked, history, as_of)
    described = _with_related_request(pending, history, branches, settings)
    return _with_review_flags(described, date_literal(as_of), settings)


def review_as_filed(
    history: History, ledger: Ledger, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """The review with each request judged only by what came before it.

    The related request is an earlier one, and the delivery and the stock are the last before the
    request's day. The delivery counts if it fell in the request's own month. So nothing that
    happens later changes a flag; only the totals shown beside them run to ``as_of``.
    """
    pending = materialize(history.requests.filter(is_open(settings) & is_urgent()))
    related = pending.join(previous_requests(history.requests, settings), "id", "left")
    related = materialize(related.withColumnRenamed("prev_id", "id_prev_14"))
    stocked = materialize(with_stock_before(related, ledger.of_branches(pending)))
    daily = history.deliveries.groupBy("vsp", "dt").agg(_latest_delivery())
    supplied = materialize(
        asof_join(stocked, daily.select("vsp", "dt", "latest.*"), "vsp", "dt")
    )
    totals = _with_branch_metrics(_get_pending_branches(pending), history, as_of).drop(
        *_LAST_DELIVERY_COLUMNS
    )
    return _with_review_flags(
        lookup(supplied, totals, ["vsp"]), F.col("dttm"), settings
    )


def review_backtest(
    history: History, ledger: Ledger, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the three rules on every past urgent request, using only what came before it.

    Counts requests per month and combination of flags, and how many were served anyway, which
    shows whether a rule predicts a refusal.
    """
    urgent = history.requests.filter(is_urgent() & F.col("dttm").isNotNull()).select(
        "id",
        "vsp",
        "dttm",
        "order_count",
        "balance",
        month_start("dttm").alias("month_start"),
    )
    first_deliveries = history.deliveries.groupBy(
        "vsp", month_start("dt").alias("month_start")
    ).agg(F.min("dt").alias("first_delivery"))
    delivered = F.col("first_delivery") < F.to_date("dttm")
    return (
        with_stock_before(
            lookup(urgent, first_deliveries, ["vsp", "month_start"]), ledger
        )
        .join(previous_requests(history.requests, settings), "id", "left")
        .join(
            history.deliveries.select("id", F.lit(True).alias("is_served")),
            "id",
            "left",
        )
        .groupBy(
            "month_start",
            F.col("prev_id").isNotNull().alias("is_repeat"),
            delivered.eqNullSafe(True).alias("delivered_this_month"),
            is_surplus(F.col("calc_balance"), F.col("balance"), settings).alias(
                "is_surplus"
            ),
        )
        .agg(
            F.count("*").alias("requests"),
            F.sum("order_count").alias("cards"),
            F.count("is_served").alias("served"),
        )
    )


def is_surplus(
    computed: Column, reported: Column, settings: Settings = DEFAULTS
) -> Column:
    """Whether computed stock is both large and well above reported stock; never null."""
    ratio = F.lit(Decimal(str(settings.surplus_ratio)))
    return (
        (computed > settings.surplus_floor) & (computed >= reported * ratio)
    ).eqNullSafe(True)


def _with_review_flags(
    described: DataFrame, judged_on: Column, settings: Settings
) -> DataFrame:
    rules = {
        settings.repeat_flag: F.col("id_prev_14").isNotNull(),
        settings.delivered_flag: month_start("dt_prev_delivery")
        == month_start(judged_on),
        settings.surplus_flag: is_surplus(
            F.col("calc_balance"), F.col("balance"), settings
        ),
    }
    return described.select(
        *_REQUEST_COLUMNS,
        "order_count",
        F.col("balance").alias("balance_from_order"),
        "calc_balance",
        "id_prev_14",
        *_LAST_DELIVERY_COLUMNS,
        "delivery_all",
        "sales_all",
        *_MONTHLY_SALES_COLUMNS,
        F.to_date("dttm").alias("dt"),
        concat_matching_labels(rules).alias("flags"),
    )


def _latest_delivery() -> Column:
    delivery = F.struct(
        F.col("dt").alias("dt_prev_delivery"),
        F.col("id").alias("id_prev_delivery"),
        F.col("delivery_cnt").alias("count_prev_delivery"),
    )
    return F.max(delivery).alias("latest")


def _get_pending_branches(pending: DataFrame) -> DataFrame:
    """The branches that have pending requests, and the day of the latest as ``asked_dt``.

    Everything known about a branch is left-joined to these, which keeps their partitioning.
    """
    placed = pending.filter(F.col("vsp").isNotNull())
    return placed.groupBy("vsp").agg(F.max(F.to_date("dttm")).alias("asked_dt"))


def _with_branch_metrics(
    branches: DataFrame, history: History, as_of: date
) -> DataFrame:
    """Add each branch's latest delivery and its delivered and sold totals."""
    delivered = (
        history.deliveries.groupBy("vsp")
        .agg(
            _latest_delivery(),
            cast_card_count(F.sum("delivery_cnt")).alias("delivery_all"),
        )
        .select("vsp", "latest.*", "delivery_all")
    )

    def sold_in(months_back: int) -> Column:
        in_month = in_report_month(F.col("dt"), as_of, months_back)
        return sum_or_zero(F.when(in_month, F.col("expense_cnt")))

    sold = history.sales.groupBy("vsp").agg(
        F.sum("expense_cnt").alias("sales_all"),
        *(
            sold_in(months_back).alias(name)
            for months_back, name in enumerate(_MONTHLY_SALES_COLUMNS)
        ),
    )
    return branches.join(delivered, "vsp", "left").join(sold, "vsp", "left")


def _stock_before_latest_request(branches: DataFrame, ledger: Ledger) -> DataFrame:
    """Each branch's ``calc_balance`` on the eve of its latest pending request, or null."""
    # The ledger is already sorted by branch, and its inputs' file sizes make it look broadcastable.
    steps = ledger.rows.withColumnRenamed("vsp", "step_vsp").hint("merge")
    is_earlier = (F.col("step_vsp") == F.col("vsp")) & (F.col("dt") < F.col("asked_dt"))
    earlier = branches.join(steps, is_earlier, "left")
    return earlier.groupBy("vsp").agg(closing_balance().alias("calc_balance"))


def _with_related_request(
    pending: DataFrame, history: History, branches: DataFrame, settings: Settings
) -> DataFrame:
    """Add the branch's columns, and as ``id_prev_14`` the latest recent request sharing a key.

    A related request may be of any later time, so it is always one of the two latest of the branch
    or of the department. One ranking by both keys thus replaces a join on "branch or department".
    """
    count, key = row_count(pending), ["kind", "key"]
    asked = explode_request_keys(pending).select("id", "dttm", *key)
    latest = top_per_key(
        explode_request_keys(history.requests),
        key,
        [F.desc("dttm"), F.desc("id")],
        2,
        "n",
    )
    candidates = latest.select(*key, F.struct("dttm", "id").alias("other"))
    is_recent = F.to_date("other.dttm") >= F.date_sub(
        F.to_date("dttm"), settings.repeat_days
    )
    related = (
        lookup(asked, candidates, key, count)
        .filter((F.col("other.id") != F.col("id")) & is_recent)
        .groupBy("id")
        .agg(F.max("other")["id"].alias("id_prev_14"))
    )
    return lookup(pending, branches, ["vsp"], count).join(related, "id", "left")
