"""Request analysis: previous requests, prior stock and turnover, status history and backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal
from stockflow.functions.keys import extract_division_code
from stockflow.functions.quantities import cast_card_count
from stockflow.functions.text import blanks_to_null
from stockflow.history import History
from stockflow.operators.joins import lookup
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.ranking import top_per_key
from stockflow.operators.series import asof_join, preceding_days_window
from stockflow.plans.ledger import Ledger
from stockflow.plans.regions import with_region
from stockflow.schemas import URGENT_REQUEST
from stockflow.settings import DEFAULTS, Settings


def is_urgent() -> Column:
    return F.col("order_type") == URGENT_REQUEST


def is_open(settings: Settings = DEFAULTS) -> Column:
    """Return whether a request is still open, or null if its status is null."""
    return ~F.col("status").isin(*settings.closed_statuses)


def explode_request_keys(requests: DataFrame) -> DataFrame:
    """Explode dated requests into one row per non-null join key, adding ``kind`` and ``key``."""
    keys = F.create_map(F.lit("branch"), "vsp", F.lit("department"), "dep_id")
    dated_requests = requests.filter(F.col("dttm").isNotNull())
    return dated_requests.select("*", F.explode(keys).alias("kind", "key")).filter(
        F.col("key").isNotNull()
    )


def previous_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each request's previous request in the same branch or department, if recent enough.

    Takes the later of the branch predecessor and the department predecessor, which avoids a
    self-join. ``matched_on`` identifies the keys the two requests share.
    """
    request_keys = explode_request_keys(requests).select("kind", "key", "dttm", "id")
    ordered = OrderedGroups.of(request_keys, ["kind", "key"], ["dttm", "id"])
    candidate = F.struct("previous", "days_since", "kind")
    last, other = F.col("last"), F.col("other")
    matches_both_keys = (last["previous"] == other["previous"]) & (
        last["kind"] != other["kind"]
    )
    return (
        ordered.max_before("previous", F.struct("dttm", "id"))
        .rows.withColumn(
            "days_since", F.datediff(F.to_date("dttm"), F.to_date("previous.dttm"))
        )
        .filter(F.col("days_since") <= settings.repeat_days)
        .groupBy("id")
        .agg(F.max(candidate).alias("last"), F.min(candidate).alias("other"))
        .select(
            "id",
            last["previous"]["id"].alias("prev_id"),
            last["previous"]["dttm"].alias("prev_dttm"),
            last["days_since"].alias("days_since"),
            F.when(matches_both_keys, "both")
            .otherwise(last["kind"])
            .alias("matched_on"),
        )
    )


def with_stock_before(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the request's date ``dt`` and its branch's last ledger balance before that day."""
    balances = ledger.rows.select(
        "vsp",
        "dt",
        "phase",
        F.col("dt").alias("ledger_dt"),
        F.col("balance").alias("calc_balance"),
    )
    dated_requests = requests.withColumn("dt", F.to_date("dttm"))
    return asof_join(
        dated_requests, balances, "vsp", "dt", within_day=["phase"], tasks=ledger.tasks
    )


def stock_before_request(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Compare each request's reported stock with the previous day's computed closing stock."""
    return with_stock_before(
        requests.select("id", "vsp", "dttm", "balance"), ledger
    ).select(
        "id",
        "vsp",
        "dt",
        F.col("balance").alias("reported"),
        "ledger_dt",
        "calc_balance",
        cast_card_count(F.col("calc_balance") - F.col("balance")).alias("gap"),
    )


def with_recent_turnover(
    requests: DataFrame, history: History, lookback_days: int = 14
) -> DataFrame:
    """Add the branch's ``sold`` and ``delivered`` totals for the days before each request.

    Rolling sums run over one row per branch and day, which avoids a range join of requests to
    sales. The totals are null for a request with no branch or timestamp.
    """
    dated_requests = requests.withColumn("dt", F.to_date("dttm"))
    sales = history.sales.select(
        "vsp", "dt", "expense_cnt", F.lit(1).alias("is_selling")
    )
    deliveries = history.deliveries.select("vsp", "dt", "delivery_cnt")
    request_days = dated_requests.select("vsp", "dt", F.lit(True).alias("is_asked"))
    daily_totals = (
        sales.unionByName(deliveries, allowMissingColumns=True)
        .unionByName(request_days, allowMissingColumns=True)
        .filter(F.col("vsp").isNotNull() & F.col("dt").isNotNull())
        .groupBy("vsp", "dt")
        .agg(
            F.sum("expense_cnt").alias("sold"),
            F.max("is_selling").alias("selling_days"),
            F.sum("delivery_cnt").alias("delivered"),
            F.max("is_asked").alias("is_asked"),
        )
    )

    def rolling_sum(measure: str) -> Column:
        return F.zeroifnull(
            F.sum(measure).over(preceding_days_window("vsp", "dt", lookback_days))
        )

    turnover = daily_totals.withColumns(
        {
            "sold": rolling_sum("sold"),
            "selling_days": rolling_sum("selling_days"),
            "delivered": cast_card_count(rolling_sum("delivered")),
        }
    )
    return lookup(
        dated_requests, turnover.filter("is_asked").drop("is_asked"), ["vsp", "dt"]
    )


def status_history(tickets: DataFrame) -> DataFrame:
    """Return each ticket's runs of unchanged status across exports, a history loads overwrite."""
    versions = blanks_to_null(
        tickets.filter(F.col("id") != "").select("id", "row_no", "status")
    )
    status_changed = F.col("previous").isNull() | ~F.col("previous.status").eqNullSafe(
        F.col("status")
    )
    runs = (
        OrderedGroups.of(versions, ["id"], ["row_no"])
        .max_before("previous", F.struct("row_no", "status"))
        .running_sum("run_no", status_changed.cast("int"))
        .rows.groupBy("id", "run_no", "status")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("row_count"),
        )
    )
    latest = versions.groupBy("id").agg(F.max("row_no").alias("last_row_no"))
    flagged_runs = runs.join(
        latest.withColumn("is_last", F.lit(True)), ["id", "last_row_no"], "left"
    )
    return flagged_runs.select(
        *runs.columns, F.col("is_last").isNotNull().alias("is_current")
    )


def summarize_backlog(
    requests: DataFrame,
    divisions: DataFrame,
    as_of: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count open requests per region and order type, bucketed by age in days."""
    pending = requests.filter(is_open(settings)).withColumn(
        "division", extract_division_code("vsp")
    )
    age = F.datediff(date_literal(as_of), F.to_date("dttm"))
    return (
        with_region(pending, divisions)
        .groupBy("tb", "order_type")
        .agg(
            F.count("*").alias("requests"),
            F.sum("order_count").alias("cards"),
            F.count_if(age <= 14).alias("up_to_14"),
            F.count_if(age.between(15, 60)).alias("up_to_60"),
            F.count_if(age > 60).alias("over_60"),
            F.count_if(age.isNull()).alias("undated"),
            F.min("dttm").alias("oldest_dttm"),
        )
    )


def audit_sample(
    requests: DataFrame,
    per_division: int = 20,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sample closed urgent requests uniformly within each division and add sampling weights.

    Requests are ranked by a seeded hash of their id, so the sample is deterministic regardless of
    row order or partitioning.
    """
    eligible = requests.filter(
        is_urgent() & ~is_open(settings) & F.col("vsp").isNotNull()
    ).select("id", extract_division_code("vsp").alias("division"), "vsp", "order_count")
    id_hash = F.xxhash64(F.lit(seed), "id")
    sample = top_per_key(
        eligible, ["division"], [id_hash, F.col("id")], per_division, "draw"
    )
    stratum_sizes = eligible.groupBy("division").agg(F.count("*").alias("eligible"))
    weight = F.col("eligible") / F.least("eligible", F.lit(per_division))
    return sample.join(stratum_sizes, "division").select(
        *eligible.columns, "eligible", weight.alias("weight")
    )
