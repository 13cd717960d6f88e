"""Reconcile deliveries against requests, and sales against the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal, month_start
from stockflow.functions.quantities import sum_or_zero
from stockflow.plans import intake
from stockflow.plans.sales import operation_branch_key, sales_by_code
from stockflow.settings import DEFAULTS, Settings

_REQUEST_COLUMNS = ("vsp", "status", "order_count")


def audit_deliveries(
    tickets: DataFrame,
    auto_sheet: DataFrame,
    urgent_sheet: DataFrame,
    requests: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile each id whose latest row in either sheet is marked delivered against its request.

    The latest version of a ticket overrides the stored request, as it would after a load.
    ``gap`` is cards delivered minus cards requested. ``finding`` is the first match among
    ``unrequested``, ``doubled`` (on both sheets), ``unreadable``, ``short``, ``excess`` and
    ``matched``.

    All four sources are unioned and aggregated by id, so a ticket with many versions shuffles one
    row per task, and no join is needed.
    """
    parcel = F.struct("row_no", "is_delivered", "delivery_cnt")
    exported = F.struct(F.lit(True).alias("is_new"), "row_no", *_REQUEST_COLUMNS)
    stored = F.struct(
        F.lit(False).alias("is_new"), F.lit(0).alias("row_no"), *_REQUEST_COLUMNS
    )
    unioned = requests.select("id", stored.alias("request"))
    for source, record in (
        (intake.parse_tickets(tickets, settings=settings), exported.alias("request")),
        (intake.clean_auto_deliveries(auto_sheet, settings), parcel.alias("auto")),
        (intake.parse_courier_parcels(urgent_sheet, settings), parcel.alias("urgent")),
    ):
        unioned = unioned.unionByName(
            source.select("id", record), allowMissingColumns=True
        )
    latest = unioned.groupBy("id").agg(
        *(F.max(name).alias(name) for name in unioned.columns[1:])
    )

    def get_delivered(sheet: str, default: int | None = None) -> Column:
        return F.when(
            F.col(sheet).is_delivered == 1, F.col(sheet).delivery_cnt
        ).otherwise(default)

    num_deliveries = F.zeroifnull("auto.is_delivered") + F.zeroifnull(
        "urgent.is_delivered"
    )
    gap = (
        get_delivered("auto", 0)
        + get_delivered("urgent", 0)
        - F.col("request.order_count")
    )
    finding = (
        F.when(F.col("request").isNull(), "unrequested")
        .when(num_deliveries == 2, "doubled")
        .when(gap.isNull(), "unreadable")
        .when(gap < 0, "short")
        .when(gap > 0, "excess")
        .otherwise("matched")
    )
    return latest.filter(F.col("id").isNotNull() & (num_deliveries > 0)).select(
        "id",
        *(f"request.{name}" for name in _REQUEST_COLUMNS),
        get_delivered("auto").alias("auto_cnt"),
        get_delivered("urgent").alias("urgent_cnt"),
        gap.cast("decimal(38,2)").alias("gap"),
        finding.alias("finding"),
    )


def reconcile_sales(
    sales: DataFrame, operations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare stored sales with a full load from the warehouse, per branch and month.

    Errors of opposite sign cancel out within a month, so mismatched days are counted as well. Rows
    with a null branch form their own group.
    """
    warehouse_sales = sales_by_code(operations, settings).select(
        operation_branch_key(F.col("urf_code_uni"), settings).alias("vsp"),
        F.col("date_report").alias("dt"),
        "quantity",
    )
    warehouse_units = F.col("warehouse_units")
    stored_units = F.col("stored_units")
    return (
        warehouse_sales.unionByName(
            sales.select("vsp", "dt", "expense_cnt"), allowMissingColumns=True
        )
        .filter(F.col("dt") >= date_literal(settings.history_start))
        .groupBy("vsp", "dt")
        .agg(
            sum_or_zero("quantity").alias("warehouse_units"),
            sum_or_zero("expense_cnt").alias("stored_units"),
        )
        .groupBy("vsp", month_start("dt").alias("month_start"))
        .agg(
            F.sum(warehouse_units).alias("warehouse_units"),
            F.sum(stored_units).alias("stored_units"),
            F.sum(warehouse_units - stored_units).alias("missed_units"),
            F.count_if(warehouse_units != stored_units).alias("differing_days"),
            F.min(F.when(warehouse_units != stored_units, F.col("dt"))).alias(
                "first_differing_dt"
            ),
        )
    )
