"""Extract and aggregate card sales from warehouse operations, which cover all products."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import date_literal, month_start
from stockflow.functions.keys import key_from_underscores, remap_prefix
from stockflow.functions.quantities import plain_digits, sum_or_zero
from stockflow.settings import DEFAULTS, Settings

_SALE = 0


def filter_card_sales(
    operations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter operations to card sales."""
    return operations.filter(
        F.col("product_id").isin(*settings.card_products)
        & F.col("operation_id").isin(*settings.sale_operations)
    )


def operation_branch_key(code: Column, settings: Settings = DEFAULTS) -> Column:
    """Convert a warehouse code to a branch key, mapping retired divisions to their successors."""
    return remap_prefix(key_from_underscores(code), settings.division_successors)


def reload_start(latest_stored: date | None, settings: Settings = DEFAULTS) -> date:
    """Return the reload start date, with a lookback to capture late-arriving rows."""
    if latest_stored is None:
        return settings.history_start
    return date.fromordinal(max(latest_stored.toordinal() - settings.reload_days, 1))


def build_sales_batch(
    operations: DataFrame, start: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build sales table rows from ``start`` onward: cards per day, employee, branch and position.

    Operations are aggregated by raw code first, so each code is parsed once per group, and
    different codes for the same branch remain separate rows.
    """
    return (
        filter_card_sales(operations, settings)
        .filter(F.col("date_report") >= date_literal(start))
        .groupBy("date_report", "employee_id", "urf_code_uni", "employee_position_gr")
        .agg(F.sum("quantity").alias("expense_cnt"))
        .select(
            F.col("date_report").alias("dt"),
            plain_digits(F.col("employee_id")).alias("tab_num"),
            operation_branch_key(F.col("urf_code_uni"), settings).alias("vsp"),
            F.lit(_SALE).alias("expense_type"),
            F.col("employee_position_gr").alias("pos_gr"),
            "expense_cnt",
        )
    )


def sales_by_employee(
    operations: DataFrame,
    first_month: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum cards sold per day, employee id and name, raw branch code and position.

    ``first_month`` filters on the booking month rather than the report date.
    """
    return (
        filter_card_sales(operations, settings)
        .filter(
            F.col("date_month") >= date_literal(first_month or settings.history_start)
        )
        .groupBy(
            F.col("date_report").alias("dt"),
            plain_digits(F.col("employee_id")).alias("tab_num"),
            F.col("urf_code_uni").alias("vsp"),
            F.col("employee_fio").alias("fio"),
            F.col("employee_position_gr").alias("pos_gr"),
        )
        .agg(F.sum("quantity").alias("expense_cnt"), F.lit(_SALE).alias("expense_type"))
        .select("dt", "tab_num", "vsp", "expense_cnt", "expense_type", "fio", "pos_gr")
    )


def sales_by_code(operations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count sale operations and cards per day and raw branch code for warehouse reconciliation."""
    return (
        filter_card_sales(operations, settings)
        .groupBy("date_report", "urf_code_uni")
        .agg(F.count("*").alias("operation_rows"), F.sum("quantity").alias("quantity"))
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return ``(vsp, dt, units)`` for every branch and day that has sales rows."""
    valid_sales = sales.filter(F.col("vsp").isNotNull() & F.col("dt").isNotNull())
    return valid_sales.groupBy("vsp", "dt").agg(
        sum_or_zero("expense_cnt").alias("units")
    )


def monthly_control_totals(sales: DataFrame) -> DataFrame:
    """Count rows, branches, employees and cards per month to check a load against its source."""
    employee_totals = sales.groupBy(
        month_start("dt").alias("month_start"), "vsp", "tab_num"
    ).agg(F.count("*").alias("sales_rows"), sum_or_zero("expense_cnt").alias("units"))
    return employee_totals.groupBy("month_start").agg(
        F.sum("sales_rows").alias("sales_rows"),
        F.count_distinct("vsp").alias("branches"),
        F.count_distinct("tab_num").alias("employees"),
        F.sum("units").alias("units"),
    )


def reload_changes(
    sales: DataFrame, operations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily branch totals that the next reload would add, remove or correct.

    Only dates in the reload window are compared, since earlier ones cannot change.
    """
    start = reload_start(sales.agg(F.max("dt")).first()[0], settings)
    source_sales = filter_card_sales(operations, settings).filter(
        F.col("date_report") >= date_literal(start)
    )
    # An empty reload does not overwrite stored sales.
    sales_to_replace = sales.filter(
        (F.col("dt") >= date_literal(start)) & F.lit(not source_sales.isEmpty())
    )
    old_sales = sales_to_replace.select(
        "vsp", "dt", F.zeroifnull("expense_cnt").alias("old_units")
    )
    new_sales = sales_by_code(source_sales, settings).select(
        operation_branch_key(F.col("urf_code_uni"), settings).alias("vsp"),
        F.col("date_report").alias("dt"),
        F.zeroifnull("quantity").alias("new_units"),
    )
    change_kind = (
        F.when(F.col("old_units").isNull(), "added")
        .when(F.col("new_units").isNull(), "removed")
        .otherwise("corrected")
    )
    return (
        old_sales.unionByName(new_sales, allowMissingColumns=True)
        .groupBy("vsp", "dt")
        .agg(
            F.sum("old_units").alias("old_units"), F.sum("new_units").alias("new_units")
        )
        .filter(~F.col("old_units").eqNullSafe(F.col("new_units")))
        .withColumn("change_kind", change_kind)
    )
