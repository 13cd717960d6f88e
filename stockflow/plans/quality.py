"""Data quality reports: freshness, input validation and cross-source consistency."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import keys
from stockflow.functions.dates import date_literal, format_day_first, in_report_month
from stockflow.functions.quantities import cast_card_count, sum_or_zero
from stockflow.functions.text import matching_labels_array
from stockflow.history import History, to_activity_schema
from stockflow.operators.joins import lookup
from stockflow.plans import intake
from stockflow.plans.directory import normalize_branch_list, master_addresses
from stockflow.plans.sales import operation_branch_key
from stockflow.scratch import materialize
from stockflow.settings import DEFAULTS, Settings

_TABLES = ("requests", "deliveries", "sales")
_CHECKED_SOURCES = ("tickets", "auto_sheet", "urgent_sheet")


def activity_summary(history: History, as_of: date) -> DataFrame:
    """Summarize this and last month's request and delivery counts and each table's latest date."""
    current_month, previous_month = (
        in_report_month(F.col("dt"), as_of, offset).eqNullSafe(True).cast("int")
        for offset in (0, 1)
    )
    is_request, is_delivery, is_sale = (
        F.expr(f"table_name = '{name}'") for name in _TABLES
    )

    def format_latest_date(condition: Column) -> Column:
        return format_day_first(F.max(F.when(condition, F.col("dt"))))

    return history.activity().agg(
        F.sum(F.when(is_request, current_month)).alias("orders_current"),
        F.sum(F.when(is_request, previous_month)).alias("orders_prev"),
        format_latest_date(is_request).alias("dt_order"),
        F.sum(F.when(is_delivery, current_month)).alias("delivery_current"),
        F.sum(F.when(is_delivery, previous_month)).alias("delivery_prev"),
        format_latest_date(is_delivery).alias("dt_delivery"),
        format_latest_date(is_sale).alias("dt_sales"),
    )


def source_freshness(history: History, settings: Settings = DEFAULTS) -> DataFrame:
    """Report each table's date range, the last complete date and the sales reload start date."""

    def summarize_coverage(table: str) -> Column:
        dt = _value_for_table(table, F.col("dt"))
        row_count = F.count_if(F.col("table_name") == table)
        return F.struct(
            F.lit(table).alias("table_name"),
            row_count.alias("row_count"),
            (row_count - F.count(dt)).alias("undated_rows"),
            F.min(dt).alias("first_dt"),
            F.max(dt).alias("last_dt"),
        )

    reload_start = F.coalesce(
        F.date_sub("last_dt", settings.reload_days),
        date_literal(settings.history_start),
    )
    return (
        history.activity()
        .agg(F.array(*map(summarize_coverage, _TABLES)).alias("tables"))
        .select(F.inline("tables"), F.array_min("tables.last_dt").alias("horizon"))
        .withColumn("days_ahead", F.datediff("last_dt", "horizon"))
        .withColumn("reload_start", _value_for_table("sales", reload_start))
    )


def control_totals(history: History, balances: DataFrame) -> DataFrame:
    """Compute each stored table's row, branch and card counts and latest date to reconcile runs."""
    activity = history.activity().unionByName(
        to_activity_schema(balances, "balances", "dt", "balance")
    )
    branch_totals = activity.groupBy("table_name", "vsp").agg(
        F.count("*").alias("rows"),
        F.max("dt").alias("dt"),
        F.sum("cards").alias("cards"),
    )

    def build_totals(table: str) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"),
            sum_or_zero(_value_for_table(table, F.col("rows"))).alias("row_count"),
            F.count(_value_for_table(table, F.col("vsp"))).alias("branches"),
            F.max(_value_for_table(table, F.col("dt"))).alias("last_dt"),
            cast_card_count(sum_or_zero(_value_for_table(table, F.col("cards")))).alias(
                "total"
            ),
        )

    summary = branch_totals.agg(
        F.array(*map(build_totals, (*_TABLES, "balances"))).alias("tables")
    )
    return summary.select(F.inline("tables"))


def input_faults(
    tickets: DataFrame,
    auto_sheet: DataFrame,
    urgent_sheet: DataFrame,
    requests: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate input rows, returning ``(source_name, row_no, fault, id)`` for each failed check."""

    def validate(
        source: str, df: DataFrame, date_col: str, qty_col: str, has_key: Column
    ) -> DataFrame:
        return df.select(
            F.lit(source).alias("source_name"),
            "row_no",
            "id",
            F.col(date_col).isNull().alias("bad_date"),
            (F.zeroifnull(qty_col) <= 0).alias("bad_quantity"),
            (~has_key).alias("bad_branch"),
        )

    has_key = keys.is_well_formed(F.col("vsp"))
    parsed_tickets = intake.parse_tickets(tickets, settings=settings)
    auto_deliveries = intake.clean_auto_deliveries(auto_sheet, settings)
    urgent_deliveries = intake.parse_courier_parcels(urgent_sheet, settings)
    flagged = (
        validate("tickets", parsed_tickets, "dttm", "order_count", has_key)
        .unionByName(
            validate("auto_sheet", auto_deliveries, "dt", "delivery_cnt", has_key)
        )
        .unionByName(
            validate(
                "urgent_sheet", urgent_deliveries, "dt", "delivery_cnt", F.lit(True)
            )
        )
    )
    source = F.col("source_name")
    last_rows = (
        F.max(F.when(source == name, F.col("row_no"))) for name in _CHECKED_SOURCES
    )
    id_summary = (
        flagged.unionByName(requests.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.map_from_arrays(F.lit(list(_CHECKED_SOURCES)), F.array(*last_rows)).alias(
                "last_row"
            ),
            F.max(source.isNull() | (source == "tickets")).alias("is_request"),
        )
    )
    fault_conditions = {
        "no_id": F.col("id").isNull(),
        "superseded": F.col("row_no") < F.col("last_row")[source],
        "bad_date": F.col("bad_date"),
        "bad_quantity": F.col("bad_quantity"),
        "bad_branch": F.col("bad_branch"),
        "unknown_request": ~F.col("is_request"),
    }
    return lookup(flagged, id_summary, ["id"]).select(
        "source_name",
        "row_no",
        F.explode(matching_labels_array(fault_conditions)).alias("fault"),
        "id",
    )


def unknown_branches(
    history: History,
    branch_list: DataFrame,
    master: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find keys that have activity but are missing from the branch list, master data or both."""

    def select_keys(df: DataFrame, table: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), F.col("vsp_mod").alias("vsp")
        )

    def count_rows(table: str) -> Column:
        return F.count_if(F.col("table_name") == table)

    reference_keys = select_keys(
        normalize_branch_list(branch_list, settings), "list"
    ).unionByName(select_keys(master_addresses(master), "master"))
    return (
        history.activity()
        .filter(F.col("vsp").isNotNull())
        .unionByName(reference_keys, allowMissingColumns=True)
        .groupBy("vsp")
        .agg(
            (count_rows("list") > 0).alias("in_list"),
            (count_rows("master") > 0).alias("in_master"),
            count_rows("requests").alias("request_rows"),
            count_rows("deliveries").alias("delivery_rows"),
            count_rows("sales").alias("sales_rows"),
            F.max("dt").alias("last_dt"),
        )
        .filter(F.greatest("request_rows", "delivery_rows", "sales_rows") > 0)
        .filter(~F.col("in_list") | ~F.col("in_master"))
    )


def branch_code_crosswalk(
    tickets: DataFrame,
    auto_sheet: DataFrame,
    operations: DataFrame,
    branch_list: DataFrame,
    master: DataFrame,
    hours: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map raw branch codes from six sources to normalized keys and count the sources per key."""
    code = F.col("raw_code")

    def map_codes(source: str, df: DataFrame, code_col: str, key: Column) -> DataFrame:
        return (
            df.groupBy(F.col(code_col).alias("raw_code"))
            .agg(F.count("*").alias("row_count"))
            .filter(code != "")
            .select(
                F.lit(source).alias("source_name"), code, key.alias("vsp"), "row_count"
            )
        )

    ticket_fields = intake.extract_ticket_fields(tickets, settings)
    mappings = [
        map_codes("tickets", ticket_fields, "vsp_src", keys.key_from_dashes(code)),
        map_codes(
            "auto_sheet", auto_sheet, "vsp", intake.sheet_branch_key(code, settings)
        ),
        map_codes(
            "operations",
            operations,
            "urf_code_uni",
            operation_branch_key(code, settings),
        ),
        map_codes("list", branch_list, "urf_code", keys.key_from_underscores(code)),
        map_codes("master", master, "vsp_code", keys.key_from_fixed_width(code)),
        map_codes("hours", hours, "vsp_name", keys.key_from_prefixed(code)),
    ]
    codes = materialize(reduce(DataFrame.unionByName, mappings))
    source_counts = codes.groupBy("vsp").agg(
        F.count_distinct("source_name").alias("source_count")
    )
    return lookup(codes, source_counts, ["vsp"]).select(
        *codes.columns,
        F.zeroifnull("source_count").alias("source_count"),
        keys.is_well_formed(F.col("vsp")).alias("well_formed"),
    )


def _value_for_table(table: str, value: Column) -> Column:
    """Return ``value`` for rows from ``table`` and null otherwise."""
    return F.when(F.col("table_name") == table, value)
