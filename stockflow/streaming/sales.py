"""Streaming sales aggregations over warehouse operations."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockflow.functions.keys import extract_division_code
from stockflow.functions.quantities import sum_or_zero
from stockflow.plans.regions import UNKNOWN_REGION, with_region
from stockflow.plans.sales import filter_card_sales, operation_branch_key
from stockflow.schemas import DATE, LOCAL_TIME, LONG, TEXT, columns
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from stockflow.streaming.runner import upsert_changes

DAILY_SALES = Layout(
    "daily_sales",
    columns(vsp=TEXT, dt=DATE, operation_rows=LONG, units=LONG),
    "dt",
    daily=True,
)
REGION_SALES = Layout(
    "region_sales", columns(tb=TEXT, period_start=DATE, operation_rows=LONG, units=LONG)
)

# Windows are aligned to the Unix epoch, 1970-01-01, which is a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def daily_sales(
    operations: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that upserts ``DAILY_SALES``. Late operations update their own date."""
    sales_df = _select_card_sales(
        operations.filter(F.col("urf_code_uni").isNotNull()), settings
    )
    return upsert_changes(
        _aggregate_sales(sales_df.groupBy("vsp", "dt")),
        store,
        DAILY_SALES,
        ["vsp", "dt"],
    )


def build_region_sales_writer(
    operations: DataFrame,
    divisions: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Build a writer that upserts ``REGION_SALES`` over two-week windows starting each Monday."""
    sales_df = _select_card_sales(operations, settings).withColumn(
        "division", extract_division_code("vsp")
    )
    sliding_window = F.window(
        F.col("dt").cast(LOCAL_TIME), "14 days", "7 days", _MONDAY_WINDOW_OFFSET
    )
    totals_df = _aggregate_sales(
        with_region(sales_df, divisions, UNKNOWN_REGION).groupBy("tb", sliding_window)
    )
    region_sales_df = totals_df.withColumn("period_start", F.to_date("window.start"))
    return upsert_changes(region_sales_df, store, REGION_SALES, ["tb", "period_start"])


def _select_card_sales(operations: DataFrame, settings: Settings) -> DataFrame:
    return filter_card_sales(
        operations.filter(F.col("date_report").isNotNull()), settings
    ).select(
        operation_branch_key(F.col("urf_code_uni"), settings).alias("vsp"),
        F.col("date_report").alias("dt"),
        "quantity",
    )


def _aggregate_sales(grouped_sales: GroupedData) -> DataFrame:
    return grouped_sales.agg(
        F.count("*").alias("operation_rows"), sum_or_zero("quantity").alias("units")
    )
