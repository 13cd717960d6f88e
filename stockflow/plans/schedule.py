"""Holiday opening hours: the regional duty schedule and service coverage checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import (
    date_literal,
    format_day_first,
    period_caption,
    span_minutes,
)
from stockflow.functions.keys import branch_key, key_from_prefixed
from stockflow.functions.quantities import sum_or_zero
from stockflow.functions.text import blanks_to_null, is_non_empty
from stockflow.operators.joins import join_dimension, join_repeated
from stockflow.operators.ordered import OrderedGroups
from stockflow.plans.directory import master_addresses
from stockflow.plans.sales import operation_branch_key
from stockflow.scratch import row_count
from stockflow.settings import DEFAULTS, Settings

_OFFICE_COLUMNS = ("category_serv", "subj_rf", "city", "address")
_DETAIL_COLUMNS = ("worktime", "dinner_time", "fa_metro")


def has_hours() -> Column:
    return is_non_empty(F.col("worktime"))


def is_published(
    with_premium: bool = False,
    with_corporate: bool = False,
    settings: Settings = DEFAULTS,
) -> Column:
    """Return whether an office's type is publicly listed. Unknown types count as published."""
    is_premium = F.col("vip").eqNullSafe(1)
    is_corporate = F.col("category_serv").eqNullSafe(settings.corporate_category)
    return (F.lit(with_premium) | ~is_premium) & (F.lit(with_corporate) | ~is_corporate)


def schedule_caption(hours: DataFrame) -> DataFrame:
    """Return one row with the schedule's first and last dates and a caption for that period."""
    period = hours.agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    return period.withColumn(
        "caption", period_caption(F.col("first_dt"), F.col("last_dt"))
    )


def duty_schedule(
    hours: DataFrame,
    divisions: DataFrame,
    with_premium: bool = False,
    with_corporate: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build each region's report rows, numbered from 1 in division, branch and date order.

    Rows with an unknown region are dropped. The caption covers all input rows, published or not,
    and the station is populated only for regions with a metro.
    """
    regions = divisions.groupBy("tb").agg(F.min("tb_code").alias("tb_code"))
    sort_columns = ["gosb", "vsp", "dt", *_OFFICE_COLUMNS, *_DETAIL_COLUMNS]
    published = blanks_to_null(
        hours.filter(is_published(with_premium, with_corporate, settings))
    )
    with_region_code = join_dimension(published, regions, ["tb"], row_count(divisions))
    report_rows = with_region_code.filter(F.col("tb_code").isNotNull()).select(
        "tb_code", *sort_columns
    )
    ordered = OrderedGroups.of(
        report_rows, ["tb_code"], [F.asc_nulls_last(name) for name in sort_columns]
    )
    caption = schedule_caption(hours).select("caption").scalar()
    formatted = ordered.row_number("row_num").rows.withColumns(
        {
            "dt": format_day_first(F.col("dt")),
            "fa_metro": F.when(
                F.col("tb_code").isin(*settings.metro_regions), F.col("fa_metro")
            ),
            "caption": F.concat(caption, F.lit(settings.caption_suffix)),
        }
    )
    return formatted.select(
        "tb_code",
        "row_num",
        "gosb",
        "vsp",
        *_OFFICE_COLUMNS,
        "dt",
        *_DETAIL_COLUMNS,
        "caption"
    )


def enrich_hours(hours: DataFrame, master: DataFrame) -> DataFrame:
    """Return each branch's open days, enriched with its addresses from master data."""
    open_days = blanks_to_null(hours.filter(has_hours())).select(
        "vsp_name",
        key_from_prefixed(F.col("vsp_name")).alias("vsp_mod"),
        "dt",
        "worktime",
        "dinner_time",
    )
    address_columns = ["subj_rf", "fact_address", "ul_address", "address_add"]
    addresses = master_addresses(master).select("vsp_mod", *address_columns)
    enriched = join_repeated(open_days, addresses, ["vsp_mod"], "left")
    return enriched.select(*open_days.columns, *address_columns)


def opening_minutes(hours: DataFrame) -> DataFrame:
    """Count listed and open branches and sum open minutes, net of breaks, per division and day.

    If a branch has several entries for a day, the longest is used.
    """
    net_minutes = span_minutes(F.col("worktime")) - F.zeroifnull(
        span_minutes(F.col("dinner_time"))
    )
    branch_day_keys = ["gosb", "vsp", "dt"]
    branch_days = (
        hours.dropna(subset=branch_day_keys)
        .groupBy(*branch_day_keys)
        .agg(F.max(has_hours()).alias("is_open"), F.max(net_minutes).alias("minutes"))
    )
    return branch_days.groupBy("gosb", "dt").agg(
        F.count("*").alias("listed"),
        F.count_if("is_open").alias("open_branches"),
        F.count_if(F.col("is_open") & F.col("minutes").isNull()).alias("unreadable"),
        F.sum(F.greatest("minutes", F.lit(0))).alias("open_minutes"),
    )


def towns_without_duty(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find days when a town has no office open to regular customers, with the next open date.

    Each town is aggregated to its set of open dates, whose size is bounded by the calendar, and
    then exploded to one row per schedule date.
    """
    town_keys = ["subj_rf", "city"]
    is_open_to_public = has_hours() & is_published(settings=settings)
    schedule_dates = hours.select("dt").distinct().agg(F.collect_list("dt")).scalar()
    open_date = F.when(F.array_contains("served", F.col("dt")), F.col("dt"))
    descending_window = Window.partitionBy(*town_keys).orderBy(F.desc("dt"))
    return (
        hours.dropna(subset=town_keys)
        .groupBy(*town_keys)
        .agg(F.collect_set(F.when(is_open_to_public, F.col("dt"))).alias("served"))
        .withColumn("period", schedule_dates)
        .withColumn("dt", F.explode("period"))
        .select(
            *town_keys,
            "dt",
            F.min(open_date).over(descending_window).alias("next_open_dt")
        )
        .filter(~F.col("next_open_dt").eqNullSafe(F.col("dt")))
    )


def operations_on_closed_days(
    operations: DataFrame, hours: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize operations of any type booked on days when a branch was listed as closed."""
    closed_days = (
        hours.dropna(subset=["gosb", "vsp", "dt"])
        .groupBy(branch_key(F.col("gosb"), F.col("vsp")).alias("vsp"), "dt")
        .agg(F.max(has_hours()).alias("is_open"))
        .filter(~F.col("is_open"))
    )
    first_day, last_day = map(date_literal, hours.agg(F.min("dt"), F.max("dt")).first())
    daily_operations = (
        operations.filter(F.col("date_report").between(first_day, last_day))
        .withColumn("vsp", operation_branch_key(F.col("urf_code_uni"), settings))
        .groupBy("vsp", F.col("date_report").alias("dt"))
        .agg(
            F.count("*").alias("operation_rows"),
            F.count_distinct("employee_id").alias("employees"),
            sum_or_zero("quantity").alias("quantity"),
        )
    )
    return daily_operations.join(closed_days, ["vsp", "dt"]).drop("is_open")
