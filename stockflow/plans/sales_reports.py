"""Reports on stored sales: rollups, top sellers, sales spikes and employee branch assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.dates import month_start
from stockflow.functions.keys import extract_division_code
from stockflow.functions.quantities import sum_or_zero
from stockflow.operators.series import (
    preceding_days_window,
    number_runs,
    cumulative_window,
)
from stockflow.plans.regions import UNKNOWN_REGION, with_region
from stockflow.plans.sales import daily_sales

_GRAINS = ("branch", "division", "region", "network")


def with_month_and_division(sales: DataFrame) -> DataFrame:
    """Add ``month_start`` and ``division``, dropping sales with a null date or branch."""
    valid_sales = sales.filter(F.col("dt").isNotNull() & F.col("vsp").isNotNull())
    return valid_sales.withColumns(
        {"month_start": month_start("dt"), "division": extract_division_code("vsp")}
    )


def sales_rollup(sales: DataFrame, divisions: DataFrame) -> DataFrame:
    """Roll up monthly cards sold and distinct sellers by branch, division, region and network.

    Sales are pre-aggregated by month, branch and seller before the four grouping sets expand them.
    """
    seller_totals = (
        with_month_and_division(sales)
        .groupBy("month_start", "division", "vsp", "tab_num")
        .agg(sum_or_zero("expense_cnt").alias("units"))
    )
    levels = ["month_start", "tb", "division", "vsp"]
    grain = F.get(F.lit(list(_GRAINS)), F.bit_count(F.grouping_id()))
    return (
        with_region(seller_totals, divisions, UNKNOWN_REGION)
        .groupingSets([levels[: depth + 1] for depth in range(len(levels))], *levels)
        .agg(
            grain.alias("grain"),
            F.sum("units").alias("units"),
            F.count_distinct("tab_num").alias("sellers"),
        )
        .select("month_start", "grain", "tb", "division", "vsp", "units", "sellers")
    )


def top_sellers(sales: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top sellers per division and month, including ties, with their share of sales.

    Ranks are computed over the small set of distinct totals, which avoids sorting all of a
    division's sellers in a single task.
    """
    partition_keys = ["month_start", "division"]
    seller_totals = (
        with_month_and_division(sales.filter(F.col("tab_num").isNotNull()))
        .groupBy(*partition_keys, "tab_num")
        .agg(F.sum("expense_cnt").alias("units"))
        .filter(F.col("units") > 0)
    )
    higher_ranked_count = F.sum("count").over(
        cumulative_window(partition_keys, [F.desc("units")])
    ) - F.col("count")
    total_units = F.sum(F.col("units") * F.col("count")).over(
        Window.partitionBy(*partition_keys)
    )
    top_ranks = (
        seller_totals.groupBy(*partition_keys, "units")
        .count()
        .withColumns(
            {"place": higher_ranked_count + 1, "share": F.col("units") / total_units}
        )
        .filter(F.col("place") <= max_rank)
    )
    return seller_totals.join(top_ranks, [*partition_keys, "units"]).select(
        *seller_totals.columns, F.col("place").cast("int"), "share"
    )


def sales_spikes(
    sales: DataFrame,
    min_units: int = 40,
    factor: int = 2,
    lookback_days: int = 28,
    min_selling_days: int = 7,
) -> DataFrame:
    """Find days when a branch sold over ``factor`` times its daily maximum in the lookback window.

    A spike is usually a data entry error, and it understates the branch's computed stock. A branch
    with too few selling days has no baseline and is not flagged.
    """
    lookback_window = preceding_days_window("vsp", "dt", lookback_days)
    with_baseline = daily_sales(sales).withColumns(
        {
            "prior_units": F.sum("units").over(lookback_window),
            "prior_max": F.max("units").over(lookback_window),
            "selling_days": F.count_if(F.col("units") > 0).over(lookback_window),
        }
    )
    spikes = with_baseline.filter(
        (F.col("units") >= min_units)
        & (F.col("units") > F.try_multiply("prior_max", F.lit(factor)))
        & (F.col("selling_days") >= min_selling_days)
    )
    return spikes.drop("selling_days").withColumn(
        "ratio", F.try_divide("units", "prior_max")
    )


def employee_postings(sales: DataFrame) -> DataFrame:
    """Infer each employee's branch assignment history from where they sold most each day."""
    keys = ["tab_num", "dt", "vsp"]
    daily_totals = (
        sales.dropna(subset=keys)
        .groupBy(*keys)
        .agg(sum_or_zero("expense_cnt").alias("units"))
    )
    primary_branches = (
        daily_totals.groupBy("tab_num", "dt")
        .agg(F.min(F.struct(-F.col("units"), "vsp", "units")).alias("main"))
        .select("tab_num", "dt", "main.vsp", "main.units")
    )
    branch_changed = F.col("vsp") != F.lag("vsp").over(
        Window.partitionBy("tab_num").orderBy("dt")
    )
    return (
        number_runs(primary_branches, ["tab_num"], ["dt"], branch_changed, "posting_no")
        .groupBy("tab_num", "posting_no", "vsp")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("work_days"),
            F.sum("units").alias("units"),
        )
    )
