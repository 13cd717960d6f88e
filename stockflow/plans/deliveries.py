"""Delivery metrics: latest deliveries, duplicates, lead times and sell-through."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.keys import extract_division_code
from stockflow.functions.quantities import cast_card_count
from stockflow.operators.ordered import OrderedGroups
from stockflow.operators.ranking import top_per_key
from stockflow.operators.series import cumulative_window
from stockflow.plans.sales import daily_sales


def latest_deliveries(deliveries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each branch's latest deliveries with its lifetime total. Null dates rank last."""
    valid = deliveries.filter(F.col("vsp").isNotNull())
    latest = top_per_key(
        valid, ["vsp"], [F.desc_nulls_last("dt"), F.desc("id")], top_n, "recency"
    )
    totals = valid.groupBy("vsp").agg(
        cast_card_count(F.sum("delivery_cnt")).alias("delivery_all")
    )
    return latest.select("vsp", "recency", "id", "dt", "delivery_cnt").join(
        totals, "vsp"
    )


def merged_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report duplicates by branch, date and quantity, with the card count the ledger drops."""
    keys = ["vsp", "dt", "delivery_cnt"]
    return (
        deliveries.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(F.col("deliveries") > 1)
        .withColumn(
            "uncounted",
            cast_card_count(F.col("delivery_cnt") * (F.col("deliveries") - 1)),
        )
    )


def with_outcome(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Left join deliveries on ``id`` to add a ``served`` flag (0 or 1) and ``wait_days``."""
    outcomes = deliveries.select(
        "id", F.col("dt").alias("_delivered"), F.lit(1).alias("served")
    )
    return (
        requests.join(outcomes, "id", "left")
        .withColumn("served", F.zeroifnull("served"))
        .withColumn("wait_days", F.datediff("_delivered", F.to_date("dttm")))
        .drop("_delivered")
    )


def lead_times(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute fulfilment counts and lead times in days per division and request type.

    Percentiles are exact and computed from a histogram of lead times, which avoids sorting
    individual requests. Lead time statistics exclude undated deliveries and negative lead times.
    """
    group_keys = ["division", "order_type"]
    valid_requests = requests.filter(
        F.col("vsp").isNotNull() & F.col("dttm").isNotNull()
    )
    histogram = (
        with_outcome(valid_requests, deliveries)
        .withColumn("division", extract_division_code("vsp"))
        .withColumn("days", F.when(F.col("wait_days") >= 0, F.col("wait_days")))
        .groupBy(*group_keys, "days")
        .agg(
            F.count("*").alias("requests"),
            F.sum("served").alias("served"),
            F.count("days").alias("timed"),
        )
        .withColumn(
            "timed_so_far", F.sum("timed").over(cumulative_window(group_keys, ["days"]))
        )
        .withColumn(
            "timed_in_all", F.sum("timed").over(Window.partitionBy(*group_keys))
        )
    )

    def percentile(percent: int) -> Column:
        meets_rank = F.col("timed_so_far") * 100 >= F.col("timed_in_all") * percent
        return F.min(F.when(meets_rank, F.col("days")))

    return histogram.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in ("requests", "served", "timed")),
        F.try_divide(F.sum(F.col("days") * F.col("timed")), F.sum("timed")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def sell_through(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the date each delivery sold out, assuming first-in, first-out (FIFO) sales.

    Deliveries and daily sales are unioned and ordered by cumulative card count. A delivery sells
    out on the first day cumulative sales reach its running total. A single pass in descending
    order finds that day for every delivery.
    """
    valid_deliveries = deliveries.filter(
        F.col("vsp").isNotNull() & F.col("dt").isNotNull() & (F.col("delivery_cnt") > 0)
    ).select("id", "vsp", "dt", "delivery_cnt")
    cumulative_deliveries = OrderedGroups.of(
        valid_deliveries, ["vsp"], ["dt", "id"]
    ).running_sum("cards", F.col("delivery_cnt"))
    first_delivery_dates = valid_deliveries.groupBy("vsp").agg(
        F.min("dt").alias("first_dt")
    )
    cumulative_sales = (
        daily_sales(sales.filter(F.col("expense_cnt") > 0))
        .join(first_delivery_dates, "vsp")
        .filter(F.col("dt") >= F.col("first_dt"))
        .select(
            "vsp",
            F.col("dt").alias("sale_dt"),
            F.sum("units").over(cumulative_window(["vsp"], ["dt"])).alias("cards"),
        )
    )
    combined = cumulative_deliveries.rows.unionByName(
        cumulative_sales, allowMissingColumns=True
    )
    descending = OrderedGroups.of(
        combined, ["vsp"], [F.desc("cards"), F.asc_nulls_first("id")]
    )
    sold_out_dt = F.when(
        F.col("reached_dt").isNotNull(), F.greatest("reached_dt", "dt")
    )
    return (
        descending.min_before("reached_dt", F.col("sale_dt"))
        .rows.filter(F.col("sale_dt").isNull())
        .select(
            *valid_deliveries.columns,
            cast_card_count(F.col("cards")).alias("delivered_so_far"),
            sold_out_dt.alias("sold_out_dt"),
            F.datediff(sold_out_dt, "dt").alias("days_to_sell"),
        )
    )
