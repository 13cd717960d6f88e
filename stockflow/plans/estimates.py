"""Aggregations that use fixed-size sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.keys import extract_division_code
from stockflow.plans.sales import daily_sales
from stockflow.plans.sales_reports import with_month_and_division
from stockflow.session import task_count

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14
_RANK_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def seller_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct sellers per division and month."""
    sellers = with_month_and_division(sales.filter(F.col("tab_num").isNotNull()))
    # Hash the employee number first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tab_num"), _SKETCH_BITS)
    return sellers.groupBy("division", "month_start").agg(sketch.alias("sketch"))


def estimate_active_sellers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sellers per division and month. Null keys mark the cube's totals."""
    merged = F.hll_union_agg("sketch")
    # Union the sketch with itself so that the estimate does not depend on row order.
    seller_count = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return sketches.cube("division", "month_start").agg(seller_count.alias("sellers"))


def estimate_daily_sales_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate quantiles of daily branch sales per division, with at most 0.05% rank error."""
    quantiles = F.percentile_approx("units", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        daily_sales(sales)
        .groupBy(extract_division_code("vsp").alias("division"))
        .agg(
            F.count("*").alias("branch_days"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_busiest_branches(
    operations: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find (branch code, product) pairs that account for at least ``min_share`` of operations.

    ``freqItems`` returns at most ``2 / min_share`` candidates, with no false negatives. A second
    pass counts each candidate and puts all other rows in one group to avoid shuffling the long
    tail.
    """
    keys = ["urf_code_uni", "product_id"]
    hashed = operations.dropna(subset=keys).select(
        *keys, F.xxhash64(*keys).alias("pair_hash")
    )
    num_partitions = task_count(operations.sparkSession)
    candidates = (
        hashed.coalesce(num_partitions)
        .freqItems(["pair_hash"], min_share / 2)
        .first()[0]
    )
    counts = hashed.groupBy(
        *(
            F.when(F.col("pair_hash").isin(candidates), F.col(name)).alias(name)
            for name in keys
        )
    ).agg(F.count("*").alias("operation_rows"))
    summary = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("candidates"),
        F.sum("operation_rows").alias("total_rows"),
    )
    return (
        summary.select(F.inline("candidates"), "total_rows")
        .dropna(subset=keys)
        .filter(F.col("operation_rows") >= F.col("total_rows") * min_share)
    )
