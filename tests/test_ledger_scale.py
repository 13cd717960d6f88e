"""Tests that ledger data per task stays bounded as the number of branches grows."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.history import History
from stockflow.jobs.refresh import RefreshInputs, refresh
from stockflow.plans import corrections, stock
from stockflow.plans.ledger import build_ledger, closing_balance, replay_movements
from stockflow.sources.store import Store
from tests.builders import create_df, get_query_plan
from tests.compare import assert_same_rows
from tests.metrics import get_peak_task_metrics, measured

FIRST_DAY = date(2020, 1, 22)
TASKS = 150


@pytest.fixture
def history(spark, monkeypatch) -> History:
    """Build 3,000 branches selling one card a day for ten days, targeting 200 rows per task."""
    monkeypatch.setattr("stockflow.session.ROWS_PER_TASK", 200)
    sales_df = spark.range(30_000).select(
        (F.col("id") % 3_000).cast("string").alias("vsp"),
        F.date_add(F.lit(FIRST_DAY), (F.col("id") / 3_000).cast("int")).alias("dt"),
        F.lit(1).cast("bigint").alias("expense_cnt"),
    )
    return History(
        create_df(spark, schemas.REQUESTS),
        create_df(spark, schemas.DELIVERIES),
        sales_df,
    )


def get_shuffle_partition_counts(keys: str, df) -> list[int]:
    """Return the partition count of each shuffle on the given keys in the query plan."""
    plan = re.sub(r"#\d+L?", "", get_query_plan(df))
    return list(
        map(int, re.findall(rf"Exchange hashpartitioning\({keys}, (\d+)\)", plan))
    )


def test_month_end_stock_partition_count_scales_with_history(history):
    month_end_df = stock.month_end_stock(build_ledger(history))
    assert get_shuffle_partition_counts("vsp", month_end_df) == [TASKS]
    partition_sizes = [
        count
        for _, count in month_end_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000
    assert max(partition_sizes) < 50


def test_undelivered_stock_scales_partition_count_for_both_ledgers(spark, history):
    undelivered_df = corrections.undelivered_stock(
        history, create_df(spark, schemas.DELIVERY_STATUSES)
    )
    assert get_shuffle_partition_counts("vsp", undelivered_df)[:2] == [TASKS, TASKS]
    assert not re.search(r"Join \[vsp#\d+, dt#", get_query_plan(undelivered_df))


def test_closing_stock_skips_movements_before_latest_report(spark, history):
    reports_df = spark.range(300).selectExpr(
        "string(id) AS id",
        "string(id) AS vsp",
        "timestamp_ntz'2020-01-31' AS dttm",
        "7L balance",
    )
    sales_df = history.sales.selectExpr(
        "string(int(vsp) % 300) AS vsp",
        "dt - int(int(vsp) / 300) * 10 AS dt",
        "expense_cnt",
    )
    ledger = build_ledger(replace(history, requests=reports_df, sales=sales_df))
    with measured(spark) as metrics:
        assert [row.balance for row in ledger.closing_stock().collect()] == [7] * 300
    assert metrics.rows_shuffled < 35_000


@pytest.mark.parametrize("net_same_day", [False, True])
def test_closing_stock_matches_last_balance_of_full_ledger(awkward, net_same_day):
    ledger = build_ledger(awkward.history, net_same_day=net_same_day)
    expected_df = ledger.rows.groupBy("vsp").agg(closing_balance().alias("balance"))
    assert_same_rows(ledger.closing_stock().drop("dt"), expected_df)


def test_snapshot_only_refresh_writes_no_intermediate_data(
    spark, awkward, written_plans
):
    store = Store.sandbox(spark, requests=awkward.requests, sales=awkward.sales)
    written_plans.clear()
    refresh(store, RefreshInputs(), date(2020, 3, 20), steps=["snapshot"])
    assert len(written_plans) == 1


def test_stockout_periods_avoid_branch_day_aggregation(history):
    stockouts_df = stock.find_stockout_periods(build_ledger(history))
    plan = re.sub(r"#\d+L?", "", get_query_plan(stockouts_df))
    assert "keys=[vsp, dt]" not in plan[: plan.index("Exchange")]
    assert get_shuffle_partition_counts("vsp", stockouts_df) == [TASKS]
    assert_same_rows(
        stockouts_df.groupBy("day_count", "sold_meanwhile").count(), [(10, 9, 3_000)]
    )


def test_snapshot_drift_uses_ledger_partition_count(spark, history):
    balances_df = create_df(
        spark, schemas.BALANCES, "vsp balance dt", ("1", 5, FIRST_DAY)
    )
    drift_df = stock.snapshot_drift(build_ledger(history), balances_df)
    assert set(get_shuffle_partition_counts("vsp", drift_df)) == {TASKS}
    assert_same_rows(drift_df["branches", "drifted", "net_drift"], [(1, 1, 5)])


def test_division_stock_aggregates_from_bounded_branch_partitions(history):
    daily_stock_df = stock.daily_division_stock(build_ledger(history))
    assert get_shuffle_partition_counts("vsp", daily_stock_df) == [TASKS]
    totals = daily_stock_df.groupBy("dt").sum("empty_branches").collect()
    assert [empty_count for _, empty_count in totals] == [3_000] * 10


def create_sales_history(spark, num_branches: int) -> History:
    """Build a single-partition history for one division: one sale per branch per day for ten days."""
    sales_df = spark.range(0, num_branches * 10, numPartitions=1).select(
        F.concat(F.lit("0001_"), (F.col("id") % num_branches).cast("string")).alias(
            "vsp"
        ),
        F.date_add(F.lit(FIRST_DAY), (F.col("id") / num_branches).cast("int")).alias(
            "dt"
        ),
        F.lit(1).cast("bigint").alias("expense_cnt"),
    )
    return History(
        create_df(spark, schemas.REQUESTS),
        create_df(spark, schemas.DELIVERIES),
        sales_df,
    )


def test_division_stock_task_memory_stays_bounded_as_branch_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr("stockflow.session.ROWS_PER_TASK", 25_000)

    def measure_peak_task_memory(num_branches: int) -> float:
        with measured(spark) as metrics:
            rows = stock.daily_division_stock(
                build_ledger(create_sales_history(spark, num_branches))
            ).collect()
        assert [row.empty_branches for row in rows] == [num_branches] * 10
        # Window stages reserve whole memory pages, which would mask the upstream aggregations' usage.
        metrics.stages = [
            stage
            for stage in metrics.stages
            if stage.shuffleWriteRecords() >= num_branches * 10
        ]
        return get_peak_task_metrics(spark, metrics)[0]

    assert measure_peak_task_memory(160_000) < 1.2 * measure_peak_task_memory(20_000)


def test_materializing_daily_sales_keeps_task_memory_bounded(spark, monkeypatch):
    monkeypatch.setattr("stockflow.session.ROWS_PER_TASK", 25_000)

    def measure_peak_task_memory(num_branches: int) -> float:
        with measured(spark) as metrics:
            daily_sales_df = create_sales_history(spark, num_branches).by_day().sales
        assert_same_rows(
            daily_sales_df.groupBy("expense_cnt").count(), [(1, num_branches * 10)]
        )
        return get_peak_task_metrics(spark, metrics)[0]

    assert measure_peak_task_memory(160_000) < 1.2 * measure_peak_task_memory(20_000)


@pytest.mark.parametrize(
    ("tasks", "first_pass"), [(150, 150), (600, 200), (4_000, 500)]
)
def test_first_shuffle_bypasses_sort_unless_partitions_are_too_large(
    history, tasks, first_pass
):
    ledger_df = replay_movements(build_ledger(history).moves, tasks)
    assert get_shuffle_partition_counts("vsp, dt, phase, _part", ledger_df) == [
        first_pass
    ]
    assert get_shuffle_partition_counts("vsp, dt, phase", ledger_df) == [tasks]


def test_table_size_does_not_scan_rows(spark, store):
    assert store.sales.size() == 0
    sales_df = create_df(
        spark, schemas.SALES, "vsp dt", ("1", FIRST_DAY), ("2", FIRST_DAY), ("2", None)
    )
    store.sales.create(sales_df)
    store.sales.append(sales_df)
    store.sales.delete(F.col("vsp") == "1")
    with measured(spark) as metrics:
        assert store.sales.size() == 4
    assert metrics.rows_read == 0


def test_skewed_branch_day_is_distributed_across_tasks(spark):
    sales_df = spark.range(0, 30_000, numPartitions=60).select(
        F.lit("1").alias("vsp"),
        F.lit(FIRST_DAY).alias("dt"),
        F.expr("1L AS expense_cnt"),
    )
    skewed_history = History(
        create_df(spark, schemas.REQUESTS),
        create_df(spark, schemas.DELIVERIES),
        sales_df,
    )
    with measured(spark) as metrics:
        assert [row.sales for row in build_ledger(skewed_history).rows.collect()] == [
            30_000
        ]
    assert get_peak_task_metrics(spark, metrics)[1] < 20_000
