"""Test the physical plan properties that performance at scale depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockflow.jobs.refresh import DateOverrides, RefreshInputs, refresh
from stockflow.operators.ordered import OrderedGroups
from stockflow.plans.ledger import build_ledger
from stockflow.plans.sales import build_sales_batch
from stockflow.queries.catalog import QUERIES
from stockflow.sources.store import Store
from tests.builders import configured, get_query_plan
from tests.metrics import measured

CROSS_JOIN_OR_PYTHON_UDF = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
UNPARTITIONED_WINDOW = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_folder, written_plans, name
):
    plans = [get_query_plan(QUERIES[name](spark, awkward_folder)), *written_plans]
    assert not re.findall(
        f"{CROSS_JOIN_OR_PYTHON_UDF}|{UNPARTITIONED_WINDOW}", "\n".join(plans)
    )


@pytest.fixture
def scans(spark, monkeypatch):
    """Return a function that counts a table's scans in the plans of all actions run so far."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(get_query_plan(get_df(instance), "formatted"))
            return original_method(instance, *args, **kwargs)

        original_method = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("collect", "count", "isEmpty"):
        capture_plans(type(spark.range(0)), method_name, lambda df: df)
    for method_name in ("parquet", "save", "saveAsTable"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)
    return lambda table: len(re.findall(f"Location: .*{table}", "\n".join(plans)))


@pytest.mark.parametrize(
    "name", ["review_requests", "review_as_filed", "open_requests"]
)
def test_review_scans_sales_once_and_requests_at_most_four_times(
    spark, awkward_folder, scans, name
):
    QUERIES[name](spark, awkward_folder).collect()
    assert scans("stored_sales") == 1
    assert 2 <= scans("stored_requests") <= 4


def test_snapshot_and_review_share_one_full_sales_scan(spark, awkward, scans):
    store = Store.sandbox(spark, requests=awkward.requests, sales=awkward.sales)
    day = date(2020, 3, 20)
    refresh(
        store,
        RefreshInputs(),
        day,
        steps=["snapshot", "review"],
        dates=DateOverrides(ledger_end=day),
    )
    assert scans("/sales/data") == 1


def test_ledger_shuffles_by_branch_once_after_daily_aggregation(sample):
    plan = get_query_plan(build_ledger(sample.history).rows)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffles[:2] == ["vsp", "vsp, dt, phase"]
    assert all(keys.startswith("vsp, dt") for keys in shuffles[1:])
    assert plan[: plan.index("Exchange")].count("Sort [") == 2


def test_incremental_ledger_pushes_down_date_filters_and_prunes_sales_columns(sample):
    ledger = build_ledger(sample.history, date(2020, 1, 1), balances=sample.balances)
    scan = re.search(
        r"stored_sales.*\n.*\n.*", get_query_plan(ledger.rows, "formatted")
    )[0]
    assert "GreaterThan(dt,2020-01-01)" in scan
    assert "LessThanOrEqual(dt,2020-03-20)" in scan
    assert "struct<dt:date,vsp:string,expense_cnt:bigint>" in scan


def test_sales_reload_pushes_down_filters_and_shuffles_once(sample):
    batch_df = build_sales_batch(sample.operations, date(2020, 6, 1))
    pushed_filters = re.search(
        "PushedFilters.*", get_query_plan(batch_df, "formatted")
    )[0]
    assert "In(product_id" in pushed_filters
    assert "GreaterThanOrEqual(date_report,2020-06-01)" in pushed_filters
    assert get_query_plan(batch_df).count("Exchange") == 1


def test_chained_running_aggregates_shuffle_rows_once(spark, scattered):
    df = spark.range(40_000).selectExpr("id % 3 AS k", "id")
    with measured(spark) as metrics:
        groups = OrderedGroups.of(df, ["k"], [F.desc("id")]).row_number("number")
        groups.max_before("before", F.col("number")).rows.write.save(
            None, "noop", "append"
        )
    assert 40_000 <= metrics.rows_shuffled < 40_200
    assert not spark.catalog.listTables(pattern="stockflow_scratch*")


def test_small_ordered_input_uses_one_partition_despite_many_shuffle_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        numbered_df = (
            OrderedGroups.of(spark.range(50), [], ["id"]).row_number("number").rows
        )
        row_partitions = numbered_df.select("number", F.spark_partition_id()).collect()
    assert sorted(row_partitions) == [(number, 0) for number in range(1, 51)]
