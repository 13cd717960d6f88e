"""Test data skipping: rows read and files listed per query or write do not grow with history."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.jobs import loads
from stockflow.jobs.adhoc import SqlConsole
from stockflow.plans import quality
from stockflow.queries import quality as queries
from stockflow.sources.layout import Layout
from stockflow.sources.skipping import MAX_RANGES, build_key_range_filter
from stockflow.sources.store import Store
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.metrics import measured

DAYS, PER_DAY = 40, 500
WEEK_PREDICATE = "{0} >= '2020-01-08' AND {0} <= '2020-01-14 23:59:59'"


def create_populated_store(
    spark, folder, id_expr="format_string('R%06d', id)", **options
):
    """Create a store where requests and sales each have one file per day and one for null dates."""
    date_expr = f"if(id > 0, DATE '2020-01-01' + int(id div {PER_DAY}), NULL)"
    df = spark.range(DAYS * PER_DAY).selectExpr(
        f"{id_expr} AS id", f"{date_expr} AS dt"
    )
    store = Store(spark, str(folder / "the store's root"), **options)
    store.sales.append(df.select("dt"))
    store.requests.append(
        df.selectExpr("id", "to_timestamp_ntz(dt || ' 23:30:00') AS dttm")
    )
    return store


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    store = create_populated_store(spark, tmp_path_factory.mktemp("history"))
    store.deliveries.append(create_df(spark, schemas.DELIVERIES, "id", ("undated",)))
    return store


@pytest.mark.parametrize(
    "query",
    [
        lambda store: store.sales.read().filter(WEEK_PREDICATE.format("dt")),
        lambda store: store.requests.read(WEEK_PREDICATE.format("dttm")),
        lambda store: store.requests.read(
            F.to_date("dttm").between("2020-01-08", "2020-01-14")
        ),
        lambda store: SqlConsole(store).select(
            f"FROM sales SELECT * WHERE {WEEK_PREDICATE.format('dt')}"
        ),
        lambda store: SqlConsole(store).select(
            "SELECT * FROM requests r WHERE r.dttm BETWEEN :first AND '2020-01-14 23:59:59'",
            {"first": date(2020, 1, 8)},
        ),
    ],
    ids=["sales", "requests", "days of requests", "SQL on sales", "SQL on requests"],
)
def test_one_week_query_lists_only_matching_partitions(spark, history, query):
    for table in spark.catalog.listTables(pattern="stockflow_*"):
        spark.catalog.refreshTable(table.name)
    with measured(spark) as metrics:
        assert len(query(history).collect()) == 7 * PER_DAY
    assert 0 < metrics.files_listed <= 8


@pytest.mark.parametrize(
    "condition",
    [
        "dttm >= '2020-02-08' OR dttm IS NULL",
        "dttm < '2020-01-03' OR id = 'R019000'",
        "NOT dttm > '2020-01-03' AND NOT dttm = '2020-01-01 23:30:00'",
        "dttm = '2020-01-05 23:30:00'",
        "dttm <= TIMESTAMP '2020-01-05 04:30:00 UTC'",
        "dttm + INTERVAL 9 DAYS >= '2020-02-08'",
        "dttm > '2020-02-08' AND (SELECT count(*) FROM requests WHERE dttm < '2020-01-03') > 0",
        "dttm > '2020-02-08' AND EXISTS (SELECT 1 FROM requests WHERE dttm IS NULL)",
        "dttm > '2020-02-08' UNION ALL SELECT id FROM requests WHERE id < 'R000009'",
    ],
)
def test_derived_partition_filters_do_not_drop_rows(spark, history, condition):
    statement = f"SELECT id FROM requests WHERE {condition}"
    unpruned_rows = (
        SqlConsole(Store(spark, history.root, catalogued=False))
        .select(statement)
        .collect()
    )
    assert unpruned_rows
    assert_same_rows(SqlConsole(history).select(statement), unpruned_rows)
    assert spark.table("requests").count() == DAYS * PER_DAY


def test_nested_field_named_like_date_column_does_not_prune_partitions(spark, store):
    df = spark.sql(
        "SELECT DATE '2020-01-01' AS dt, struct(DATE '2021-01-01' AS dt) AS due"
    )
    table = store.table(Layout("tasks", df.schema, "dt"))
    table.create(df)
    assert_same_rows(table.read("due.dt >= '2020-06-01'"), df)


def test_date_filter_prunes_monthly_partitions(spark, tmp_path):
    sales = create_populated_store(spark, tmp_path, coarse=True).sales
    files = sales.read("dt = '2020-02-03'").inputFiles()
    assert [Path(file).parent.name for file in files] == ["period=2020-02-01"]
    with measured(spark) as metrics:
        assert sales.delete(F.col("dt") >= "2020-02-09") == PER_DAY
    assert metrics.rows_read < 20 * PER_DAY


@pytest.mark.parametrize(
    ("ids", "new_ids"),
    [
        ("md5(string(id))", 1),
        ("md5(string(id))", 1_500),
        ("format_string('R%06d', id)", 3_000),
    ],
    ids=["a random id", "many random ids", "growing ids"],
)
def test_upsert_reads_only_partition_containing_existing_id(
    spark, tmp_path, ids, new_ids
):
    requests = create_populated_store(spark, tmp_path, ids).requests
    numbers_df = spark.range(700, 701).union(
        spark.range(DAYS * PER_DAY, DAYS * PER_DAY + new_ids)
    )
    upsert_rows = [
        (row[0], datetime(2020, 3, 1)) for row in numbers_df.selectExpr(ids).collect()
    ]
    with measured(spark) as metrics:
        requests.upsert(
            create_df(spark, schemas.REQUESTS, "id dttm", *upsert_rows), ["id"]
        )
    assert metrics.rows_read <= 3 * PER_DAY + 4 * len(upsert_rows)
    assert requests.read().count() == DAYS * PER_DAY + new_ids
    assert_same_rows(
        requests.read("dttm >= '2020-03-01'").select("id", "dttm"), upsert_rows
    )


def test_appends_and_delivery_loads_look_up_only_incoming_ids(spark, tmp_path):
    store = create_populated_store(spark, tmp_path)
    ids = [("R000700",), ("R999999",)]
    with measured(spark) as metrics:
        loads.load_deliveries(
            store, urgent_sheet=create_df(spark, schemas.URGENT_SHEET, "id", *ids)
        )
        with pytest.raises(ValueError, match="R000700.* is not a unique id"):
            store.requests.append(create_df(spark, schemas.REQUESTS, "id", *ids))
    assert metrics.rows_read <= 4 * PER_DAY


@pytest.mark.parametrize("count", [0, 1, MAX_RANGES, 5_000])
@pytest.mark.parametrize(
    "key", ["id * id - 99", "md5(string(id))", "repeat('я', id % 30) || id"]
)
def test_key_range_filter_matches_all_non_null_keys(spark, key, count):
    keys_df = spark.range(-1, count).selectExpr(f"if(id < 0, NULL, {key}) AS key")
    assert keys_df.filter(build_key_range_filter(keys_df)).count() == count


@pytest.mark.parametrize(
    "key",
    [
        "id * id",
        "DATE '2020-01-01' + int(id)",
        r"md5(string(id)) || '\\\'\n\0 😀 $' || '{spark.master} :name --'",
    ],
)
def test_key_range_filter_is_exact_for_small_key_sets(spark, key):
    keys_df, superset_df = (
        spark.range(0, 600, step).selectExpr(f"{key} AS key") for step in (2, 1)
    )
    assert_same_rows(superset_df.filter(build_key_range_filter(keys_df)), keys_df)


@pytest.mark.parametrize("as_of", [date(2020, 3, 5), date(2021, 1, 1)])
def test_activity_summary_reads_only_reported_days(spark, history, as_of):
    with measured(spark) as metrics:
        summary = queries.activity_summary(spark, history.root, as_of).collect()
    assert summary == quality.activity_summary(history.history(), as_of).collect()
    assert metrics.rows_read <= 10 * PER_DAY + 1 and metrics.files_listed <= 11
