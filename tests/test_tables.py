"""Test that table writes are atomic and rewrite only the affected data."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockflow.jobs.adhoc import SqlConsole
from stockflow.schemas import DATE, INT, SALES, TEXT, columns
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from tests.builders import create_df, get_query_plan
from tests.compare import assert_same_rows

LAYOUT = Layout("notes", columns(id=TEXT, dt=DATE, n=INT), "dt")
JANUARY = date(2020, 1, 5)
EARLY_FEBRUARY = date(2020, 2, 9)
LATE_FEBRUARY = date(2020, 2, 10)
MARCH = date(2020, 3, 1)
ROWS = [
    ("a", JANUARY, 1),
    ("b", EARLY_FEBRUARY, 2),
    ("c", LATE_FEBRUARY, None),
    ("d", MARCH, 4),
    ("e", None, 5),
]


@pytest.fixture
def rows_of(spark):
    return lambda *rows: create_df(spark, LAYOUT.schema, "id dt n", *rows)


@pytest.fixture
def table(store, rows_of):
    notes = store.table(LAYOUT)
    notes.create(rows_of(*ROWS))
    return notes


def test_unwritten_table_is_empty(store):
    assert store.sales.read().isEmpty()
    assert store.sales.latest_date() is None
    assert store.horizon() is None


def test_read_between_filters_by_date_and_prunes_partitions(table):
    assert table.latest_date() == MARCH
    assert_same_rows(table.read_between(LATE_FEBRUARY), ROWS[2:4])
    single_day_df = table.read_between(LATE_FEBRUARY, LATE_FEBRUARY)
    assert_same_rows(single_day_df, [ROWS[2]])
    assert all("2020-02-01" in file for file in single_day_df.inputFiles())


def test_upsert_moves_rows_between_partitions_and_rewrites_only_affected_files(
    table, rows_of
):
    files_before = set(table.read().inputFiles())
    changes = [("a", MARCH, None), ("f", LATE_FEBRUARY, 6)]
    table.upsert(rows_of(*changes), ["id"])
    assert_same_rows(table.read(), [*ROWS[1:], *changes])
    rewritten_files = files_before - set(table.read().inputFiles())
    assert {Path(file).parent.name for file in rewritten_files} == {"period=2020-01-01"}
    assert [
        Path(folder).name for folder in table.unused_folders() if "period=" in folder
    ] == ["period=2020-01-01"]


def test_replace_since_keeps_earlier_and_undated_rows_and_empties_later_months(
    table, rows_of
):
    for _ in range(2):
        table.replace_since(LATE_FEBRUARY, rows_of(("x", LATE_FEBRUARY, 9)))
        assert_same_rows(table.read(), [*ROWS[:2], ROWS[4], ("x", LATE_FEBRUARY, 9)])


def test_writes_with_empty_input_are_noops(table, rows_of):
    table.replace_since(JANUARY, rows_of())
    table.replace_periods(rows_of())
    table.upsert(rows_of(), ["id"])
    assert table.append(rows_of()) == 0
    assert_same_rows(table.read(), ROWS)


def test_update_uses_original_values_and_skips_rows_where_condition_is_null(table):
    assignments = {
        "n": F.col("n") * 10,
        "id": F.col("n").cast("string"),
        "dt": F.lit(MARCH),
    }
    assert table.update(F.col("n") < 3, assignments) == 2
    assert_same_rows(table.read(), [("1", MARCH, 10), ("2", MARCH, 20), *ROWS[2:]])
    assert table.read_between(MARCH).count() == 3
    assert table.update(F.col("n") < 3, assignments) == 0


def test_update_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="no columns"):
        table.update(F.lit(True), {"m": F.lit(1)})


def test_delete_keeps_rows_where_condition_is_null(table):
    assert table.delete(F.col("n") != 4) == 3
    assert_same_rows(table.read(), ROWS[2:4])
    assert table.delete(F.col("n") != 4) == 0


@pytest.mark.parametrize(
    "change",
    [
        lambda table, df: table.create(df),
        lambda table, df: table.append(df),
        lambda table, df: table.upsert(df, ["id"]),
        lambda table, df: table.replace_since(JANUARY, df),
        lambda table, df: table.replace_periods(df),
        lambda table, _: table.update(
            F.col("n") > 1, {"n": F.raise_error("disk full")}
        ),
    ],
    ids=["create", "append", "upsert", "replace_since", "replace_periods", "update"],
)
def test_failed_write_raises_and_leaves_table_unchanged(table, change):
    failing_expr = F.when(F.col("id") == "d", F.raise_error("disk full")).otherwise(0)
    with pytest.raises(Exception, match="disk full"):
        change(table, table.read().withColumn("n", failing_expr))
    assert_same_rows(table.read(), ROWS)


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.delete(F.lit(True))
    assert table.read().isEmpty()
    assert_same_rows(snapshot_df, ROWS)


def test_concurrent_write_fails_on_commit_conflict(store, table, rows_of, monkeypatch):
    original_write = table._write

    def write_with_concurrent_commit(*args):
        store.table(LAYOUT).append(rows_of(("fast", None, 0)))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows_of(("slow", None, 0)))
    assert_same_rows(table.read(), [*ROWS, ("fast", None, 0)])


def test_added_column_is_null_for_existing_rows_and_old_schema_writes(
    spark, store, table, rows_of
):
    table.add_column("note", TEXT)
    table.append(rows_of(("new", MARCH, 0)).withColumn("note", F.lit("x")))
    table.append(rows_of(("old", MARCH, 0)))
    reopened = Store(spark, store.root).tables()["notes"]
    expected = [
        *((*row, None) for row in ROWS),
        ("new", MARCH, 0, "x"),
        ("old", MARCH, 0, None),
    ]
    assert_same_rows(reopened.read(), expected)
    with pytest.raises(ValueError, match="already"):
        table.add_column("NOTE", TEXT)
    table.create(rows_of(ROWS[0]))
    assert_same_rows(reopened.read(), ROWS[:1])


def test_append_allows_missing_columns_and_rejects_unknown_columns(spark, table):
    assert table.append(spark.sql("SELECT 7 AS N, 'f' AS id")) == 1
    with pytest.raises(ValueError, match="no columns"):
        table.append(spark.sql("SELECT 7 AS m, 'g' AS id"))
    assert_same_rows(table.read(), [*ROWS, ("f", None, 7)])


@pytest.mark.parametrize("ids", [["a"], ["x", "x"], [None]])
def test_duplicate_or_null_keys_are_rejected(store, rows_of, ids):
    table = store.table(replace(LAYOUT, key="id"))
    table.create(rows_of(*ROWS))
    with pytest.raises(ValueError, match="not a unique id"):
        table.append(rows_of(*((row_id, MARCH, 0) for row_id in ids)))
    with pytest.raises(ValueError, match="not a unique id"):
        table.update(F.col("n") > 3, {"id": F.lit(ids[0])})
    assert_same_rows(table.read(), ROWS)


def test_sql_date_filter_prunes_daily_partitions(spark, store):
    sales_rows = [(day, 1) for day in (JANUARY, LATE_FEBRUARY, None)]
    store.sales.create(create_df(spark, SALES, "dt expense_cnt", *sales_rows))
    store.sales.append(create_df(spark, SALES, "dt expense_cnt", (MARCH, 2)))
    recent_df = SqlConsole(store).select(
        "SELECT dt, expense_cnt FROM sales WHERE dt >= '2020-02-10'"
    )
    assert re.search(
        r"PartitionFilters: .*dt#\d+ >= 2020-02-10",
        get_query_plan(recent_df, "formatted"),
    )
    assert_same_rows(recent_df, [(LATE_FEBRUARY, 1), (MARCH, 2)])
    assert store.sales.read().schema == SALES


@pytest.mark.parametrize(
    "ending", ["; -- saved in March", ";\n/* a; b */ ;\n", " -- it's; fine"]
)
def test_sql_statement_allows_trailing_semicolon_and_comments(store, ending):
    assert_same_rows(
        SqlConsole(store).select(f"SELECT '; -- text'{ending}"), [("; -- text",)]
    )


def test_table_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="cannot name"):
        Layout("../elsewhere", LAYOUT.schema)
