"""Tests for the load jobs, daily refresh, ad-hoc SQL and report publishing."""

import csv
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, ParseException

from stockflow import schemas
from stockflow.files import SharedPath
from stockflow.functions.text import blanks_to_null
from stockflow.jobs import adhoc, loads, publishing
from stockflow.jobs.refresh import STEPS, DateOverrides, RefreshInputs, refresh
from stockflow.jobs.screening import quarantine_inputs
from stockflow.plans.directory import DIRECTORY_COLUMNS
from stockflow.plans.schedule import enrich_hours
from stockflow.settings import Settings
from stockflow.sources.delimited import read_csv
from stockflow.sources.store import LAYOUTS, Store
from stockflow.sources.workbooks import read_workbooks
from stockflow.sources.xlsx import Workbook
from tests.builders import create_df
from tests.compare import assert_same_rows, to_multiset

AS_OF = date(2020, 6, 24)
CHECKPOINT = date(2020, 1, 1)


def snapshot_tables(store):
    return {name: to_multiset(table.read()) for name, table in store.tables().items()}


def copy_to_sandbox(dataset):
    return Store.sandbox(
        dataset.spark, **{name: getattr(dataset, name) for name in LAYOUTS}
    )


def create_card_sales_df(spark, *days):
    columns = "date_report urf_code_uni product_id operation_id quantity"
    return create_df(
        spark,
        schemas.OPERATIONS,
        columns,
        *((day, "1_29_5", 435, 118, 7) for day in days),
    )


@pytest.fixture(scope="module")
def arrived(awkward):
    return RefreshInputs(
        awkward.tickets, awkward.auto_sheet, awkward.urgent_sheet, awkward.operations
    )


@pytest.fixture(scope="module")
def refreshed(awkward, arrived):
    """Return the table contents and the review after one uninterrupted refresh."""
    store = copy_to_sandbox(awkward)
    review = refresh(store, arrived, AS_OF, CHECKPOINT)
    return snapshot_tables(store), review


def test_load_requests_upserts_entire_row_from_latest_ticket(spark, store):
    store.fill(
        requests=create_df(
            spark, schemas.REQUESTS, "id status", ("A", "old"), ("B", "old")
        )
    )
    rows = [
        (1, "A", "draft"),
        (4, "A", ""),
        (2, "a", "new"),
        (3, "", "lost"),
        (5, None, "lost"),
    ]
    for _ in range(2):
        loads.load_requests(
            store, create_df(spark, schemas.TICKET_EXPORT, "row_no id status", *rows)
        )
        stored_df = store.requests.read().select("id", "status")
        assert_same_rows(stored_df, [("A", None), ("B", "old"), ("a", "new")])
        assert_same_rows(
            store.table(loads.REJECTED_TICKETS).read().select("row_no"), [(3,), (5,)]
        )


def test_load_requests_since_is_inclusive(spark, store):
    rows = [
        (1, "early", "1.4.20 8:59:59"),
        (2, "on time", "1.4.20 9:00"),
        (3, "untimed", "?"),
    ]
    tickets_df = create_df(spark, schemas.TICKET_EXPORT, "row_no id dttm", *rows)
    loads.load_requests(store, tickets_df, since=datetime(2020, 4, 1, 9))
    assert_same_rows(store.requests.read().select("id"), [("on time",)])


def test_urgent_delivery_overrides_auto_sheet_and_uses_request_branch(spark, store):
    store.fill(
        requests=create_df(spark, schemas.REQUESTS, "id vsp", ("A", "0001_00001"))
    )
    auto_rows = [(9, "A", "2/2", 1), (8, "B", "29/2", 1)]
    loads.load_deliveries(
        store,
        create_df(spark, schemas.AUTO_SHEET, "row_no id vsp delivery_cnt", *auto_rows),
        create_df(
            spark,
            schemas.URGENT_SHEET,
            "row_no id amount",
            (1, "A", "40,00"),
            (2, "C", None),
        ),
    )
    assert_same_rows(
        store.deliveries.read().select("id", "vsp", "delivery_cnt", "delivery_type"),
        [("A", "0001_00001", 2, 1), ("B", "8647_00002", 100, 0), ("C", None, 0, 1)],
    )


def test_sales_rerun_reuses_start_date_after_table_shrinks(spark, store):
    days = [date(2020, 3, day_of_month) for day_of_month in (1, 7, 20)]
    store.fill(
        sales=create_df(
            spark, schemas.SALES, "dt expense_cnt", *((day, 1) for day in days)
        )
    )
    for _ in range(2):
        start_date = loads.refresh_sales(
            store, create_card_sales_df(spark, *days[:2]), run="today"
        )
        assert start_date == date(2020, 3, 6)
        assert_same_rows(
            store.sales.read().select("dt", "expense_cnt"), zip(days, (1, 7))
        )


def test_running_steps_individually_matches_full_refresh(awkward, arrived, refreshed):
    store = copy_to_sandbox(awkward)
    *load_results, review = (
        refresh(store, arrived, AS_OF, CHECKPOINT, [step]) for step in STEPS
    )
    assert load_results == [None] * 4
    assert snapshot_tables(store) == refreshed[0]
    assert_same_rows(review.rows, refreshed[1].rows)


def test_refresh_cleans_up_scratch_folders_on_success_and_failure(
    awkward, arrived, monkeypatch
):
    def make_folder_spy(folder, temporary=False):
        created_folders.append(folder)
        make_folder(folder, temporary)

    store = copy_to_sandbox(awkward)
    created_folders = []
    make_folder = SharedPath.make_folder
    monkeypatch.setattr(SharedPath, "make_folder", make_folder_spy)
    review = refresh(store, arrived, AS_OF, CHECKPOINT)
    with pytest.raises(ValueError, match="file_format"):
        refresh(store, arrived, AS_OF, CHECKPOINT, ["review"], file_format="unknown")
    assert created_folders
    assert not any(folder.exists() for folder in created_folders)
    assert not review.rows.isEmpty()


def test_refresh_with_date_overrides_is_idempotent(awkward, arrived):
    store = copy_to_sandbox(awkward)
    steps = ["requests", "sales", "snapshot"]
    dates = DateOverrides(date(2020, 3, 1), date(2020, 3, 1), date(2020, 3, 20))
    refresh(store, arrived, AS_OF, steps=steps, dates=dates)
    first_run_state = snapshot_tables(store)
    refresh(store, arrived, AS_OF, steps=steps, dates=dates)
    assert snapshot_tables(store) == first_run_state


def test_refresh_exports_review(spark, refreshed):
    review = refreshed[1]
    assert not review.rows.isEmpty()
    exported_df = read_csv(spark, review.folder, review.rows.schema)
    assert_same_rows(exported_df, blanks_to_null(review.rows))


def test_refresh_recovers_from_commit_failure_on_each_table(
    spark, awkward, arrived, refreshed
):
    def fail_commit(*_):
        raise InterruptedError

    root, (final_state, _) = copy_to_sandbox(awkward).root, refreshed
    initial_state = snapshot_tables(Store(spark, root))
    tables = list(LAYOUTS)
    for index, name in enumerate(tables):
        store = Store(spark, root)
        getattr(store, name)._commit = fail_commit
        with suppress(InterruptedError):
            refresh(store, arrived, AS_OF)
        state = snapshot_tables(Store(spark, root))
        assert all(state[table] == final_state[table] for table in tables[:index])
        assert all(
            state[table] == initial_state[table] != final_state[table]
            for table in tables[index:]
        )
    refresh(Store(spark, root), arrived, AS_OF, steps=STEPS[:-1])
    assert snapshot_tables(Store(spark, root)) == final_state


def test_refresh_validates_steps_before_writing(store, awkward):
    with pytest.raises(ValueError, match="Unknown steps"):
        refresh(store, RefreshInputs(), AS_OF, steps=["everything"])
    with pytest.raises(ValueError, match=r"No input .*deliveries.*sales"):
        refresh(store, RefreshInputs(tickets=awkward.tickets), AS_OF)
    assert store.requests.read().isEmpty()


def test_invalid_rows_are_quarantined_unmodified(spark, awkward, tmp_path):
    source_dfs = awkward.tickets, awkward.auto_sheet, awkward.urgent_sheet
    faults_df = quarantine_inputs(*source_dfs, awkward.requests, str(tmp_path))
    for source, source_df in zip(("tickets", "auto_sheet", "urgent_sheet"), source_dfs):
        quarantined_df = spark.read.parquet(str(tmp_path / source))
        expected_df = faults_df.filter(faults_df.source_name == source)
        assert_same_rows(
            quarantined_df.selectExpr("row_no", "explode(faults)"),
            expected_df["row_no", "fault"],
        )
        assert quarantined_df.drop("faults").exceptAll(source_df).isEmpty()
    counts_df = spark.read.csv(
        str(tmp_path / "counts"), sep=";", header=True, inferSchema=True
    )
    assert_same_rows(counts_df, faults_df.groupBy("source_name", "fault").count())


def test_named_parameters_prevent_sql_injection(spark):
    tables = {"notes": spark.createDataFrame([("a",), ("' OR '1'='1",)], "note string")}
    query = "SELECT * FROM notes WHERE note = :note;\n"
    result_df = adhoc.select(spark, query, tables, {"note": "' OR '1'='1"})
    assert_same_rows(result_df, [("' OR '1'='1",)])


def test_select_rejects_invalid_queries_and_ddl(spark):
    with pytest.raises(AnalysisException):
        adhoc.select(spark, "SELECT absent FROM notes", {"notes": spark.range(1)})
    with pytest.raises(ParseException):
        adhoc.select(spark, "DROP VIEW notes", {"notes": spark.range(1)})


@pytest.mark.parametrize("size", [50, 1000])
def test_preview_preserves_query_order(spark, scattered, size):
    tables = {"numbers": spark.range(size)}
    result_df = adhoc.select(spark, "SELECT * FROM numbers ORDER BY id DESC", tables)
    assert_same_rows(
        adhoc.preview(result_df), [(n, size - n) for n in range(1, min(size, 200) + 1)]
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet", "xlsx"])
def test_directory_prefers_master_data_and_keeps_all_listed_branches(
    spark, awkward, tmp_path, file_format
):
    branch_rows = [
        ("1_17_5", 99, "Омск", "300041, Тула, 12"),
        ("", 18, "Омск", "300041, Тула, 12"),
    ]
    master_rows = [
        ("0010017005", "г. Тула", "'12"),
        ("0010017005", "", "13"),
        ("0010017006", "x", ""),
    ]
    output_dir = str(tmp_path / "out")
    directory_df = publishing.publish_directory(
        create_df(
            spark, schemas.BRANCH_LIST, "urf_code gosb city ul_address", *branch_rows
        ),
        create_df(spark, schemas.BRANCH_MASTER, "vsp_code city house", *master_rows),
        awkward.divisions,
        output_dir,
        file_format,
    )
    assert_same_rows(
        directory_df.select(
            "gosb_name", "vsp_mod", "city", "fact_address", "adr_equal"
        ),
        [
            ("Управление 0", "0017_00005", "г. Тула", "г. Тула, 12", "Совпадает"),
            ("Управление 0", "0017_00005", "Омск", "13", "Не совпадает"),
            ("Управление 1", "0018_новое", "Омск", "", "Не совпадает"),
        ],
    )
    reader = {"csv": read_csv, "xlsx": read_workbooks}.get(file_format)
    exported_df = (
        reader(spark, output_dir, directory_df.schema)
        if reader
        else spark.read.parquet(output_dir)
    )
    assert tuple(exported_df.columns) == DIRECTORY_COLUMNS
    assert_same_rows(exported_df.fillna(""), directory_df)


def test_schedule_is_partitioned_by_region_sorted_and_captioned(
    sample, scattered, tmp_path
):
    schedule_df = publishing.publish_schedule(
        sample.hours, sample.divisions, str(tmp_path / "out")
    )
    row_counts = dict(schedule_df.groupBy("tb_code").count().collect())
    assert {folder.name for folder in tmp_path.glob("out/*=*")} == {
        f"tb_code={c}" for c in row_counts
    }
    for region_code, row_count in row_counts.items():
        files = sorted(tmp_path.glob(f"out/tb_code={region_code}/*.csv"))
        file_lines = (
            file.read_text(encoding="utf-8").splitlines(keepends=True) for file in files
        )
        rows = [
            row for lines in file_lines for row in csv.DictReader(lines, delimiter=";")
        ]
        assert [int(row["row_num"]) for row in rows] == list(range(1, row_count + 1))
        assert {"fa_metro" in row for row in rows} == {region_code == "cap"}
        assert {row["caption"] for row in rows} == {
            "С 30 марта 2020г. по 19 апреля 2020г."
        }


def test_schedule_workbooks_have_caption_in_first_row(spark, awkward, tmp_path):
    branches = [("Столичный округ", 2), ("Столичный округ", 1), ("Речной округ", 3)]
    rows = ((*branch, date(2020, 5, 1), "Парк") for branch in branches)
    hours_df = create_df(spark, schemas.OPENING_HOURS, "tb vsp dt fa_metro", *rows)
    options = {
        "file_format": "xlsx",
        "settings": Settings(caption_suffix=" - выходной"),
    }
    publishing.publish_schedule(
        hours_df, awkward.divisions, str(tmp_path / "out"), **options
    )

    def check_caption_and_select_columns(first_row):
        assert first_row == {"A": "01 мая 2020г. - выходной"}
        return "ACK"

    def read_rows(region_code):
        (file,) = tmp_path.glob(f"out/tb_code={region_code}/*.xlsx")
        return [
            *Workbook(file.read_bytes()).records(0, check_caption_and_select_columns)
        ]

    assert read_rows("cap") == [
        ["row_num", "vsp", "fa_metro"],
        ["1", "1", "Парк"],
        ["2", "2", "Парк"],
    ]
    assert read_rows("rec") == [["row_num", "vsp", None], ["1", "3", None]]


@pytest.mark.parametrize(
    ("premium", "corporate", "units"),
    [(False, False, [3]), (True, False, [1, 3]), (False, True, [2, 3])],
)
def test_schedule_premium_and_corporate_filters(
    spark, awkward, tmp_path, premium, corporate, units
):
    branches = [(1, 1, None), (2, 0, "обслуживание юридических лиц"), (3, None, None)]
    rows = (("Речной округ", date(2020, 5, branch[0]), *branch) for branch in branches)
    hours_df = create_df(
        spark, schemas.OPENING_HOURS, "tb dt vsp vip category_serv", *rows
    )
    output_dir = str(tmp_path / "out")
    schedule_df = publishing.publish_schedule(
        hours_df, awkward.divisions, output_dir, premium, corporate
    )
    expected = [(unit, "С 01 мая 2020г. по 03 мая 2020г.") for unit in units]
    assert_same_rows(schedule_df.select("vsp", "caption"), expected)


def test_enrich_hours_left_joins_open_days_to_master_data(spark):
    hours_rows = [
        ("001_17_5", "9-18"),
        ("001_17_5", ""),
        ("001_17_6", "9-18"),
        (None, "9-18"),
    ]
    master_rows = [("0010017005", "Тула"), ("0010017005", "Омск"), (None, "Тверь")]
    enriched_df = enrich_hours(
        create_df(spark, schemas.BRANCH_HOURS, "vsp_name worktime", *hours_rows),
        create_df(spark, schemas.BRANCH_MASTER, "vsp_code city", *master_rows),
    )
    assert_same_rows(
        enriched_df.select("vsp_mod", "fact_address"),
        [
            ("0017_00005", "Тула"),
            ("0017_00005", "Омск"),
            ("0017_00006", None),
            (None, None),
        ],
    )
