"""End-to-end CLI tests, from input files in their production formats to published output."""

from datetime import date

import pytest

from stockflow import schemas
from stockflow.cli import main
from stockflow.jobs.refresh import RefreshInputs, refresh
from stockflow.models import artifacts
from stockflow.plans.audits import audit_deliveries
from stockflow.queries import sales, stock
from stockflow.sources import inputs, xlsx
from stockflow.sources.delimited import csv_writer
from stockflow.sources.store import LAYOUTS, Store
from stockflow.sources.workbooks import write_workbooks
from tests.builders import create_df
from tests.compare import assert_same_rows


@pytest.fixture
def stockflow(spark, capsys, monkeypatch):
    monkeypatch.setattr("stockflow.cli.build_session", lambda: spark)

    def run(*args, **options):
        option_pairs = [
            (f"--{name.replace('_', '-')}", value) for name, value in options.items()
        ]
        main([str(arg) for arg in (*args, *sum(option_pairs, ()))])
        return capsys.readouterr().out.strip()

    return run


@pytest.fixture
def files(awkward, tmp_path):
    """Write the three exports as users supply them: in row order, without ``row_no``."""
    tickets_df, auto_sheet_df, urgent_sheet_df = (
        df.orderBy("row_no").drop("row_no")
        for df in (awkward.tickets, awkward.auto_sheet, awkward.urgent_sheet)
    )
    paths = {
        name: str(tmp_path / name) for name in ("tickets", "auto_sheet", "urgent_sheet")
    }
    csv_writer(tickets_df).option("maxRecordsPerFile", 100).save(paths["tickets"])
    write_workbooks(auto_sheet_df, paths["auto_sheet"], rows_per_workbook=100)
    write_workbooks(urgent_sheet_df, paths["urgent_sheet"], rows_per_workbook=100)
    return paths


def test_import_screen_refresh_and_status(
    spark, stockflow, awkward, store, files, tmp_path
):
    as_of = date(2020, 6, 24)
    checkpoint = date(2020, 1, 1)
    stockflow("import", store=store.root, extracts=awkward.folder)
    assert "superseded" in stockflow(
        "screen", store=store.root, out=tmp_path / "faulty", **files
    )
    output_path = stockflow(
        "refresh",
        store=store.root,
        as_of=as_of,
        checkpoint=checkpoint,
        operations=f"{awkward.folder}/branch_operations.parquet",
        format="parquet",
        **files,
    )
    sandbox = Store.sandbox(spark, **{name: getattr(awkward, name) for name in LAYOUTS})
    refresh_inputs = RefreshInputs(
        awkward.tickets, awkward.auto_sheet, awkward.urgent_sheet, awkward.operations
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        refresh(sandbox, refresh_inputs, as_of, checkpoint).rows,
    )
    assert "20.06.2020" in stockflow("status", store=store.root, as_of=as_of)
    assert "2020-06-20" in stockflow("query", "source_freshness", folder=store.root)
    stockflow("backfill", store=store.root)
    assert not store.balances.read_between(
        date(2020, 5, 31), date(2020, 5, 31)
    ).isEmpty()
    unused_paths = tuple(
        stockflow("unused", store=store.root).replace("file:", "file://").split()
    )
    assert any("/sales/data/" in path for path in unused_paths)
    assert not any(
        file.startswith(unused_paths) for file in store.sales.read().inputFiles()
    )


def test_delivery_and_late_sales_audits(
    spark, stockflow, awkward, store, files, tmp_path
):
    store.fill(requests=awkward.requests)
    del files["auto_sheet"]
    sheet_path, audit_path, missed_path = (
        str(tmp_path / name) for name in ("sheet", "audit", "missed")
    )
    csv_writer(awkward.auto_sheet.orderBy("row_no").drop("row_no")).save(sheet_path)
    stdout = stockflow(
        "audit",
        store=store.root,
        auto_csv=sheet_path,
        out=audit_path,
        format="parquet",
        **files,
    )
    assert "unrequested" in stdout
    source_dfs = (
        awkward.tickets,
        awkward.auto_sheet,
        awkward.urgent_sheet,
        awkward.requests,
    )
    assert_same_rows(spark.read.parquet(audit_path), audit_deliveries(*source_dfs))

    query_args = ("--set", "run_dates=2020-04-30,2020-06-30", "reload_days=3")
    stockflow(
        "query",
        "missed_late_sales",
        *query_args,
        folder=awkward.folder,
        out=missed_path,
    )
    run_dates = [date(2020, 4, 30), date(2020, 6, 30)]
    expected_df = sales.missed_late_sales(
        spark, awkward.folder, run_dates, reload_days=3
    )
    assert_same_rows(spark.read.parquet(missed_path), expected_df)


def test_sql_commands(stockflow, store):
    def sql(*args, **options):
        return stockflow(*args, store=store.root, **options)

    sql("create", "notes", sql="SELECT id AS n, DATE '2020-01-01' AS dt FROM range(5)")
    assert (
        sql("insert", "notes", sql="SELECT :n AS n, NULL AS dt", values="n=9")[-1]
        == "1"
    )
    sql("add-column", "notes", "note", "string")
    assert sql("update", "notes", set="note = 'a=' || n", where="n >= 3")[-1] == "3"
    assert sql("delete", "notes", where="dt IS NOT NULL AND n < 4")[-1] == "4"
    assert_same_rows(
        store.tables()["notes"].read().drop("dt"), [(4, "a=4"), (9, "a=9")]
    )
    assert "|2      |a=9 |" in sql("select", sql="SELECT note FROM notes ORDER BY n")
    with pytest.raises(SystemExit, match="no table"):
        sql("delete", "absent", where="true")


def test_delivery_and_late_sales_audits(
    spark, stockflow, awkward, store, files, tmp_path
):
    store.fill(requests=awkward.requests)
    del files["auto_sheet"]
    sheet_path, audit_path, missed_path = (
        str(tmp_path / name) for name in ("sheet", "audit", "missed")
    )
    csv_writer(awkward.auto_sheet.orderBy("row_no").drop("row_no")).save(sheet_path)
    stdout = stockflow(
        "audit",
        store=store.root,
        auto_csv=sheet_path,
        out=audit_path,
        format="parquet",
        **files,
    )
    assert "unrequested" in stdout
    source_dfs = (
        awkward.tickets,
        awkward.auto_sheet,
        awkward.urgent_sheet,
        awkward.requests,
    )
    assert_same_rows(spark.read.parquet(audit_path), audit_deliveries(*source_dfs))

    query_args = ("--set", "run_dates=2020-04-30,2020-06-30", "reload_days=3")
    stockflow(
        "query",
        "missed_late_sales",
        *query_args,
        folder=awkward.folder,
        out=missed_path,
    )
    run_dates = [date(2020, 4, 30), date(2020, 6, 30)]
    expected_df = sales.missed_late_sales(
        spark, awkward.folder, run_dates, reload_days=3
    )
    assert_same_rows(spark.read.parquet(missed_path), expected_df)


def test_sql_commands_support_subqueries_and_column_subsets(
    spark, stockflow, store, tmp_path
):
    def sql(*args, **options):
        return stockflow(*args, store=store.root, **options)

    store.fill(
        requests=create_df(spark, schemas.REQUESTS, "id vsp", ("R1", "A"), ("R2", "B"))
    )
    sql_file = tmp_path / "insert.sql"
    sql_file.write_text(
        "SELECT 1 AS delivery_type, 'R' || id AS id FROM range(3); -- three parcels"
    )
    assert sql("insert", "deliveries", file=sql_file)[-1] == "3"
    with pytest.raises(ValueError, match="not a unique id"):
        sql("insert", "deliveries", sql="SELECT 'R1' AS id")
    assert (
        sql("delete", "deliveries", where="id NOT IN (SELECT id FROM requests)")[-1]
        == "1"
    )
    set_clause = "vsp = (SELECT vsp FROM requests WHERE requests.id = deliveries.id)"
    where_clause = "id IN (SELECT id FROM requests WHERE vsp = 'B')"
    assert sql("update", "deliveries", set=set_clause, where=where_clause)[-1] == "1"
    deliveries_df = store.deliveries.read()["id", "vsp", "delivery_type", "dt"]
    assert_same_rows(deliveries_df, [("R1", None, 1, None), ("R2", "B", 1, None)])


def test_refresh_respects_date_overrides(spark, stockflow, store, tmp_path):
    description = "Остаток: 50 Отделение: 38-17-5"
    ticket_rows = [
        ("old", "1.3.2020 11:59", description),
        ("new", "1.3.2020 12:00", description),
    ]
    sales_rows = [
        (435, 118, "38_17_5", date(2020, 3, day), day) for day in (2, 3, 4, 5)
    ]
    columns = "product_id operation_id urf_code_uni date_report quantity"
    tickets_path = str(tmp_path / "tickets")
    operations_path = str(tmp_path / "operations")
    csv_writer(
        create_df(spark, schemas.TICKET_EXPORT, "id dttm full_desc", *ticket_rows)
    ).save(tickets_path)
    create_df(spark, schemas.OPERATIONS, columns, *sales_rows).write.parquet(
        operations_path
    )
    stockflow(
        *("refresh", "--steps", "requests", "sales", "snapshot"),
        store=store.root,
        as_of="2020-03-20",
        tickets=tickets_path,
        operations=operations_path,
        tickets_since="2020-03-01 12:00",
        reload_start="2020-03-03",
        ledger_end="2020-03-04",
    )
    assert_same_rows(store.requests.read().select("id"), [("new",)])
    assert_same_rows(store.sales.read().select("expense_cnt"), [(3,), (4,), (5,)])
    assert_same_rows(store.balances.read(), [("0017_00005", 43, date(2020, 3, 4))])


def test_queries_save_model_and_sketches(spark, stockflow, awkward_folder, tmp_path):
    model_path = str(tmp_path / "model")
    sketches_path = str(tmp_path / "sketches")
    stockflow(
        "query",
        "demand_forecast",
        folder=awkward_folder,
        set=f"model_folder={model_path}",
    )
    assert artifacts.load_model(model_path).stages[0].numFeatures == 4
    assert artifacts.read_metrics(spark, model_path)["examples"] > 0
    sketch_param = f"sketch_folder={sketches_path}"
    stockflow("query", "approx_active_sellers", folder=awkward_folder, set=sketch_param)
    assert "sketch" in spark.read.parquet(sketches_path).columns


def test_branch_reports(spark, stockflow, awkward, tmp_path):
    def workbook(filename, **cells):
        column_letters, row = "", []
        while cells:
            column_letters = xlsx.next_column_letters(column_letters)
            row.append(cells.pop(column_letters, None))
        (tmp_path / filename).write_bytes(
            xlsx.build_workbook({"List ": [["any header"], row]})
        )
        return tmp_path / filename

    def read_report(name):
        return spark.read.csv(
            str(tmp_path / name), sep=";", header=True, multiLine=True
        )

    divisions_path, hours_path, master_path = (
        str(tmp_path / name) for name in ("divisions", "hours", "master")
    )
    write_workbooks(awkward.divisions, divisions_path)
    (tmp_path / "words.toml").write_text('address_match = "ok"')
    stockflow(
        "--settings",
        tmp_path / "words.toml",
        "directory",
        list=workbook("list.xlsx", D="38_17_5", AH="до 1.2.20"),
        list_sheet="List ",
        master=workbook("master.xlsx", A="0380017005", CZ="Тульская"),
        divisions=divisions_path,
        out=tmp_path / "directory",
    )
    directory_df = read_report("directory")[
        "gosb_name", "subj_rf", "dt_kun", "adr_equal"
    ]
    assert_same_rows(directory_df, [("Управление 0", "Тульская", "1.2.20", "ok")])

    csv_writer(awkward.hours, inputs.LEGACY_ENCODING).save(hours_path)
    stockflow(
        "schedule",
        "--with-premium",
        hours=hours_path,
        divisions=divisions_path,
        out=tmp_path / "duty",
    )
    assert "fa_metro" in read_report("duty/tb_code=cap").columns

    write_workbooks(awkward.hours, f"{hours_path}.xlsx")
    csv_writer(awkward.master, inputs.LEGACY_ENCODING).save(master_path)
    stockflow(
        "hours", hours=f"{hours_path}.xlsx", master=master_path, out=tmp_path / "open"
    )
    assert not read_report("open").filter("fact_address IS NOT NULL").isEmpty()


def test_query_accepts_typed_parameters(spark, stockflow, awkward_folder, tmp_path):
    output_path = tmp_path / "out"
    end_date = date(2020, 2, 1)
    stockflow(
        "query",
        "closing_stock",
        folder=awkward_folder,
        set=f"end={end_date}",
        out=output_path,
    )
    assert_same_rows(
        spark.read.parquet(str(output_path)),
        stock.closing_stock(spark, awkward_folder, end_date),
    )
    with pytest.raises(SystemExit, match="no parameter"):
        stockflow(
            "query", "closing_stock", folder=awkward_folder, set="until=2020-02-01"
        )


@pytest.mark.parametrize(
    ("kind", "arrivals", "table"),
    [
        ("tickets", {"": "tickets"}, "requests"),
        ("operations", {"": "operations"}, "daily_sales"),
        (
            "history",
            {name: name for name in ("requests", "deliveries", "sales")},
            "stock_changes",
        ),
    ],
)
def test_stream_populates_target_table(
    stockflow, awkward, store, tmp_path, kind, arrivals, table
):
    for subfolder, extract_name in arrivals.items():
        getattr(awkward, extract_name).write.parquet(
            str(tmp_path / "inbox" / subfolder)
        )
    stockflow("stream", kind, store=store.root, inbox=tmp_path / "inbox")
    assert not store.tables()[table].read().isEmpty()
