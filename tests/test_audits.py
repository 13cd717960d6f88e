"""Test audits against hand-computed results and check that corrections are idempotent."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.functions.keys import remap_prefix
from stockflow.jobs.loads import replay_sales_refreshes
from stockflow.jobs.publishing import publish_delivery_audit
from stockflow.plans.audits import reconcile_sales
from stockflow.queries import adhoc, sales, stock
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.delimited import read_csv
from stockflow.sources.store import Store
from tests.builders import create_df
from tests.compare import assert_same_rows

MARCH, APRIL = date(2020, 3, 1), date(2020, 4, 1)


def test_delivery_audit_reports_each_finding_type(spark, tmp_path):
    request_ids = ["matched", "short", "excess", "doubled", "unreadable", "withdrawn"]
    requests_df = create_df(
        spark,
        schemas.REQUESTS,
        "id order_count",
        *((name, 100) for name in request_ids),
    )
    format_description = "Заказ SIM-карт Количество: {}".format
    ticket_versions = [
        (1, "short", format_description(100)),
        (2, "short", format_description(300)),
    ]
    auto_rows = [
        (1, "matched", 5),
        (2, "matched", 1),
        (3, "short", 1),
        (4, "doubled", 1),
    ]
    auto_rows += [
        (5, "withdrawn", 1),
        (6, "withdrawn", 0),
        (7, "unrequested", 1),
        (8, "", 1),
    ]
    parcels = [
        (1, "excess", "4000,00"),
        (2, "doubled", "20,00"),
        (3, "unreadable", "many"),
    ]
    urgent_rows = [
        *((*parcel, "Доставлен") for parcel in parcels),
        (4, "matched", "20,00", "В пути"),
    ]
    audit_df = publish_delivery_audit(
        create_df(
            spark, schemas.TICKET_EXPORT, "row_no id full_desc", *ticket_versions
        ),
        create_df(spark, schemas.AUTO_SHEET, "row_no id delivery_cnt", *auto_rows),
        create_df(
            spark, schemas.URGENT_SHEET, "row_no id amount order_status", *urgent_rows
        ),
        requests_df,
        str(tmp_path / "audit"),
    )
    gaps = dict(
        matched=0, short=-200, excess=100, doubled=1, unreadable=None, unrequested=None
    )
    assert_same_rows(
        audit_df["id", "finding", "gap"], ((name, name, gaps[name]) for name in gaps)
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "audit"), audit_df.schema), audit_df
    )


@pytest.mark.parametrize(
    ("reload_days", "start", "missed"), [(14, 17, (4, 1)), (30, 1, (0, 0))]
)
def test_late_arriving_sale_outside_reload_window_is_missed(
    spark, store, reload_days, start, missed
):
    bookings = [(31, MARCH, 1), (17, APRIL, 2), (16, APRIL, 4)]
    operations_df = create_df(
        spark,
        schemas.OPERATIONS,
        "product_id operation_id date_report date_month quantity",
        *(
            (435, 118, MARCH.replace(day=day), month, quantity)
            for day, month, quantity in bookings
        ),
    )
    run_dates = [MARCH.replace(day=31), APRIL.replace(day=30)]
    reload_starts = replay_sales_refreshes(
        store, operations_df, run_dates, Settings(reload_days=reload_days)
    )
    assert reload_starts == {
        run_dates[0]: DEFAULTS.history_start,
        run_dates[1]: MARCH.replace(day=start),
    }
    monthly_df = reconcile_sales(store.sales.read(), operations_df)
    assert_same_rows(
        monthly_df["warehouse_units", "missed_units", "differing_days"], [(7, *missed)]
    )


def test_reconciliation_warehouse_totals_match_full_load(spark, awkward_folder):
    by_month = sales.missed_late_sales(spark, awkward_folder, run_dates=[]).groupBy(
        "month_start"
    )
    full_load_df = sales.initial_sales_load(spark, awkward_folder)
    assert_same_rows(
        by_month.sum("warehouse_units"), full_load_df["month_start", "units"]
    )


def test_delivery_reconciliation_leaves_no_orphans_and_is_idempotent(
    spark, awkward, awkward_folder
):
    deliveries_df = adhoc.sql_reconcile_deliveries(spark, awkward_folder)[
        schemas.DELIVERIES.names
    ]
    assert deliveries_df.join(awkward.requests, "id", "left_anti").isEmpty()
    store = Store.sandbox(spark, requests=awkward.requests, deliveries=deliveries_df)
    rerun_df = adhoc.sql_reconcile_deliveries(spark, store.root)
    assert_same_rows(rerun_df, ((*row, 0, 0, 0) for row in deliveries_df.collect()))


def test_remapping_removes_retired_codes_and_is_idempotent(
    spark, sample, sample_folder
):
    impact = stock.retired_key_impact(spark, sample_folder).collect()
    assert impact
    assert not [
        r
        for r in impact
        if r.kind == "request" and (r.new_vsp or "").startswith("0029")
    ]
    remapped_cols = {"vsp": remap_prefix(F.col("vsp"), DEFAULTS.division_successors)}
    store = Store.sandbox(
        spark,
        requests=sample.requests.withColumns(remapped_cols),
        deliveries=sample.deliveries.withColumns(remapped_cols),
        sales=sample.sales,
        balances=sample.balances,
    )
    assert stock.retired_key_impact(spark, store.root).isEmpty()
