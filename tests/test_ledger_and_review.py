"""Tests for the ledger and request review, using a history small enough to verify by hand."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.history import History
from stockflow.jobs import snapshots
from stockflow.plans import corrections, stock
from stockflow.plans.ledger import build_ledger
from stockflow.plans.review import review_as_filed, review_requests
from stockflow.settings import Settings
from tests.builders import create_df
from tests.compare import assert_same_rows, to_multiset


def day(day_of_month):
    return date(2020, 1, day_of_month)


@pytest.fixture(scope="module")
def history(spark):
    requests = [
        ("R1", datetime(2020, 1, 6, 9), "A", "a", 10, 0, "Закрыто"),
        ("R2", datetime(2020, 1, 6, 15), "A", "a", 25, 0, "В работе"),
        ("R3", datetime(2020, 1, 7, 10), "B", "b", 50, 0, "В работе"),
    ]
    deliveries = [
        ("D1", "A", day(2), 100),
        ("D2", "A", day(2), 100),
        ("D3", "A", day(5), 40),
        ("D4", "A", day(6), 60),
        ("D5", "B", day(3), 200),
        ("D6", "B", day(9), 100),
    ]
    sales = [
        ("A", 3, 20),
        ("A", 3, 10),
        ("A", 4, 90),
        ("A", 6, 5),
        ("A", 7, 5),
        ("B", 2, 7),
    ]
    return History(
        create_df(
            spark,
            schemas.REQUESTS,
            "id dttm vsp dep_id balance order_type status",
            *requests
        ),
        create_df(spark, schemas.DELIVERIES, "id vsp dt delivery_cnt", *deliveries),
        create_df(
            spark,
            schemas.SALES,
            "vsp dt expense_cnt",
            *((b, day(d), n) for b, d, n in sales)
        ),
    )


def test_ledger_deduplicates_deliveries_floors_at_zero_and_resets_to_reported_balance(
    history,
):
    ledger = build_ledger(history)
    assert ledger.end == day(7)
    assert_same_rows(
        ledger.rows.select("vsp", F.day("dt"), "phase", "balance", "real_balance"),
        [
            ("A", 2, 1, 100, None),
            ("A", 3, 0, 70, 70),
            ("A", 4, 0, 0, -20),
            ("A", 5, 1, 40, 40),
            ("A", 6, 0, 25, 35),
            ("A", 6, 1, 85, 85),
            ("A", 7, 0, 80, 80),
            ("B", 2, 0, 0, None),
            ("B", 3, 1, 200, 200),
            ("B", 7, 0, 50, 200),
        ],
    )
    assert_same_rows(ledger.closing_stock(), [("A", 80, day(7)), ("B", 50, day(7))])


def test_reported_balance_overrides_same_day_delivery_when_netting(history):
    closing_df = build_ledger(history, net_same_day=True).closing_stock()
    assert_same_rows(closing_df, [("A", 20, day(7)), ("B", 50, day(7))])


def test_start_is_exclusive_and_end_is_inclusive(history):
    assert_same_rows(
        build_ledger(history, day(3), day(5)).closing_stock(), [("A", 40, day(5))]
    )
    assert_same_rows(
        build_ledger(history, day(7), day(9)).closing_stock(), [("B", 100, day(9))]
    )


def test_overflow_nulls_balances_only_until_next_report(spark, history):
    overflow_rows = [("R0", datetime(2020, 1, 4), "A", 2**63 - 1)]
    requests_df = history.requests.union(
        create_df(spark, schemas.REQUESTS, "id dttm vsp balance", *overflow_rows)
    )
    ledger = build_ledger(replace(history, requests=requests_df))
    assert_same_rows(
        ledger.rows.filter("balance IS NULL").select("dt"), [(day(4),), (day(5),)]
    )
    assert_same_rows(ledger.closing_stock(), build_ledger(history).closing_stock())


def test_large_offsetting_values_do_not_lose_precision(spark, history):
    report = ("R", datetime(2020, 1, 1), "A", 3 * 10**16 + 7)
    sale = ("A", day(2), 3 * 10**16)
    large_value_history = History(
        create_df(spark, schemas.REQUESTS, "id dttm vsp balance", report),
        history.deliveries.limit(0),
        create_df(spark, schemas.SALES, "vsp dt expense_cnt", sale),
    )
    assert_same_rows(
        build_ledger(large_value_history, end=day(2)).closing_stock(),
        [("A", 7, day(2))],
    )


def test_point_in_time_flags_ignore_later_events(spark, history):
    def get_flags(input_history):
        review_df = review_as_filed(
            input_history, build_ledger(input_history, end=date.max), date(2020, 3, 20)
        )
        flags_df = review_df.select("id", "id_prev_delivery", "calc_balance", "flags")
        return flags_df.filter("id <> 'R9'")

    earlier_requests = [("R0", datetime(2019, 12, 20), "B", 0, 0, "В работе")]
    later_requests = [("R9", datetime(2020, 1, 8), "B", 0, 0, "В работе")]
    delivery_batches = [("D0", "B", date(2019, 11, 2), 30)], [
        ("R0", "B", date(2020, 3, 2), 500)
    ]
    for requests, deliveries in zip(
        (earlier_requests, later_requests), delivery_batches
    ):
        requests_df = create_df(
            spark, schemas.REQUESTS, "id dttm vsp balance order_type status", *requests
        )
        deliveries_df = create_df(
            spark, schemas.DELIVERIES, "id vsp dt delivery_cnt", *deliveries
        )
        history = replace(history, requests=history.requests.union(requests_df))
        history = replace(history, deliveries=history.deliveries.union(deliveries_df))
        assert_same_rows(
            get_flags(history),
            [
                ("R0", "D0", 30, ""),
                ("R2", "D3", 40, "repeat; delivered_this_month; "),
                ("R3", "D5", 200, "delivered_this_month; surplus; "),
            ],
        )


def test_resumed_ledger_matches_full_replay_iff_snapshot_has_no_drift(spark, history):
    balances_by_day = {
        2: [("A", 100), ("B", -4)],
        3: [("A", 70)],
        4: [("B", 150), ("B", 50)],
        5: [("A", 45), ("B", 200), ("C", 1)],
        20: [("A", 80)],
    }
    rows = (
        (*entry, day(day_of_month))
        for day_of_month, entries in balances_by_day.items()
        for entry in entries
    )
    balances_df = create_df(spark, schemas.BALANCES, "vsp balance dt", *rows)
    history_without_requests = replace(history, requests=history.requests.limit(0))
    full_ledger = build_ledger(history_without_requests)
    drift_rows = stock.snapshot_drift(full_ledger, balances_df).collect()
    assert_same_rows(
        drift_rows,
        [
            (day(2), 2, 0, 0, 0, 0, 0),
            (day(3), 1, 1, 1, 200, -200, 0),
            (day(4), 1, 0, 0, 0, 0, 0),
            (day(5), 3, 2, 0, 0, 6, 5),
            (day(20), 1, None, None, None, None, None),
        ],
    )
    for snapshot in drift_rows:
        resumed_ledger = build_ledger(
            history_without_requests, snapshot.dt, balances=balances_df
        )
        stock_matches = to_multiset(resumed_ledger.closing_stock()) == to_multiset(
            full_ledger.closing_stock()
        )
        assert stock_matches == (snapshot.drifted == 0)


def test_cancelled_delivery_overstates_stock_until_next_report(spark, history):
    status = F.when(F.col("id").isin("D1", "D4"), "lost").when(
        F.col("id") == "D5", "sent"
    )
    history_with_status = replace(
        history, deliveries=history.deliveries.withColumn("status", status)
    )
    outcomes = [("lost", "cancelled"), ("sent", "on_the_way"), ("lost", "on_the_way")]
    statuses_df = create_df(
        spark, schemas.DELIVERY_STATUSES, "status outcome", *outcomes
    )
    assert_same_rows(
        corrections.undelivered_stock(history_with_status, statuses_df),
        [("A", 80, 20, 60, 60, 2, 2, 0, 2), ("B", 50, 50, 0, 200, 4, 0, 1, 0)],
    )


def test_review_computes_totals_and_flags(history):
    review_df = review_requests(history, build_ledger(history), date(2020, 2, 10))
    columns = [
        "id",
        "id_prev_14",
        "id_prev_delivery",
        "delivery_all",
        "sales_all",
        "sales_current",
    ]
    assert_same_rows(
        review_df.select(*columns, "sales_prev1", "calc_balance", "flags"),
        [
            ("R2", "R1", "D4", 300, 130, 0, 130, 40, "repeat; "),
            ("R3", None, "D6", 300, 7, 0, 7, 200, "surplus; "),
        ],
    )


def test_review_respects_as_of_date_and_settings(history):
    settings = Settings(surplus_floor=200, delivered_flag="recent")
    review_df = review_requests(
        history, build_ledger(history), day(20), settings=settings
    )
    assert_same_rows(
        review_df.select("id", "flags"),
        [("R2", "repeat; recent; "), ("R3", "recent; ")],
    )


def test_empty_flag_label_disables_rule(history):
    settings = Settings(delivered_flag="", surplus_flag="")
    review_df = review_requests(
        history, build_ledger(history), day(20), settings=settings
    )
    assert_same_rows(review_df.select("id", "flags"), [("R2", "repeat; "), ("R3", "")])


def test_resuming_from_saved_snapshots_matches_full_replay(awkward, store):
    store.fill(
        requests=awkward.requests, deliveries=awkward.deliveries, sales=awkward.sales
    )
    full_ledger = snapshots.load_ledger(store)
    assert full_ledger.end == build_ledger(awkward.history).end
    for _ in range(2):
        snapshots.backfill_month_ends(store.balances, full_ledger)
        snapshots.save_closing_stock(store.balances, full_ledger)
    assert (
        store.balances.read().groupBy("vsp", "dt").count().filter("count > 1").isEmpty()
    )
    for checkpoint in (date(2019, 10, 31), date(2020, 2, 29), full_ledger.end):
        resumed_ledger = snapshots.load_ledger(store, checkpoint)
        assert_same_rows(resumed_ledger.closing_stock(), full_ledger.closing_stock())


def test_transfer_quantity_is_min_of_surplus_and_shortfall(spark, history, scattered):
    deliveries = [("0001_a", 70), ("0001_b", 30), ("0002_a", 500)]
    sales = [("0001_c", 50), ("0001_d", 50), ("0001_e", 20)]
    network_history = History(
        history.requests.limit(0),
        create_df(
            spark,
            schemas.DELIVERIES,
            "vsp delivery_cnt dt",
            *((*row, day(1)) for row in deliveries)
        ),
        create_df(
            spark,
            schemas.SALES,
            "vsp expense_cnt dt",
            *((*row, day(1)) for row in sales)
        ),
    )
    assert_same_rows(
        stock.plan_transfers(build_ledger(network_history)).drop("division"),
        [("0001_a", "0001_c", 50), ("0001_a", "0001_d", 20), ("0001_b", "0001_d", 30)],
    )
