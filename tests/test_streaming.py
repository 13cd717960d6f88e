"""Test that streams match batch results regardless of batching, arrival order and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.history import History
from stockflow.jobs import loads
from stockflow.plans.ledger import build_ledger
from stockflow.sources.store import Store
from stockflow.streaming import deliveries, requests, sales, stock
from stockflow.streaming.branch_state import (
    BranchStockState,
    preaggregate_movements,
    pack_movements,
)
from stockflow.streaming.runner import read_parquet_stream, run
from tests.builders import create_df
from tests.compare import assert_same_rows

MONDAY = date(2020, 3, 2)
NOON = datetime(2020, 3, 2, 12)


class StreamInput:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def receive(self, df):
        df.write.mode("append").parquet(self.folder)

    def receive_rows(self, names, *rows):
        self.receive(
            create_df(self.stream.sparkSession, self.stream.schema, names, *rows)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda schema_name: StreamInput(
        spark, tmp_path / schema_name, getattr(schemas, schema_name)
    )


def run_and_replay(store, *writers):
    """Run the streams, then rerun them as if each had crashed before committing its last batch."""
    run(*writers)
    for commits_dir in Path(store.root).glob("streams/*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    run(*writers)


def test_late_older_export_does_not_overwrite_newer_export(
    spark, awkward, store, inbox
):
    batch_store = Store.sandbox(spark, requests=awkward.requests)
    loads.load_requests(batch_store, awkward.tickets)
    store.fill(requests=awkward.requests)
    tickets_input = inbox("TICKET_EXPORT")
    jobs = requests.request_upserts, requests.rejected_tickets
    for batch_filter in ("row_no >= 120", "row_no < 120"):
        tickets_input.receive(awkward.tickets.filter(batch_filter))
        run_and_replay(store, *(job(tickets_input.stream, store) for job in jobs))
    for name in ("requests", "rejected_tickets"):
        assert_same_rows(store.tables()[name].read(), batch_store.tables()[name].read())


def test_late_request_merges_two_bursts(store, inbox):
    def process_requests(*hours):
        rows = (("A", NOON + timedelta(hours=hour), 0, 10) for hour in hours)
        requests_input.receive_rows(
            "vsp dttm order_type order_count", *rows, ("A", NOON, 1, 99)
        )
        run_and_replay(
            store, requests.build_request_runs_writer(requests_input.stream, store)
        )
        return requests.read_bursts(store).select("first_dttm", "requests", "cards")

    requests_input = inbox("REQUESTS")
    second_burst_start = NOON + timedelta(hours=672)
    assert_same_rows(
        process_requests(0, 0, 672, 680, 1017),
        [(NOON, 2, 20), (second_burst_start, 2, 20)],
    )
    assert_same_rows(process_requests(336), [(NOON, 5, 50)])
    assert_same_rows(process_requests(24, 500), [(NOON, 7, 70)])


def test_late_operations_update_their_event_date_and_windows(awkward, store, inbox):
    operations_input = inbox("OPERATIONS")
    june = date(2020, 6, 1)
    sunday = MONDAY + timedelta(6)
    for sales_rows in (
        [(MONDAY, "1_29_5", 2), (june, None, None)],
        [(MONDAY, "01_8647_05", 3)] * 2,
    ):
        names = "product_id operation_id date_report urf_code_uni quantity"
        other_rows = [
            (701, 118, MONDAY, "1_29_5", 50),
            (435, 118, sunday, "1_29_5", -1),
        ]
        operations_input.receive_rows(
            names, *((435, 118, *sale) for sale in sales_rows), *other_rows
        )
        run_and_replay(
            store,
            sales.daily_sales(operations_input.stream, store),
            sales.build_region_sales_writer(
                operations_input.stream, awkward.divisions, store
            ),
        )
    expected_daily = [("8647_00005", MONDAY, 3, 8), ("8647_00005", sunday, 2, -2)]
    assert_same_rows(store.table(sales.DAILY_SALES).read(), expected_daily)
    weekly_totals = [("Лесной округ", MONDAY, 5, 6), ("unknown", june, 1, 0)]
    expected_windows = [
        (tb, day - timedelta(offset), *rest)
        for tb, day, *rest in weekly_totals
        for offset in (0, 7)
    ]
    assert_same_rows(store.table(sales.REGION_SALES).read(), expected_windows)


def test_deliveries_are_deduplicated_across_batches(store, inbox):
    deliveries_input = inbox("DELIVERIES")
    old_date = date(2015, 1, 2)
    first_batch = [
        ("1", "A", MONDAY, 100),
        ("2", "A", MONDAY, None),
        ("3", None, MONDAY, 5),
    ]
    second_batch = [
        ("4", "A", MONDAY, 100),
        ("5", "A", MONDAY, None),
        ("6", "A", old_date, 100),
    ]
    for rows in (first_batch, second_batch):
        deliveries_input.receive_rows("id vsp dt delivery_cnt", *rows)
        run_and_replay(
            store,
            deliveries.build_distinct_deliveries_writer(deliveries_input.stream, store),
        )
    expected = [("A", MONDAY, 100), ("A", MONDAY, None), ("A", old_date, 100)]
    assert_same_rows(deliveries.read_distinct_deliveries(store), expected)


def test_most_duplicates_are_dropped_before_stateful_operator(spark, store, inbox):
    deliveries_input = inbox("DELIVERIES")
    deliveries_input.receive(
        spark.range(60_000).select(F.lit("A").alias("vsp"), F.lit(MONDAY).alias("dt"))
    )
    writer = deliveries.build_distinct_deliveries_writer(deliveries_input.stream, store)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 60_000
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 1000
    )
    assert_same_rows(deliveries.read_distinct_deliveries(store), [("A", MONDAY, None)])


def test_request_matches_delivery_regardless_of_arrival_order(store, inbox):
    def process_batch(ticket_ids, wait_days_by_id):
        requests_input.receive_rows(
            "id dttm order_type", *((ticket_id, NOON, 0) for ticket_id in ticket_ids)
        )
        deliveries_input.receive_rows(
            "id dt",
            *((t, MONDAY + timedelta(days)) for t, days in wait_days_by_id.items()),
        )
        run(
            deliveries.build_delivery_matches_writer(
                requests_input.stream, deliveries_input.stream, store
            )
        )
        return dict(
            store.table(deliveries.DELIVERY_MATCHES).read()["id", "wait_days"].collect()
        )

    requests_input = inbox("REQUESTS")
    deliveries_input = inbox("DELIVERIES")
    assert process_batch("abc", {"d": 0, "e": 1}) == {"a": None, "b": None, "c": None}
    assert process_batch("d", {"a": 14, "b": 15, "c": -1}) == {
        "a": 14,
        "b": None,
        "c": None,
        "d": 0,
    }


def test_streamed_stock_matches_ledger_and_evicts_state_older_than_last_reset(
    awkward, store, inbox
):
    inputs = [inbox(name) for name in ("REQUESTS", "DELIVERIES", "SALES")]
    for bucket in range(3):
        for source, df in zip(
            inputs, (awkward.requests, awkward.deliveries, awkward.sales)
        ):
            source.receive(df.filter(F.pmod(F.xxhash64(*df.columns), 3) == bucket))
        run_and_replay(
            store,
            stock.build_branch_stock_writer(
                History(*(source.stream for source in inputs)), store
            ),
        )
    stock_df = stock.read_branch_stock(store)
    expected_df = build_ledger(awkward.history, end=date.max).closing_stock()
    assert_same_rows(stock_df["vsp", "balance"], expected_df["vsp", "balance"])
    state_df = store.spark.read.format("statestore").load(
        f"{store.root}/streams/stock_changes"
    )
    branch_state_df = state_df.select("key.vsp", "value.groupState.*")
    retained_days_df = branch_state_df.select(
        "vsp", F.explode(F.concat("days", "parcel_days"))
    )
    assert not retained_days_df.isEmpty()
    assert (
        retained_days_df.join(stock_df, "vsp")
        .filter("col < unix_date(last_reset_dt)")
        .isEmpty()
    )


def test_batch_writes_changed_branches_and_compacts_stale_rows(store, inbox):
    def process_card_returns(branch_count):
        rows = ((str(branch_id), MONDAY, -1) for branch_id in range(branch_count))
        inputs[2].receive_rows("vsp dt expense_cnt", *rows)
        files_before = set(changes_table.read().inputFiles())
        run(
            stock.build_branch_stock_writer(
                History(*(source.stream for source in inputs)), store
            )
        )
        new_files = set(changes_table.read().inputFiles()) - files_before
        return (
            store.spark.read.parquet(*new_files).count(),
            changes_table.read().count(),
        )

    inputs = [inbox(name) for name in ("REQUESTS", "DELIVERIES", "SALES")]
    changes_table = store.table(stock.STOCK_CHANGES)
    written_and_stored_counts = [
        process_card_returns(count) for count in (500, 300, 1, 300)
    ]
    assert written_and_stored_counts == [(500, 500), (300, 800), (1, 801), (500, 500)]
    balance_counts_df = stock.read_branch_stock(store).groupBy("balance").count()
    assert_same_rows(balance_counts_df, [(1, 200), (3, 299), (4, 1)])


def test_skewed_branch_is_preaggregated_before_state_update():
    sale = dict(
        vsp="A", day=1, parcel=0, sales=2, is_report=False, filed=0, id="", reported=0
    )
    reports = [
        sale | dict(is_report=True, filed=time, reported=time) for time in (5, 9, 7)
    ]
    (aggregated,) = preaggregate_movements(
        [pa.RecordBatch.from_pylist([*reports, *[sale] * 5_000])]
    )
    assert aggregated.to_pylist() == [reports[1] | {"sales": 10_006}]


def test_movements_are_packed_into_one_value_per_branch():
    sale = dict(
        vsp="A", day=1, parcel=0, sales=2, is_report=False, filed=0, id="", reported=0
    )
    sales_rows = [
        sale | dict(vsp=vsp, day=day) for day in range(1, 301) for vsp in "AB"
    ]
    report = sale | dict(day=290, sales=0, is_report=True)
    reports = [report | dict(id="я\n", reported=50), report | dict(id="z", reported=9)]
    parcel = sale | dict(vsp="B", day=300, sales=0, parcel=250)
    batches = map(
        pa.RecordBatch.from_pylist, ([parcel, *reports], sales_rows, [parcel])
    )
    (packed,) = pack_movements(batches)
    final_states = []
    for row in packed.to_pylist():
        state = BranchStockState()
        state.add(row["movements"])
        final_states.append((row["vsp"], state.hundredths(), min(state.sales)))
    assert sorted(final_states) == [("A", 3_000, 290), ("B", 250, 1)]


def test_failing_stream_stops_other_streams(spark, store, inbox):
    deliveries_input = inbox("DELIVERIES")
    deliveries_input.receive_rows("id", ("1",))
    failing_writer = deliveries_input.stream.writeStream.foreachBatch(lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run(
            deliveries.build_distinct_deliveries_writer(deliveries_input.stream, store),
            failing_writer,
            interval="1 second",
        )
    assert not spark.streams.active
