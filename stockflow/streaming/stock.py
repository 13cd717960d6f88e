"""Current stock per branch, computed from streams of sales, deliveries and requests."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from stockflow.functions.dates import date_literal
from stockflow.functions.quantities import from_hundredths, to_hundredths
from stockflow.history import History
from stockflow.operators.ranking import last_per_key
from stockflow.schemas import CARDS, DATE, LOCAL_TIME, LONG, TEXT, columns
from stockflow.scratch import materialize, row_count, scratch_scope
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from stockflow.sources.tables import Table
from stockflow.streaming import branch_state
from stockflow.streaming.runner import build_checkpointed_writer

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(branch_state)

# Changelog of each branch's stock after a batch updates it. Its highest batch id is current.
STOCK_CHANGES = Layout(
    "stock_changes",
    columns(vsp=TEXT, balance=CARDS, last_dt=DATE, last_reset_dt=DATE, batch=LONG),
)
_BATCHES_PER_COMPACTION = 500


def build_branch_stock_writer(
    streams: History, store: Store, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that updates branch stock using the ledger rules; see ``read_branch_stock``.

    Daily movements since a branch's latest stock report are kept in Spark's state store. A batch
    reads and writes state and rows only for the branches it contains.
    """
    movements = _build_movements(streams, settings)
    updates_df = (
        movements.mapInArrow(
            branch_state.pack_movements, branch_state.PACKED_MOVEMENTS_SCHEMA
        )
        .groupBy("vsp")
        .applyInPandasWithState(
            branch_state.update_branch,
            branch_state.STOCK_SCHEMA,
            branch_state.STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "vsp",
            from_hundredths(F.col("hundredths")).alias("balance"),
            F.date_from_unix_date("last_day").alias("last_dt"),
            F.date_from_unix_date("report_day").alias("last_reset_dt"),
        )
    )
    changes_table = store.table(STOCK_CHANGES)
    writer = build_checkpointed_writer(
        updates_df, store, STOCK_CHANGES.name
    ).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch: _append_stock_changes(changes_table, batch_df, batch)
    )


def read_branch_stock(store: Store) -> DataFrame:
    """Return each branch's ``balance``, last activity date and latest stock report date."""
    return last_per_key(store.table(STOCK_CHANGES).read(), ["vsp"], ["batch"]).drop(
        "batch"
    )


@scratch_scope()
def _append_stock_changes(changes: Table, changed: DataFrame, batch: int) -> None:
    """Append a batch to the changelog. A replayed batch appends identical rows, which is harmless.

    The table is compacted once more rows have been appended than the last compaction retained.
    This keeps it within twice its compacted size, at an amortized cost of at most two rows per
    change. It is also compacted periodically so that small batches do not accumulate small files.
    """
    batch_df = materialize(changed.withColumn("batch", F.lit(batch)))
    metadata = {"kept": 0, "appended": 0} | changes.notes()
    retained_count = int(metadata["kept"])
    appended_count = int(metadata["appended"]) + row_count(batch_df)
    if appended_count <= retained_count and batch % _BATCHES_PER_COMPACTION:
        changes.append(batch_df, {"appended": str(appended_count)})
    else:
        latest_df = last_per_key(
            changes.read().unionByName(batch_df), ["vsp"], ["batch"]
        )
        latest_df = materialize(latest_df) if retained_count else batch_df
        changes.create(latest_df, {"kept": str(row_count(latest_df))})


def _build_movements(history: History, settings: Settings) -> DataFrame:
    sales = history.sales.select("vsp", "dt", "expense_cnt")
    deliveries = history.deliveries.select("vsp", "dt", "delivery_cnt")
    reports = history.requests.select(
        "vsp", F.to_date("dttm").alias("dt"), "dttm", "id", "balance"
    )
    movements = sales.unionByName(deliveries, allowMissingColumns=True)
    micros_since_midnight = F.timestamp_diff(
        "microsecond", F.col("dt").cast(LOCAL_TIME), F.col("dttm")
    )
    return (
        movements.unionByName(reports, allowMissingColumns=True)
        .where(
            F.col("vsp").isNotNull()
            & (F.col("dt") > date_literal(settings.history_start))
        )
        .select(
            "vsp",
            F.unix_date("dt").alias("day"),
            F.zeroifnull(to_hundredths(F.col("delivery_cnt"))).alias("parcel"),
            F.zeroifnull("expense_cnt").alias("sales"),
            F.col("balance").isNotNull().alias("is_report"),
            F.zeroifnull(micros_since_midnight).alias("filed"),
            F.coalesce("id", F.lit("")).alias("id"),
            F.zeroifnull("balance").alias("reported"),
        )
    )
