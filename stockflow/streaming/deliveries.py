"""Streaming writers for deliveries."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockflow.functions.dates import date_literal
from stockflow.plans.requests import is_urgent
from stockflow.schemas import CARDS, DATE, INT, LOCAL_TIME, TEXT, columns
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from stockflow.streaming.runner import build_checkpointed_writer, upsert_changes

DELIVERY_MATCHES = Layout(
    "delivery_matches",
    columns(
        id=TEXT,
        vsp=TEXT,
        dttm=LOCAL_TIME,
        delivery_dt=DATE,
        delivery_cnt=CARDS,
        wait_days=INT,
    ),
    "dttm",
    daily=True,
)
_DISTINCT_DELIVERIES_DIR = "distinct_deliveries"
_PARCEL_SCHEMA = columns(vsp=TEXT, dt=DATE, delivery_cnt=CARDS)


def build_distinct_deliveries_writer(
    deliveries: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a writer that appends deliveries, deduplicated by branch, date and quantity, not id."""
    is_valid = F.col("vsp").isNotNull() & (
        F.col("dt") > date_literal(settings.history_start)
    )
    distinct_df = _deduplicate_within_batches(
        deliveries.filter(is_valid).select(*_PARCEL_SCHEMA.names)
    ).dropDuplicates()
    writer = build_checkpointed_writer(distinct_df, store, _DISTINCT_DELIVERIES_DIR)
    return writer.format("parquet").option(
        "path", f"{store.root}/{_DISTINCT_DELIVERIES_DIR}"
    )


def read_distinct_deliveries(store: Store) -> DataFrame:
    return store.spark.read.schema(_PARCEL_SCHEMA).parquet(
        f"{store.root}/{_DISTINCT_DELIVERIES_DIR}"
    )


def build_delivery_matches_writer(
    requests: DataFrame, deliveries: DataFrame, store: Store, max_wait_days: int = 14
) -> DataStreamWriter:
    """Build a writer that upserts urgent requests and on-time deliveries into ``DELIVERY_MATCHES``.

    A stream-stream outer join requires a watermark and delays unmatched requests. Grouping the
    union by id emits a request immediately and fills in its delivery regardless of arrival order.
    As in the stored tables, an id must identify one request and at most one delivery.
    """
    urgent_df = requests.filter(is_urgent() & F.col("dttm").isNotNull()).select(
        "id", "vsp", "dttm"
    )
    delivery_df = deliveries.select(
        "id", F.col("dt").alias("delivery_dt"), "delivery_cnt"
    )
    union_df = urgent_df.unionByName(delivery_df, allowMissingColumns=True)
    merged_df = union_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in union_df.columns[1:])
    )
    wait_days = F.datediff("delivery_dt", F.to_date("dttm"))
    matches_df = merged_df.filter(F.col("dttm").isNotNull()).withColumn(
        "wait_days", wait_days
    )
    on_time_columns = {
        name: F.when(wait_days.between(0, max_wait_days), F.col(name))
        for name in ("delivery_dt", "delivery_cnt", "wait_days")
    }
    return upsert_changes(
        matches_df.withColumns(on_time_columns), store, DELIVERY_MATCHES, ["id", "dttm"]
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow record batch.

    Streaming ``dropDuplicates`` shuffles all rows, so a heavily duplicated row would skew one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
