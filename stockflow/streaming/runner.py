"""Helpers for reading file streams, writing to stored tables and running streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stockflow.sources.layout import Layout
from stockflow.sources.store import Store
from stockflow.sources.tables import Table


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def build_checkpointed_writer(
    df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Build a writer whose checkpoint is stored next to its target tables to keep them in sync."""
    return df.writeStream.option("checkpointLocation", f"{store.root}/streams/{name}")


def upsert_changes(
    aggregated_df: DataFrame, store: Store, layout: Layout, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the changed groups of a streaming aggregation into a table.

    Batches contain full values rather than deltas, so replaying one after a failure is idempotent.
    """
    table = store.table(layout)
    writer = build_checkpointed_writer(aggregated_df, store, layout.name).outputMode(
        "update"
    )
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df, keys))


def replace_rows_idempotently(
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Replace the stored rows in ``old_df`` with ``new_df``, at most once per batch.

    Applying a batch twice would double-count it, so the batch id is committed with the rows and a
    batch replayed after a failure is detected and skipped.
    """
    if table.notes().get("batch_id") != str(batch_id):
        table.upsert(new_df, keys, replacing=old_df, notes={"batch_id": str(batch_id)})


def run(*writers: DataStreamWriter, interval: str | None = None) -> None:
    """Run streaming queries until all available data is processed.

    With an ``interval`` such as ``"5 minutes"`` they keep polling instead. If one fails, the
    others are stopped and its error is raised. A query's shuffle partition count is permanently
    fixed to the session's setting on its first run.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
