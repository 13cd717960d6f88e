"""Intermediate results that survive executor loss and are cleaned up when their job finishes."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockflow.files import SharedPath

_SMALL_FILE_COUNT = 8

_scope_folders: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")
_row_counts: WeakKeyDictionary[DataFrame, Observation | int | None] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It goes at the end of the enclosing ``scratch_scope``, or else of the application.
    """
    location = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/stockflow-{purpose}-{uuid4().hex}"
    )
    folder = SharedPath(spark, location)
    folder.make_folder(temporary=True)
    _scope_folders.get([]).append(folder)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created by a block or decorated function on exit, even on failure.

    DataFrames backed by them are invalid afterwards. Scopes can be nested and are per-thread.
    """
    with _track_scratch_folders() as created_folders:
        try:
            yield
        finally:
            for folder in created_folders:
                folder.release()


def run_and_materialize(
    spark: SparkSession, job: Callable[[], DataFrame], folder: str | None = None
) -> DataFrame:
    """Run a job in its own scratch scope, keeping only its materialized result."""
    folder = folder or f"{create_scratch_folder(spark, 'result')}/data"
    with scratch_scope():
        return materialize(job(), folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to a new folder, by default a scratch folder, and read them back.

    This truncates lineage and freezes partition-dependent values. Unlike an RDD checkpoint, it also
    gives the planner accurate size statistics. The row count is collected during the write.
    """
    spark = rows.sparkSession
    folder = folder or f"{create_scratch_folder(spark, 'rows')}/data"
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _row_counts[materialized_df] = observation
    return materialized_df


def materialize_bucketed(rows: DataFrame, column: str) -> DataFrame:
    """Materialize rows that are already partitioned by ``column`` as a bucketed table.

    Bucketing lets the planner skip the shuffle for windows and aggregations on that column. The
    catalog entry that bucketing requires is dropped before returning.
    """
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    bucket_count = min(int(rows.sparkSession.conf.get(key)) for key in conf_keys)
    bucketed_df = _write_buckets(rows, column, bucket_count)
    # Even empty buckets cost a task in every later stage, so rewrite sparse output with fewer.
    file_count = max(len(bucketed_df.inputFiles()), 1)
    is_sparse = file_count <= _SMALL_FILE_COUNT and bucket_count > 4 * _SMALL_FILE_COUNT
    return (
        _write_buckets(bucketed_df, column, 2 * file_count - 1)
        if is_sparse
        else bucketed_df
    )


def cache_row_count(rows: DataFrame, count: int | None) -> DataFrame:
    """Cache a row count that is already known, for example from file footers."""
    _row_counts[rows] = count
    return rows


def get_cached_row_count(rows: DataFrame) -> int | None:
    """Return the count cached by ``materialize`` or ``cache_row_count``, without running a job."""
    count = _row_counts.get(rows)
    return count.get["rows"] if isinstance(count, Observation) else count


def row_count(rows: DataFrame) -> int:
    cached_count = get_cached_row_count(rows)
    return rows.count() if cached_count is None else cached_count


def run_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each step to the materialized result of the previous step.

    A step's scratch folders are deleted once the next result is written, so shared storage holds
    the output of at most two steps. Steps must therefore not retain DataFrames for later use.
    """
    previous_folders: list[SharedPath] = []
    for step in steps:
        with _track_scratch_folders() as created_folders:
            rows = materialize(step(rows))
        for folder in previous_folders:
            folder.release()
        previous_folders = created_folders
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows cached while several actions share them. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_buckets(rows: DataFrame, column: str, bucket_count: int) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"stockflow_scratch_{uuid4().hex}"
    folder = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.bucketBy(bucket_count, column).saveAsTable(
        table_name, "parquet", path=folder
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def _track_scratch_folders() -> Iterator[list[SharedPath]]:
    token = _scope_folders.set(created_folders := [])
    try:
        yield created_folders
    finally:
        _scope_folders.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
