"""Helpers for processing text in Arrow batches on Python workers with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from stockflow.arrow_files import open_file
from stockflow.files import SharedPath
from stockflow.llm.arrays import run_start_mask, slices_by_size, sums
from stockflow.scratch import create_scratch_folder

# Intermediate arrays take tens of bytes per character, so Arrow batches are processed in chunks.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
BROADCAST_ROWS = 200_000

ColumnOrName = Column | str
Batches = Iterator[pa.RecordBatch]
TextBatchFunction = Callable[[list[str]], Iterable | Mapping[str, Iterable]]


def as_column(text: ColumnOrName) -> Column:
    return F.col(text) if isinstance(text, str) else text


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` chunks of about ``chunk_bytes`` bytes.

    A text is never split across chunks. Nulls become empty strings.
    """
    texts = texts.fill_null("")
    for row_slice in slices_by_size(text_sizes(texts), chunk_bytes):
        yield row_slice, texts[row_slice].to_pylist()


def text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + _ROW_OVERHEAD_BYTES
    )


def map_texts(text: ColumnOrName, judge: TextBatchFunction, returns: str) -> Column:
    """Apply the batch function ``judge`` to a text column in chunks, as an Arrow UDF.

    For a struct return type, ``judge`` returns a mapping of field names to values.
    """
    return map_texts_with_loader(text, lambda: judge, returns)


def map_texts_with_loader(
    text: ColumnOrName, loader: Callable[[], TextBatchFunction], returns: str
) -> Column:
    """Like ``map_texts``, but load the function for each batch and release it afterwards."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow(values: Iterable | Mapping[str, Iterable]) -> pa.Array:
        if not isinstance(values, Mapping):
            return pa.array(values, arrow_type)
        field_arrays = [
            pa.array(values[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        batch_fn = loader()
        results = [to_arrow(batch_fn(chunk)) for _, chunk in iter_text_chunks(texts)]
        _release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_texts, spark_type)(as_column(text).cast("string"))


def persist_batch_function(
    spark: SparkSession, judge: TextBatchFunction
) -> Callable[[], TextBatchFunction]:
    """Pickle a large batch function to shared storage and return a lightweight loader for it."""
    uri = (
        SharedPath(spark, create_scratch_folder(spark, "judge")) / "pickle"
    ).arrow_uri()
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(path) as stream:
        stream.write(cloudpickle.dumps(judge))

    def load() -> TextBatchFunction:
        with open_file(uri) as file:
            return pickle.loads(file.read())

    return load


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], returns: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, releasing unused memory to the OS between batches."""

    def iter_with_cleanup(batches: Batches) -> Batches:
        for batch in batches:
            _release_memory()
            yield batch

    def process_partition(batches: Batches) -> Batches:
        yield from map_fn(iter_with_cleanup(batches))
        _release_memory()

    return df.mapInArrow(process_partition, returns)


def iter_group_chunks(batches: Batches, key: str, text: str) -> Iterator[pa.Table]:
    """Chunk rows sorted by ``key`` by text size, keeping all rows of a key in the same chunk."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*pending.to_batches(), batch] if pending else [batch]
        )
        bounds = np.append(
            np.flatnonzero(run_start_mask(table[key].to_numpy())), len(table)
        )
        chunks = slices_by_size(sums(text_sizes(table[text]), bounds), CHUNK_BYTES)
        *complete, pending = [
            table[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        ]
        yield from complete
    if pending:
        yield pending


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``BROADCAST_ROWS`` rows.

    Larger DataFrames fall back to a shuffle join. This triggers a count unless ``row_count`` is
    given, so ``df`` should be materialized first.
    """
    return (
        F.broadcast(df)
        if (df.count() if row_count is None else row_count) <= BROADCAST_ROWS
        else df
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a local relation embedded in the query plan, so reading it starts no Python task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows by hash, independent of partitioning and input order."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def collect_sample(df: DataFrame, max_rows: int) -> list[Row]:
    return deterministic_sample(df, max_rows).collect()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _release_memory() -> None:
    """Release unused Arrow memory; reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
