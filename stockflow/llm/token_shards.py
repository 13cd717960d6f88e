"""Store a corpus as one stream of token ids, in binary shards written and read in parallel::

    shards/      token ids, in the ``plane_files`` format
    documents/   Parquet: doc_id, shard, offset in the shard, n_tokens
    manifest/    Parquet: shard, start offset in the stream, n_tokens; written last

Each task attempt writes a uniquely named shard, and the tables committed by Spark reference only
shards from successful attempts. A lost executor therefore leaves at worst an orphaned file.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from stockflow.files import SharedPath
from stockflow.llm.arrays import offsets, run_start_mask, slices_by_size
from stockflow.llm.plane_files import PlaneReader, PlaneWriter
from stockflow.llm.tasks import Batches, broadcast_if_small, map_batches, text_sizes
from stockflow.llm.tokenizing import Encoder, Vocabulary

_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenShards:
    """A folder of token shards on a file system accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        key: str = "doc_id",
        text: str = "text",
        block_ids: int = 1 << 16,
        plane_bits: int = 8,
    ) -> TokenShards:
        """Tokenize each document without truncation and write the shards in ascending key order.

        The folder must not already exist. A null or empty text is encoded as just the
        end-of-document token. Null keys sort last. Rows with duplicate keys are all written,
        ordered by text hash. Empty input produces a folder with no shards.
        """
        root = SharedPath(self.spark, self.folder)
        root.make_folder()
        (root / "shards").make_folder()
        sort_keys = F.asc_nulls_last("doc_id"), F.col("text_hash")
        input_df = documents.select(
            F.col(key).alias("doc_id"),
            F.col(text).cast("string").alias("text"),
            F.xxhash64(text).alias("text_hash"),
            # Acts as a salt so the range partitioner can split large groups of identical rows.
            F.spark_partition_id().alias("origin"),
        )
        sorted_df = input_df.repartitionByRange(
            *sort_keys, "origin"
        ).sortWithinPartitions(*sort_keys)
        shared = self.spark.sparkContext.broadcast({"vocabulary": asdict(vocabulary)})
        write_shard = partial(
            _write_shard, self._shards_uri, shared, block_ids, plane_bits
        )
        index_schema = StructType([input_df.schema["doc_id"]]).add("shard", "string")
        index_schema = index_schema.add("offset", "long").add("n_tokens", "long")
        index_df = map_batches(
            sorted_df.select("doc_id", "text"), write_shard, index_schema
        )
        index_df.write.parquet(f"{self.folder}/documents")
        shared.destroy()

        # An unpartitioned window is safe here: there is only one row per write task.
        cumulative_window = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sizes_df = (
            self._table("documents")
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        shard_start = F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
        sizes_df.withColumn("start", shard_start).write.parquet(
            f"{self.folder}/manifest"
        )
        return self

    def documents(self) -> DataFrame:
        """Return the document index: ``doc_id, start, n_tokens, shard, offset``.

        ``start`` is the document's token offset in the full stream.
        """
        shard_starts_df = broadcast_if_small(
            self._table("manifest").select("shard", "start")
        )
        start = (F.col("start") + F.col("offset")).alias("start")
        index_df = self._table("documents").join(shard_starts_df, "shard")
        return index_df.select("doc_id", start, "n_tokens", "shard", "offset")

    def read(self, documents: DataFrame | None = None) -> DataFrame:
        """Add token ``ids`` from the shards to the given rows of ``documents()`` (default: all)."""
        return self._with_decoded(documents, "ids", pa.list_(pa.int64()), np.int64)

    def checksums(self) -> DataFrame:
        """Read each document and add ``ids_crc32``, the CRC-32 of its ids as little-endian u32."""
        return self._with_decoded(None, "ids_crc32", pa.int64(), zlib.crc32)

    @property
    def _shards_uri(self) -> str:
        return (SharedPath(self.spark, self.folder) / "shards").arrow_uri()

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _with_decoded(
        self,
        documents: DataFrame | None,
        name: str,
        kind: pa.DataType,
        convert: Callable,
    ) -> DataFrame:
        index_df = self.documents() if documents is None else documents
        schema = StructType([*index_df.schema]).add(name, from_arrow_type(kind))
        return map_batches(
            index_df, partial(_decode, self._shards_uri, name, kind, convert), schema
        )


def _write_shard(
    uri: str, shared: Broadcast, block_ids: int, plane_bits: int, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    task_context = TaskContext.get()
    if first_batch is None:
        return
    # Workers cache broadcast values, so storing the encoder here reuses its word cache across tasks.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(Vocabulary(**shared.value["vocabulary"]))
    shard = f"{task_context.partitionId():08d}-{task_context.taskAttemptId()}.ids"
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{folder}/{shard}") as stream:
        writer = PlaneWriter(stream, block_ids, plane_bits)
        for batch in chain([first_batch], batches):
            for row_slice in slices_by_size(
                text_sizes(batch["text"]), _BYTES_PER_BATCH
            ):
                ids, token_counts = shared.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                index_columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": pa.repeat(shard, len(token_counts)),
                    "offset": writer.size + offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                }
                writer.append(ids)
                yield pa.record_batch(index_columns)
        writer.finish()


def _decode(
    uri: str, name: str, kind: pa.DataType, convert: Callable, batches: Batches
) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    for shard, chunks in groupby(
        _split_by_shard(batches), lambda chunk: chunk["shard"][0].as_py()
    ):
        with fs.open_input_file(f"{folder}/{shard}") as stream:
            reader = PlaneReader(stream)
            for chunk in chunks:
                token_ranges = zip(
                    chunk["offset"].to_pylist(), chunk["n_tokens"].to_pylist()
                )
                values = [
                    convert(reader.read(*token_range)) for token_range in token_ranges
                ]
                yield chunk.append_column(name, pa.array(values, kind))


def _split_by_shard(batches: Batches) -> Batches:
    """Split batches into chunks that each reference one shard and have a bounded token count."""
    for batch in batches:
        run_starts = np.flatnonzero(
            run_start_mask(batch["shard"].to_numpy(zero_copy_only=False))
        )
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            run = batch[start:stop]
            yield from (
                run[row_slice]
                for row_slice in slices_by_size(
                    run["n_tokens"].to_numpy(), _IDS_PER_BATCH
                )
            )
