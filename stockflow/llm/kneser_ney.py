"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.arrow_files import open_file
from stockflow.llm.arrays import find, mix64, sums
from stockflow.llm.lexical import Characters
from stockflow.scratch import materialize, create_scratch_folder

ORDER = 4
DISCOUNT = 0.75
_SYMBOL_BITS = 16


def character_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, packed into 64 bits, and per-text offsets.

    Letters are lower-cased, and each run of non-letters between them collapses to one space. A text
    without letters has no n-grams.
    """
    characters = Characters.of([text.lower() for text in texts])
    is_letter = characters.classify(np.strings.isalpha)
    indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    symbols = (
        np.where(is_letter, characters.codes, ord(" ")).take(indices).astype(np.uint64)
    )
    # Map code points wider than 16 bits into the surrogate range, which valid text never uses.
    is_non_bmp = symbols >> _SYMBOL_BITS > 0
    symbols[is_non_bmp] = 0xD800 + symbols[is_non_bmp] % 0x800

    ngrams = symbols.copy()
    bounds = np.searchsorted(indices, characters.bounds)
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << _SYMBOL_BITS * lag
    for position in range(ORDER - 1):
        prefix_indices = bounds[:-1][np.diff(bounds) > position] + position
        ngrams[prefix_indices] = _suffix(ngrams[prefix_indices], position + 1)
    return ngrams, bounds


@dataclass(frozen=True)
class LookupKeys:
    """Keys stored as sorted, deduplicated hashes for fast lookups."""

    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> LookupKeys:
        return cls(*np.unique(mix64(keys), return_inverse=True))


@dataclass
class ShardReader:
    """Reads a task's shards and caches them, up to a total of ``room`` entries."""

    room: int = 20_000_000
    kept: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def read(self, path: str) -> tuple[np.ndarray, np.ndarray]:
        if path in self.kept:
            return self.kept[path]
        with open_file(path) as file:
            shard = pq.ParquetFile(file).read(use_threads=False)
        entries = shard["hash"].to_numpy(), shard["value"].to_numpy()
        if len(shard) <= self.room:
            self.kept[path], self.room = entries, self.room - len(shard)
        return entries


@dataclass(frozen=True)
class HashArray:
    """A read-only map backed by parallel arrays of sorted hashes and values (12 bytes per entry).

    Entries may also be stored in ``shards``: Parquet files, each sorted by signed hash value.
    """

    hashes: np.ndarray
    values: np.ndarray
    shards: Sequence[str] = ()
    reader: ShardReader | None = None

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> HashArray:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], np.append(values[order], default).astype(np.float32))

    def __getitem__(self, probe: LookupKeys) -> np.ndarray:
        values = self.values[find(self.hashes, probe.hashes)]
        for path in self.shards:
            hashes, shard_values = self.reader.read(path)
            indices = find(hashes, probe.hashes.view(np.int64))
            values[indices >= 0] = shard_values[indices[indices >= 0]]
        return values.take(probe.places)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting at 1."""

    levels: Sequence[tuple[HashArray, HashArray]]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Build a model from distinct highest-order n-grams, each with a count of at least 1."""
        levels = []
        for order in range(ORDER, 0, -1):
            contexts, context_ids = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted = HashArray.of(
                ngrams, (counts - DISCOUNT) / totals[context_ids], 0
            )
            backoff = HashArray.of(
                contexts, DISCOUNT * np.bincount(context_ids) / totals, 1
            )
            levels.append((discounted, backoff))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = np.unique(_suffix(ngrams, order - 1), return_counts=True)
        return cls(levels[::-1])


def build_sharded_models(
    counts_df: DataFrame, languages: list[str], max_shard_entries: int
) -> dict[str, CharacterModel]:
    """Build sharded models from ``lang, ngram, count`` rows that do not fit in one process.

    This is the distributed equivalent of ``from_counts``. Spark computes all n-gram orders and
    writes them to a scratch folder for tasks to read.
    """
    spark, tables = counts_df.sparkSession, []
    model_col = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("model")
    counts_df = counts_df.select(model_col, "ngram", "count")
    for order in range(ORDER, 0, -1):
        ngrams_df = counts_df.withColumn(
            "context", F.shiftrightunsigned("ngram", _SYMBOL_BITS)
        )
        total = F.sum("count").over(Window.partitionBy("model", "context"))
        discounted_df = ngrams_df.select(
            "model", "ngram", (F.col("count") - DISCOUNT) / total
        )
        backoff_df = ngrams_df.groupBy("model", "context").agg(
            DISCOUNT * F.count("*") / F.sum("count")
        )
        for kind, entries_df in (
            ("discounted", discounted_df),
            ("left_over", backoff_df),
        ):
            table_name = F.concat(
                F.lit(f"{kind}_{order}_"), F.col("model").cast("string")
            )
            tables.append(
                entries_df.toDF("model", "key", "value").withColumn("table", table_name)
            )
        if order > 1:
            suffix = F.col("ngram").bitwiseAND((1 << _SYMBOL_BITS * (order - 1)) - 1)
            counts_df = materialize(
                counts_df.groupBy("model", suffix.alias("ngram")).count()
            )

    output_dir = f"{create_scratch_folder(spark, 'models')}/data"
    hash_col = F.arrow_udf(_hash_keys, "long")("key").alias("hash")
    entries_df = reduce(DataFrame.union, tables).select(
        "table", hash_col, F.col("value").cast("float")
    )
    partitioned_df = materialize(entries_df).repartitionByRange("table", "hash")
    writer = partitioned_df.sortWithinPartitions("table", "hash").write.partitionBy(
        "table"
    )
    writer.option("maxRecordsPerFile", max_shard_entries).parquet(output_dir)
    shards, reader = defaultdict(list), ShardReader()
    for path in spark.read.schema(entries_df.schema).parquet(output_dir).inputFiles():
        shards[path.split("/")[-2]].append(path)

    def build_lookup(table_name: str, default: float) -> HashArray:
        shard_paths = shards[f"table={table_name}"]
        return HashArray(
            np.empty(0, np.uint64), np.float32([default]), shard_paths, reader
        )

    def build_level(model_id: int, order: int) -> tuple[HashArray, HashArray]:
        return build_lookup(f"discounted_{order}_{model_id}", 0), build_lookup(
            f"left_over_{order}_{model_id}", 1
        )

    return {
        lang: CharacterModel(
            [build_level(model_id, order) for order in range(1, ORDER + 1)]
        )
        for model_id, lang in enumerate(languages)
    }


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    suffixes = [_suffix(ngrams, order) for order in range(1, ORDER + 1)]
    probes = [
        (LookupKeys.of(keys), LookupKeys.of(keys >> _SYMBOL_BITS)) for keys in suffixes
    ]
    for model in models:
        probs = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for (discounted, backoff), (ngram, context) in zip(model.levels, probes):
            probs = discounted[ngram] + backoff[context] * probs
        yield probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character by text and model, and the number of characters scored per text."""
    ngrams, bounds = character_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    lengths = np.diff(bounds)
    bits = np.zeros((len(texts), len(models)))
    for model_id, probs in enumerate(ngram_probabilities(models, unique_ngrams)):
        bits[:, model_id] = -sums(np.log2(probs).take(ngram_ids), bounds)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _hash_keys(keys: pa.Array) -> pa.Array:
    return pa.array(mix64(keys.to_numpy()).view(np.int64))


def _suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)
