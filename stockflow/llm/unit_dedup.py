"""Deduplicate text across a corpus by hashing its lines, paragraphs or sentences.

Units are normalized, hashed and grouped by digest across the corpus, and all but the earliest
occurrence are removed. The grouping shuffles only digests and offsets, never text.

Duplicate passages with arbitrary boundaries are found in two passes. The first splits each text
into runs of sliding word windows that share a winnowing anchor (Schleimer, Wilkerson and Aiken,
2003). A duplicate run is removed entirely, and a run whose anchor appears in no other distinct run
is kept. The second pass compares individual windows in the remaining runs only. The result is
equivalent to comparing every window in the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_start_mask,
    sequence_hashes,
)
from stockflow.llm.lexical import LINE_FEED, Characters, Words
from stockflow.llm.sieve import join_sparse
from stockflow.llm.spans import remove_spans
from stockflow.llm.tasks import (
    Batches,
    map_batches,
    iter_text_chunks,
    unique_column_name,
)
from stockflow.scratch import materialize

_SENTENCE_TERMINATORS = [ord(char) for char in ".!?…。！？"]
_OCCURRENCE_SCHEMA = (
    "digest long, check int, kind int, start int, end int, beaten boolean"
)
_WINDOW_RUN_SCHEMA = (
    "anchor long, digest long, start int, end int, first_word int, windows int,"
    " beaten boolean, follows boolean, contested boolean"
)
# Span kinds. _SUSPECT spans (candidate windows) use word offsets; the others use character offsets.
_UNIT, _PASSAGE, _SUSPECT, _ANY = range(4)

_ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Units:
    """Defines the units of text to deduplicate.

    A unit starts at each line, each paragraph (after a blank line), or each sentence of each line.
    A sentence starts after terminal punctuation, or at a capitalized word that follows an
    uncapitalized one, which catches passages pasted into the middle of a line.

    A unit extends over as many subsequent units as needed to reach ``min_words`` words, so short
    phrases that recur by chance are not removed. Units are compared by their words, ignoring
    whitespace, case and Unicode compatibility form.

    With ``passage_words``, every sliding window of that many words is also a unit, so a duplicate
    passage of at least that length is removed in full.
    """

    kind: Literal["line", "paragraph", "sentence"] = "line"
    min_words: int = 1
    passage_words: int | None = None

    def __post_init__(self):
        if self.kind not in ("line", "paragraph", "sentence") or self.min_words < 1:
            raise ValueError(
                "Units are lines, paragraphs or sentences of at least one word"
            )
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("A passage has at least one word")

    def find(
        self, texts: list[str], candidate_spans: pa.ListArray | None = None
    ) -> _ColumnArrays:
        """Return each unit's text index, 96-bit digest, kind and span (with trailing whitespace).

        ``candidate_spans`` holds, for each text, the ranges of word indices at which windows start.
        """
        characters = Characters.of(texts)
        words = characters.runs(~characters.classify(np.strings.isspace))
        starts = np.flatnonzero(self._openers(characters, words))
        text_indices = parent_indices(words.counts)[starts]
        has_min_words = starts + self.min_words <= words.bounds[text_indices + 1]
        boundaries = np.append(starts, len(words.starts))
        starts = starts[has_min_words]
        text_indices = text_indices[has_min_words]
        stops = boundaries[np.searchsorted(boundaries, starts + self.min_words)]
        unit_count = len(starts)
        if candidate_spans is not None:
            span_text_indices = parent_indices(
                candidate_spans.value_lengths().fill_null(0).to_numpy()
            )
            low, high = (
                candidate_spans.flatten().field(name).to_numpy()
                for name in ("start", "end")
            )
            window_starts = concat_ranges(
                words.bounds[span_text_indices] + low, high - low
            )
            text_indices = np.append(
                text_indices, np.repeat(span_text_indices, high - low)
            )
            starts = np.append(starts, window_starts)
            stops = np.append(stops, window_starts + self.passage_words)

        word_hashes = memoryview(_normalize_words(texts).hashes)
        hash_slices = map(
            word_hashes.__getitem__, map(slice, starts.tolist(), stops.tolist())
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, hash_slices)), np.int64
        )
        return {
            "text": text_indices,
            "digest": digests[::2],
            "check": digests[1::2].astype(np.int32),
            "kind": np.where(
                np.arange(len(text_indices)) < unit_count, _UNIT, _PASSAGE
            ),
            **_to_character_spans(characters, words, text_indices, starts, stops),
        }

    def _openers(self, characters: Characters, words: Words) -> np.ndarray:
        line_indices = np.searchsorted(
            np.flatnonzero(characters.codes == LINE_FEED), words.starts
        )
        is_unit_start = np.diff(line_indices, prepend=0) >= (
            2 if self.kind == "paragraph" else 1
        )
        is_unit_start[words.bounds[:-1][words.counts > 0]] = True
        if self.kind == "sentence":
            is_capitalized = characters.classify(np.strings.isupper, words.starts)
            ends_sentence = np.isin(
                characters.codes[words.stops - 1], _SENTENCE_TERMINATORS
            )
            is_unit_start[1:] |= ends_sentence[:-1] | (
                is_capitalized[1:] & ~is_capitalized[:-1]
            )
        return is_unit_start


def remove_duplicate_units(
    documents: DataFrame,
    units: Units = Units(),
    key: str = "doc_id",
    text: str = "text",
    rank: str | None = None,
    removed: str = "removed",
) -> DataFrame:
    """Remove duplicate units from each row's text and record their original offsets in ``removed``.

    The earliest occurrence is kept, ordering by the ``rank`` column if given, then by id (nulls
    last), row hash and position. ``removed`` holds sorted, disjoint ``(start, end)`` spans. With
    ``passage_words``, the ``removed_units`` and ``removed_passages`` columns break these down by
    cause; a span may appear in both. Existing columns with these names are overwritten.

    Null and empty texts are unchanged. A very long text needs about 50 bytes of task memory per
    character. Rows with the same rank, id and text are treated as one document and get the same
    result. Empty input produces an empty result.
    """
    key_exprs = ({"rank": F.col(rank)} if rank else {}) | {"doc_id": F.col(key)}
    key_exprs["row_hash"] = F.xxhash64(F.isnull(key), *key_exprs.values(), text)
    key_cols = [column.alias(name) for name, column in key_exprs.items()]
    doc_keys = list(key_exprs)
    keyed_df = documents.select(*key_cols, F.col(text).cast("string").alias("text"))
    output_kinds = {removed: _ANY}
    if units.passage_words:
        output_kinds |= {f"{removed}_units": _UNIT, f"{removed}_passages": _PASSAGE}

    by_kind_df = materialize(
        _merge_overlapping_spans(
            _find_duplicate_spans(keyed_df, doc_keys, units), doc_keys
        )
    )
    spans_df = by_kind_df.unionByName(
        _merge_overlapping_spans(by_kind_df.withColumn("kind", F.lit(_ANY)), doc_keys)
    )
    temp_col = unique_column_name(documents, "cuts")
    doc_spans_df = materialize(
        _collect_document_spans(spans_df, doc_keys, output_kinds).select(
            F.struct("*").alias(temp_col)
        )
    )
    joined_df = join_sparse(
        documents, F.struct(*key_cols), doc_spans_df, F.col(temp_col)["row"]
    )
    span_cols = {
        column: F.coalesce(F.col(temp_col)[column], F.array())
        for column in output_kinds
    }
    return joined_df.withColumns(
        {text: remove_spans(text, span_cols[removed]), **span_cols}
    ).drop(temp_col)


def _find_duplicate_spans(
    df: DataFrame, doc_keys: list[str], units: Units
) -> DataFrame:
    """Return the spans to remove, which may overlap."""
    if not units.passage_words:
        return _find_duplicate_occurrences(df, doc_keys, units)
    classified_df = materialize(
        _merge_overlapping_spans(
            _classify_window_runs(df, doc_keys, units.passage_words), doc_keys
        )
    )
    candidates_df = _collect_document_spans(
        classified_df.where(F.col("kind") == _SUSPECT), doc_keys, {"suspect": _SUSPECT}
    )
    joined_df = join_sparse(df, F.struct(*doc_keys), candidates_df, F.col("row")).drop(
        "row"
    )
    duplicates_df = _find_duplicate_occurrences(joined_df, doc_keys, units).select(
        *classified_df.columns
    )
    return classified_df.where(F.col("kind") == _PASSAGE).unionByName(duplicates_df)


def _classify_window_runs(df: DataFrame, doc_keys: list[str], size: int) -> DataFrame:
    """Return duplicate runs, and candidate runs that need a window-by-window comparison.

    Only an anchor's first run in each batch is shuffled to that anchor's partition. Later runs are
    classified within the batch and salted to avoid skew.
    """
    runs_df = _map_ordered_batches(
        df, doc_keys, partial(_extract_window_runs, size), _WINDOW_RUN_SCHEMA
    )
    salted_df = runs_df.withColumn(
        "salt", F.when(F.col("follows"), F.xxhash64(*doc_keys, "start"))
    )
    anchor_window = Window.partitionBy("anchor", "salt")
    digest_window = Window.partitionBy("anchor", "salt", "digest")
    has_multiple_digests = F.min("digest").over(anchor_window) != F.max("digest").over(
        anchor_window
    )
    occurrence_rank = F.rank().over(
        digest_window.orderBy(*map(F.asc_nulls_last, doc_keys), "start")
    )
    is_duplicate = F.col("beaten") | (F.col("place") > 1)
    first_word = F.col("first_word")
    return (
        salted_df.withColumn(
            "contested", F.max("contested").over(anchor_window) | has_multiple_digests
        )
        .withColumn("place", occurrence_rank)
        .where(is_duplicate | F.col("contested"))
        .select(
            *doc_keys,
            F.when(is_duplicate, _PASSAGE).otherwise(_SUSPECT).alias("kind"),
            F.when(is_duplicate, F.col("start")).otherwise(first_word).alias("start"),
            F.when(is_duplicate, F.col("end"))
            .otherwise(first_word + F.col("windows"))
            .alias("end"),
        )
    )


def _extract_window_runs(size: int, documents: pa.RecordBatch) -> _ColumnArrays:
    chunks = iter_text_chunks(documents["text"])
    runs = _concat_chunks(
        (row_slice, _winnow(chunk, size)) for row_slice, chunk in chunks
    )
    anchor_seen = _mark_duplicates(runs["anchor"])
    is_duplicate = _mark_duplicates(runs["digest"], runs["anchor"])
    has_multiple_digests = np.isin(
        runs["anchor"], runs["anchor"][anchor_seen & ~is_duplicate]
    )
    return runs | {
        "beaten": is_duplicate,
        "follows": anchor_seen,
        "contested": has_multiple_digests,
    }


def _winnow(texts: list[str], size: int) -> _ColumnArrays:
    """Return the hashes, character span and word indices of each run of windows sharing an anchor.

    A window's anchor is its minimum-hash word n-gram, where n is half the window size. It depends
    only on the window's contents, so identical windows have identical anchors, each at a different
    position in the corpus.
    """
    characters = Characters.of(texts)
    normalized = _normalize_words(texts)
    ngram_size = max(size // 2, 1)
    words = characters.runs(~characters.classify(np.strings.isspace))
    window_counts = np.maximum(words.counts - size + 1, 0)
    text_indices = parent_indices(window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    ngram_starts = np.arange(len(words.starts) - ngram_size + 1)
    hashes = sequence_hashes(
        normalized.hashes, ngram_starts, ngram_starts + ngram_size
    ).view(np.int64)
    anchor_offsets = sliding_window_view(
        np.pad(hashes, (0, size)), size - ngram_size + 1
    ).argmin(1)
    anchor_indices = starts + anchor_offsets[starts]
    run_starts = np.flatnonzero(run_start_mask(anchor_indices))
    text_indices = text_indices[run_starts]
    run_lengths = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    stops = starts + run_lengths + size - 1
    return {
        "text": text_indices,
        "anchor": hashes[anchor_indices[run_starts]],
        "digest": sequence_hashes(normalized.hashes, starts, stops).view(np.int64),
        **_to_character_spans(characters, words, text_indices, starts, stops),
        "first_word": starts - words.bounds[text_indices],
        "windows": run_lengths,
    }


def _find_duplicate_occurrences(
    df: DataFrame, doc_keys: list[str], units: Units
) -> DataFrame:
    """Return every occurrence of each unit except the earliest.

    Duplicates found within a batch need no global comparison and are salted to avoid skew. Even a
    unit present in a third of all documents sends only one row per batch to its digest's partition.
    """
    occurrences_df = _map_ordered_batches(
        df, doc_keys, partial(_extract_occurrences, units), _OCCURRENCE_SCHEMA
    )
    salt = F.when(F.col("beaten"), F.xxhash64(*doc_keys, "start"))
    digest_window = Window.partitionBy("digest", "check", salt)
    occurrence_rank = F.rank().over(
        digest_window.orderBy(*map(F.asc_nulls_last, doc_keys), "start")
    )
    return occurrences_df.withColumn("place", occurrence_rank).where(
        "beaten OR place > 1"
    )


def _extract_occurrences(units: Units, documents: pa.RecordBatch) -> _ColumnArrays:
    occurrences = _concat_chunks(
        (
            row_slice,
            units.find(
                chunk, documents["suspect"][row_slice] if units.passage_words else None
            ),
        )
        for row_slice, chunk in iter_text_chunks(documents["text"])
    )
    # Offset the digest by kind so a line never matches a window that has the same words.
    occurrences["digest"] += occurrences["kind"]
    return occurrences | {
        "beaten": _mark_duplicates(occurrences["digest"], occurrences["check"])
    }


def _map_ordered_batches(
    df: DataFrame,
    doc_keys: list[str],
    extract_fn: Callable[[pa.RecordBatch], _ColumnArrays],
    returns: str,
) -> DataFrame:
    """Sort each partition by ``doc_keys`` and apply ``extract_fn`` to each deduplicated batch."""
    span_schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(span_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            documents = batch.filter(run_start_mask(batch["row_hash"].to_numpy()))
            spans = _merge_adjacent_duplicates(extract_fn(documents))
            key_arrays = {
                name: documents[name].take(spans["text"]) for name in doc_keys
            }
            yield pa.record_batch(
                key_arrays
                | {f.name: pa.array(spans[f.name], f.type) for f in arrow_schema}
            )

    sorted_df = df.sortWithinPartitions(*map(F.asc_nulls_last, doc_keys))
    return map_batches(
        sorted_df, process_partition, StructType([*df[doc_keys].schema, *span_schema])
    )


def _merge_adjacent_duplicates(spans: _ColumnArrays) -> _ColumnArrays:
    """Merge consecutive duplicate spans that touch or overlap, so that fewer rows are shuffled."""
    is_duplicate = spans["beaten"]
    starts = spans["start"]
    ends = spans["end"]
    is_group_start = (
        run_start_mask(spans["text"], is_duplicate, spans.get("kind", is_duplicate))
        | ~is_duplicate
    )
    is_group_start[1:] |= starts[1:] > ends[:-1]
    first_spans = {name: values[is_group_start] for name, values in spans.items()}
    return first_spans | {"end": ends[np.roll(is_group_start, -1)]}


def _concat_chunks(chunks: Iterable[tuple[slice, _ColumnArrays]]) -> _ColumnArrays:
    parts = [
        columns | {"text": columns["text"] + row_slice.start}
        for row_slice, columns in chunks
    ]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _mark_duplicates(hashes: np.ndarray, *extra_keys: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = ~run_start_mask(
        *(column[order] for column in (hashes, *extra_keys))
    )
    return is_duplicate


def _to_character_spans(
    characters: Characters,
    words: Words,
    text: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> _ColumnArrays:
    next_start = np.append(words.starts, len(characters.codes))[stops]
    ends = np.minimum(next_start, characters.bounds[text + 1] - 1)
    text_offsets = characters.bounds[text]
    return {"start": words.starts[starts] - text_offsets, "end": ends - text_offsets}


def _merge_overlapping_spans(spans_df: DataFrame, doc_keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans of the same kind within each document."""
    span_window = Window.partitionBy(*doc_keys, "kind").orderBy("start")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
    )
    return (
        spans_df.withColumn("opener", group_start)
        .withColumn("start", F.max("opener").over(span_window))
        .groupBy(*doc_keys, "kind", "start")
        .agg(F.max("end").alias("end"))
    )


def _collect_document_spans(
    spans_df: DataFrame, doc_keys: list[str], output_kinds: dict[str, int]
) -> DataFrame:
    """Collect each document's spans into one sorted array per kind, keyed by the ``row`` struct."""
    span = F.struct("start", "end")
    agg_exprs = (
        F.sort_array(F.collect_list(F.when(F.col("kind") == kind, span))).alias(name)
        for name, kind in output_kinds.items()
    )
    return spans_df.groupBy(F.struct(*doc_keys).alias("row")).agg(*agg_exprs)


def _normalize_words(texts: list[str]) -> Words:
    """Normalize the texts and split them into words."""
    normalized = Characters.of([_normalize_text(text) for text in texts])
    return normalized.runs(~normalized.classify(np.strings.isspace))


def _normalize_text(text: str) -> str:
    if not unicodedata.is_normalized("NFKC", text):
        # NFKC can expand one word into several. Join them with underscores to preserve word indices.
        normalized_words = (
            unicodedata.normalize("NFKC", word) for word in text.split()
        )
        text = " ".join(normalized.replace(" ", "_") for normalized in normalized_words)
    return text.casefold()
