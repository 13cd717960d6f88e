"""Detect and remove training documents that contain benchmark items.

Spark builds a BM25 index of the questions. Every passage of every document is queried against it,
and each item that scores high enough is verified by the n-gram overlap of its question and answer
with the text around that passage. Documents are scanned but never shuffled.

Words are case-folded runs of letters and digits. Passages are sliding windows of ``2 * STRIDE``
words, starting every ``STRIDE`` words. Questions are indexed in chunks of at most ``STRIDE`` words,
so a copied chunk is always fully contained in some passage. A long verbatim match may cover too
little of any one chunk to score high, so long n-grams are also looked up directly by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.arrays import (
    distinct,
    find,
    offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    sequence_hashes,
    sums,
)
from stockflow.llm.block_max_wand import BlockMaxIndex
from stockflow.llm.lexical import Characters, Words
from stockflow.llm.tasks import map_texts, map_texts_with_loader, persist_batch_function
from stockflow.scratch import materialize

STRIDE = 64
_MATCHES_SCHEMA = (
    "array<struct<item_id string, score double, question_overlap double, answer_overlap double,"
    " passage_start long>>"
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the thresholds for matching them.

    ``min_score`` is a BM25 score normalised by the chunk's score against itself. Overlap is the
    fraction of a text's distinct n-grams of ``ngram`` words that also occur in the document. The
    question, or its retrieved chunk, must reach ``min_overlap``. A verbatim match of ``min_run``
    consecutive question words also qualifies, regardless of score and overlap. In either case the
    answer must reach ``min_overlap``, unless there is no answer or ``needs_answer`` is false.

    An n-gram of ``min_run`` words shared by more than ``most_sharing`` distinct questions, such as
    an instruction, is treated as boilerplate. It is excluded from both verbatim matching and
    overlap, unless the question consists entirely of boilerplate.

    Duplicate items count once, and items whose question is null or has no words never match.
    Benchmarks with more than ``words_per_index`` words in total are sharded into several indexes,
    which are stored in the shared directory and loaded by each task one at a time.
    """

    items: DataFrame
    key: str = "item_id"
    question: str = "text"
    answer: str | None = None
    min_score: float = 0.5
    min_overlap: float = 0.5
    ngram: int = 3
    needs_answer: bool = True
    k1: float = 1.2
    b: float = 0.75
    words_per_index: int = 2_000_000
    min_run: int = 25
    most_sharing: int = 8


def benchmark_matches(text: str, benchmark: Benchmark) -> Column:
    """Return the verified matches in each full text, sorted by ``item_id`` (cast to string).

    Each match reports its best passage: the score, both overlaps and the starting word offset.
    Ties go to the earliest passage. A null or empty text, or an empty benchmark, yields an empty
    array, and duplicate rows get identical results. Empty input returns no rows. A very long text
    uses tens of bytes of task memory per character.
    """
    spark = benchmark.items.sparkSession
    shard_matches = [
        (
            map_texts(text, matcher.match, _MATCHES_SCHEMA)
            if is_single_shard
            else map_texts_with_loader(
                text, persist_batch_function(spark, matcher.match), _MATCHES_SCHEMA
            )
        )
        for matcher, is_single_shard in _iter_matchers(benchmark)
    ]
    return F.array_sort(F.concat(F.array().cast(_MATCHES_SCHEMA), *shard_matches))


def decontaminate(
    documents: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Return the rows for which ``benchmark_matches`` finds no match, preserving all columns."""
    return documents.filter(F.size(benchmark_matches(text, benchmark)) == 0)


@dataclass(frozen=True)
class _Matcher:
    """One index shard, the items its entries refer to, and their sorted long n-gram hashes."""

    index: BlockMaxIndex
    item_of_entry: np.ndarray
    items: pa.Table
    runs: np.ndarray
    entry_of_run: np.ndarray
    min_run: int
    min_overlap: float
    ngram: int
    needs_answer: bool

    def match(self, texts: list[str]) -> list[list[dict]]:
        words = _words(texts)
        passage_counts = np.maximum((words.counts - 1) // STRIDE, 1)
        text_indices = parent_indices(passage_counts)
        passage_starts = concat_ranges(0, passage_counts) * STRIDE
        best_matches: list[dict[int, dict]] = [{} for _ in texts]
        queries, terms = self._queries(words, passage_counts)
        scores = {hit[:2]: hit[2] for hit in self.index.search(queries, terms)}
        verbatim_hits = self._verbatim(words, passage_counts)
        for passage, entry in verbatim_hits - scores.keys():
            start, stop = np.searchsorted(queries, (passage, passage + 1))
            scores[passage, entry] = self.index.score(terms[start:stop], entry)
        for (passage, entry), score in sorted(scores.items()):
            text_idx = text_indices[passage]
            item_idx = int(self.item_of_entry[entry])
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ].view(np.int64)
            is_verbatim = (passage, entry) in verbatim_hits
            if match := self._verify(
                entry, word_hashes, int(passage_starts[passage]), score, is_verbatim
            ):
                best_matches[text_idx][item_idx] = max(
                    best_matches[text_idx].get(item_idx, match),
                    match,
                    key=_match_sort_key,
                )
        return [list(matches.values()) for matches in best_matches]

    def _queries(
        self, words: Words, passage_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's distinct indexed terms. A word belongs to at most two passages."""
        terms = find(self.index.terms, words.hashes.view(np.int64))
        indexed_positions = np.flatnonzero(terms >= 0)
        text_indices = parent_indices(words.counts)[indexed_positions]
        last_passage = (indexed_positions - words.bounds[text_indices]) // STRIDE
        passages = (
            np.clip(
                [last_passage - 1, last_passage], 0, passage_counts[text_indices] - 1
            )
            + offsets(passage_counts)[text_indices]
        )
        pairs = distinct(passages << 32 | terms[indexed_positions])
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _verbatim(
        self, words: Words, passage_counts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return ``(passage, entry)`` for every long n-gram that a text shares with a question."""
        text_indices, starts, hashes = _extract_ngrams(
            words.hashes, words.counts, self.min_run
        )
        first_hits = find(self.runs, hashes)
        matched = np.flatnonzero(first_hits >= 0)
        hit_counts = (
            np.searchsorted(self.runs, hashes[matched], "right") - first_hits[matched]
        )
        text_indices = text_indices[matched]
        starts = starts[matched]
        passages = (
            np.minimum(starts // STRIDE, passage_counts[text_indices] - 1)
            + offsets(passage_counts)[text_indices]
        )
        entries = self.entry_of_run[concat_ranges(first_hits[matched], hit_counts)]
        pairs = distinct(np.repeat(passages, hit_counts) << 32 | entries)
        return set(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()))

    def _verify(
        self, entry: int, words: np.ndarray, start: int, score: float, is_verbatim: bool
    ) -> dict | None:
        item_idx = self.item_of_entry[entry]
        (item,) = self.items.slice(item_idx, 1).to_pylist()
        margin = len(item["question"]) + len(item["answer"]) + STRIDE
        context = words[max(start - margin, 0) : start + 2 * STRIDE + margin].tolist()
        question_overlap = _ngram_overlap(
            item["question"], context, self.ngram, item["own"]
        )
        answer_overlap = (
            _ngram_overlap(item["answer"], context, self.ngram)
            if item["answer"]
            else None
        )
        lacks_answer = (
            self.needs_answer
            and answer_overlap is not None
            and answer_overlap < self.min_overlap
        )
        if lacks_answer:
            return None
        if question_overlap < self.min_overlap and not is_verbatim:
            stop = (entry - np.searchsorted(self.item_of_entry, item_idx) + 1) * STRIDE
            chunk, content_mask = (
                item[name][:stop][-STRIDE:] for name in ("question", "own")
            )
            has_enough_content = sum(content_mask) >= min(self.min_run, STRIDE)
            if (
                not has_enough_content
                or _ngram_overlap(chunk, context, self.ngram, content_mask)
                < self.min_overlap
            ):
                return None
        return {
            "item_id": item["item_id"],
            "score": round(score, 9),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "passage_start": start,
        }


def _iter_matchers(benchmark: Benchmark) -> Iterator[tuple[_Matcher, bool]]:
    """Yield each index shard's matcher and whether it is the only shard."""
    if not 0 < benchmark.min_score <= 1:
        raise ValueError("min_score must lie in (0, 1]")
    if benchmark.min_run < 1:
        raise ValueError("min_run must be at least one word")
    hash_column = partial(map_texts, judge=_hash_words, returns="array<long>")
    answer = F.col(benchmark.answer) if benchmark.answer else F.lit("")
    items_df = materialize(
        benchmark.items.select(
            F.col(benchmark.key).cast("string").alias("item_id"),
            hash_column(benchmark.question).alias("question"),
            hash_column(answer).alias("answer"),
            hash_column(
                benchmark.question, judge=partial(_hash_ngrams, benchmark.min_run)
            ).alias("runs"),
        )
        .distinct()
        .withColumn(
            "item", F.xxhash64("item_id", "question", F.size("question"), "answer")
        )
    ).filter(F.size("question") > 0)
    length = F.size("question")
    num_chunks, num_question_words, num_answer_words = items_df.agg(
        F.sum(F.ceil(length / STRIDE)), F.sum(length), F.sum(F.size("answer"))
    ).first()
    if not num_chunks:
        return
    postings_df = _build_postings(
        items_df, num_chunks, num_question_words / num_chunks, benchmark.k1, benchmark.b
    )
    items_df = materialize(_with_boilerplate_ngrams(items_df, benchmark.most_sharing))
    num_shards = ceil(
        (num_question_words + num_answer_words) / benchmark.words_per_index
    )
    for shard_id in range(num_shards):
        in_shard = F.pmod("item", F.lit(num_shards)) == shard_id
        shard_items = items_df.filter(in_shard).toArrow()
        shard_postings = postings_df.filter(in_shard).toArrow()
        if len(shard_postings):
            yield _build_matcher(
                shard_items.sort_by("item"), shard_postings, benchmark
            ), num_shards == 1


def _with_boilerplate_ngrams(items_df: DataFrame, max_questions: int) -> DataFrame:
    """Replace ``runs`` with ``stock``: start offsets of n-grams shared by too many questions."""
    ngrams_df = items_df.select(
        "item", F.xxhash64("question").alias("asked"), F.posexplode("runs")
    )
    counts_df = ngrams_df.groupBy("col").agg(
        F.count_distinct("asked").alias("questions")
    )
    boilerplate_df = ngrams_df.join(
        counts_df.filter(F.col("questions") > max_questions), "col", "left_semi"
    )
    starts_df = boilerplate_df.groupBy("item").agg(F.collect_list("pos").alias("stock"))
    return items_df.drop("runs").join(starts_df, "item", "left")


def _build_postings(
    items_df: DataFrame, num_chunks: int, mean_length: float, k1: float, b: float
) -> DataFrame:
    """Return ``item, piece, term, impact``: BM25 term scores normalised to sum to 1 per chunk."""
    length = F.size("question")
    # Align the last chunk with the end of the question to avoid a short trailing chunk.
    start = F.least(F.col("piece") * STRIDE, F.greatest(length - STRIDE, F.lit(0))) + 1
    term_freqs_df = (
        items_df.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.ceil(length / STRIDE) - 1))
        )
        .select(
            "item",
            "piece",
            F.least(length, F.lit(STRIDE)).alias("length"),
            F.explode(F.slice("question", start.cast("int"), F.lit(STRIDE))).alias(
                "term"
            ),
        )
        .groupBy("item", "piece", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs_df = term_freqs_df.groupBy("term").agg(F.count("tf").alias("df"))
    tf, doc_freq = F.col("tf"), F.col("df")
    idf = F.log1p((num_chunks - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("length") / mean_length))
    )
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "piece"))
    return term_freqs_df.join(doc_freqs_df, "term").select(
        "item", "piece", "term", impact.alias("impact")
    )


def _build_matcher(
    items: pa.Table, postings: pa.Table, benchmark: Benchmark
) -> _Matcher:
    item, chunk, term, impact = (column.to_numpy() for column in postings.columns)
    entry_keys = find(items["item"].to_numpy(), item) << 32 | chunk
    entries, entry_indices = np.unique(entry_keys, return_inverse=True)
    index = BlockMaxIndex(term, entry_indices, impact, benchmark.min_score)
    item_of_entry = entries >> 32
    questions = items["question"].combine_chunks()
    size = benchmark.min_run
    content_mask = _non_boilerplate_mask(
        questions, items["stock"].combine_chunks(), size
    )
    ngram_index = _build_ngram_index(questions, content_mask, item_of_entry, size)
    item_masks = pa.ListArray.from_arrays(
        offsets(questions.value_lengths()), content_mask
    )
    items = items.drop_columns("stock").append_column("own", item_masks)
    match_settings = (
        benchmark.min_run,
        benchmark.min_overlap,
        benchmark.ngram,
        benchmark.needs_answer,
    )
    return _Matcher(index, item_of_entry, items, *ngram_index, *match_settings)


def _non_boilerplate_mask(
    questions: pa.ListArray, boilerplate_starts: pa.ListArray, size: int
) -> np.ndarray:
    """Flag words outside boilerplate n-grams, or all words of an entirely boilerplate question."""
    lengths = questions.value_lengths().to_numpy()
    bounds = offsets(lengths)
    content_mask = np.ones(lengths.sum(), bool)
    flat_starts = (
        bounds[boilerplate_starts.value_parent_indices().to_numpy()]
        + boilerplate_starts.flatten().to_numpy()
    )
    for offset in range(size):
        content_mask[flat_starts + offset] = False
    return content_mask | np.repeat(sums(content_mask, bounds) == 0, lengths)


def _build_ngram_index(
    questions: pa.ListArray,
    content_mask: np.ndarray,
    item_of_entry: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (hash, middle word's entry) pairs of non-boilerplate n-grams, sorted by hash."""
    lengths = questions.value_lengths().to_numpy()
    content_prefix_sums = offsets(content_mask)
    item_indices, starts, hashes = _extract_ngrams(
        questions.flatten().to_numpy().view(np.uint64), lengths, size
    )
    flat_starts = offsets(lengths)[item_indices] + starts
    is_content = (
        content_prefix_sums[flat_starts + size] - content_prefix_sums[flat_starts]
        == size
    )
    item_indices = item_indices[is_content]
    starts = starts[is_content]
    hashes = hashes[is_content]
    entries = (
        np.searchsorted(item_of_entry, item_indices) + (starts + size // 2) // STRIDE
    )
    order = np.lexsort((entries, hashes))
    order = order[run_start_mask(hashes[order], entries[order])]
    return hashes[order], entries[order]


def _extract_ngrams(
    words: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and hash of each ``size``-word n-gram in concatenated texts."""
    counts = np.maximum(lengths - size + 1, 0)
    flat_starts = concat_ranges(offsets(lengths)[:-1], counts)
    return (
        parent_indices(counts),
        concat_ranges(0, counts),
        sequence_hashes(words, flat_starts, flat_starts + size),
    )


def _words(texts: list[str]) -> Words:
    return Characters.of([text.casefold() for text in texts]).plain_words()


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    words = _words(texts)
    return np.split(words.hashes.view(np.int64), words.bounds[1:-1])


def _hash_ngrams(size: int, texts: list[str]) -> list[np.ndarray]:
    words = _words(texts)
    text_indices, _, hashes = _extract_ngrams(words.hashes, words.counts, size)
    return np.split(
        hashes.view(np.int64), np.searchsorted(text_indices, np.arange(1, len(texts)))
    )


def _ngram_overlap(
    reference: Sequence[int],
    words: Sequence[int],
    ngram_size: int,
    content_mask: Sequence[bool] | None = None,
) -> float:
    """Return the fraction of distinct ``reference`` n-grams that occur in ``words``.

    If ``content_mask`` is given, only n-grams with at least one non-boilerplate word are counted.
    """

    def iter_ngrams(values: Sequence) -> Iterator[tuple]:
        return zip(
            *(values[offset:] for offset in range(min(ngram_size, len(reference))))
        )

    reference_ngrams = set(
        compress(iter_ngrams(reference), map(any, iter_ngrams(content_mask)))
        if content_mask
        else iter_ngrams(reference)
    )
    return len(reference_ngrams.intersection(iter_ngrams(words))) / len(
        reference_ngrams
    )


def _match_sort_key(match: dict) -> tuple[float, float, float]:
    return match["question_overlap"], match["answer_overlap"] or 0, match["score"]
