"""Document quality filtering based on the proportion of content lines.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, taking
neighbouring lines into account. Count-based rules take precedence and reject short or repetitive
texts.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.arrays import mix64, offsets, parent_indices, concat_ranges, sums
from stockflow.llm.crf import Lattice, ConditionalRandomField, binned_features
from stockflow.llm.lexical import LINE_FEED, Characters, Words
from stockflow.llm.tasks import (
    ColumnOrName,
    collect_sample,
    deterministic_sample,
    map_texts,
)

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = "#*$%&|<>"
_FEATURES = 128
_LINES_PER_PIECE = 8
_PIECES_PER_SEQUENCE = 3
_SEQUENCES_PER_BATCH = 32
_ASSESSMENT_SCHEMA = (
    "struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>>"
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def assess_quality(
    text: ColumnOrName,
    field: ConditionalRandomField,
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct of quality metrics, boilerplate lines and the ``kept`` flag for each text.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in repeated trigrams. ``content_share`` is
    the fraction of word characters in content lines; its threshold is inclusive. Blank lines are
    not labelled, and ties between labellings resolve to content.

    Null or empty texts get zero counts and are not kept. Duplicate rows get identical results, and
    empty input yields no rows. Very long texts use about 30 bytes of task memory per character.
    """
    return map_texts(text, partial(_assess_batch, field, rules), _ASSESSMENT_SCHEMA)


def fit_line_model(
    examples_df: DataFrame, max_examples: int = 2_000, seed: int = 0
) -> ConditionalRandomField:
    """Fit the CRF on up to ``max_examples`` rows of ``text`` and ``content`` (one flag per line).

    Chunks of different examples are concatenated so that the model sees label transitions even if
    each example has a single label. Rows with nulls are skipped, and a missing flag means
    boilerplate. With no training examples, the model labels every line as content.
    """
    rows = collect_sample(examples_df.select("text", "content").dropna(), max_examples)
    chunks = []
    for batch in batched(rows, _SEQUENCES_PER_BATCH):
        lines = _LineStats([row.text for row in batch])
        features = lines.features()
        for row, start, stop in zip(batch, lines.bounds, lines.bounds[1:]):
            is_content = np.isin(lines.numbers[start:stop], np.flatnonzero(row.content))
            labels = np.where(is_content, CONTENT, BOILERPLATE)
            labelled = np.column_stack((features[start:stop], labels))
            chunks += np.split(
                labelled, range(_LINES_PER_PIECE, len(labelled), _LINES_PER_PIECE)
            )
    random.Random(seed).shuffle(chunks)
    sequences = map(np.concatenate, batched(chunks, _PIECES_PER_SEQUENCE))
    batches = []
    for batch in batched(sequences, _SEQUENCES_PER_BATCH):
        labelled = np.concatenate(batch)
        bounds = offsets([len(sequence) for sequence in batch])
        batches.append((Lattice.chain(bounds, labelled[:, :-1]), labelled[:, -1]))
    return ConditionalRandomField.fit(batches, _FEATURES, labels=2)


def examples_from_ratings(
    documents_df: DataFrame,
    ratings_df: DataFrame,
    max_examples: int = 2_000,
    key: str = "doc_id",
    text: str = "text",
    rating: str = "quality",
) -> DataFrame:
    """Derive line labels for up to ``max_examples`` documents rated good (1) or bad (0).

    A line is content if its document is rated good and it does not duplicate an earlier line.
    Documents with multiple ratings use the lowest; null ratings and ids are ignored.
    """
    rated_df = ratings_df.select(
        F.col(key).alias("id"), F.col(rating).cast("int").alias("good")
    ).dropna()
    sample_df = deterministic_sample(
        rated_df.groupBy("id").agg(F.min("good").alias("good")), max_examples
    )
    texts_df = documents_df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    first_occurrences = map_texts(
        "text",
        lambda batch: list(map(_mark_first_occurrences, batch)),
        "array<boolean>",
    )
    flagged_df = texts_df.join(F.broadcast(sample_df), "id").withColumn(
        "flags", first_occurrences
    )
    content = F.transform("flags", lambda flag: flag & (F.col("good") > 0))
    return flagged_df.select("text", content.alias("content"))


class _LineStats:
    """Statistics for non-blank lines. The lines of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str]):
        self._characters = characters = Characters.of(texts)
        self._words = words = characters.spaced_words()
        line_starts = np.append(0, np.flatnonzero(characters.codes == LINE_FEED) + 1)
        first_words = np.searchsorted(words.starts, line_starts)
        non_blank = np.flatnonzero(np.diff(first_words))
        first_lines = np.searchsorted(line_starts, characters.bounds)
        self._word_bounds = np.append(first_words[non_blank], len(words.starts))
        self._starts = np.append(line_starts[non_blank], len(characters.codes))

        self.bounds = np.searchsorted(non_blank, first_lines)
        self.numbers = non_blank - np.repeat(first_lines[:-1], np.diff(self.bounds))
        self.words = np.diff(self._word_bounds)
        self.word_chars = self._count_words(words.lengths)
        self.symbols = self._count_characters(
            lambda alphabet: np.isin(alphabet, list(SYMBOLS))
        )
        self.repeat_words = self._count_words(_mark_repeated_trigrams(words))
        self.is_duplicate = ~np.concatenate(
            [_mark_first_occurrences(text) for text in texts]
        )[non_blank]

    def features(self) -> np.ndarray:
        words, n_chars = self._words, self.word_chars
        n_letters = self._count_characters(np.strings.isalpha)
        n_uppercase = self._count_characters(np.strings.isupper)
        repeats_previous = words.hashes == np.roll(words.hashes, 1)
        repeats_previous[self._word_bounds[:-1]] = False
        first_char_idx = words.starts[self._word_bounds[:-1]]
        last_char_idx = words.stops[self._word_bounds[1:] - 1] - 1
        boolean_bins = (0.5,)
        return binned_features(
            [
                (self.words, (2, 3, 5, 8, 13, 25, 50, 100)),
                (n_chars / self.words, (3, 4, 5, 6, 7, 8, 10, 14)),
                (self.symbols / n_chars, (0.001, 0.02, 0.05, 0.1, 0.2, 0.4)),
                (n_letters / n_chars, (0.3, 0.5, 0.65, 0.8, 0.9, 0.95)),
                (n_uppercase / np.maximum(n_letters, 1), (0.001, 0.05, 0.15, 0.4, 0.8)),
                (
                    self._count_characters(np.strings.isdigit) / n_chars,
                    (0.001, 0.1, 0.3),
                ),
                (
                    self._count_words(words.lengths <= 3) / self.words,
                    (0.05, 0.2, 0.4, 0.6),
                ),
                (
                    self._count_words(repeats_previous) / self.words,
                    (0.001, 0.1, 0.3, 0.6),
                ),
                (self.repeat_words / self.words, (0.001, 0.2, 0.5, 0.9)),
                (self.is_duplicate, boolean_bins),
                (
                    self._characters.classify(np.strings.isupper, first_char_idx),
                    boolean_bins,
                ),
                (
                    np.isin(
                        words.codes[last_char_idx], [ord(mark) for mark in '.!?"”。']
                    ),
                    boolean_bins,
                ),
            ]
        )

    def _count_words(self, values: np.ndarray) -> np.ndarray:
        return sums(values, self._word_bounds)

    def _count_characters(
        self, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        return sums(self._characters.classify(predicate), self._starts)


def _assess_batch(
    field: ConditionalRandomField, rules: QualityRules, texts: list[str]
) -> dict:
    lines = _LineStats(texts)
    _, _, labels = field.decode(Lattice.chain(lines.bounds, lines.features()))
    sum_per_text = partial(sums, bounds=lines.bounds)
    n_words, n_chars, n_repeat_words = map(
        sum_per_text, (lines.words, lines.word_chars, lines.repeat_words)
    )
    content_share = sum_per_text(lines.word_chars * (labels == CONTENT)) / np.maximum(
        n_chars, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    is_boilerplate = labels == BOILERPLATE
    return {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": sum_per_text(lines.symbols),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": np.split(
            lines.numbers[is_boilerplate].astype(np.int32),
            np.cumsum(sum_per_text(is_boilerplate))[:-1],
        ),
    }


def _mark_first_occurrences(text: str) -> list[bool]:
    """Return a flag per line that is true for the first occurrence of that line."""
    first_seen: dict[str, int] = {}
    return [
        first_seen.setdefault(line, i) == i for i, line in enumerate(text.split("\n"))
    ]


def _mark_repeated_trigrams(words: Words) -> np.ndarray:
    trigram_hashes, counts = words.shingles(3)
    trigram_hashes ^= mix64(np.arange(len(counts)))[parent_indices(counts)]
    order = np.argsort(trigram_hashes)
    sorted_hashes = trigram_hashes[order]
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    starts = concat_ranges(words.bounds[:-1], counts)[
        order[np.append(duplicate_idx, duplicate_idx + 1)]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated
