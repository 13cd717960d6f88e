"""Detect PII with a semi-Markov conditional random field (CRF).

Candidate segments are scored with span-level features, and Viterbi decoding over bounded-length
segments predicts boundaries and entity kinds jointly. Patterns guarantee that standard formats are
detected; the model adds the rest, such as local phone numbers, mistyped card numbers, names and
street addresses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Row

from stockflow.llm.crf import Lattice, ConditionalRandomField
from stockflow.llm.pii_patterns import BASE_KINDS, find_pattern_spans
from stockflow.llm.pii_segments import FEATURES, MAX_TOKENS, Tokens
from stockflow.llm.tasks import ColumnOrName, collect_sample, map_texts

_CUES_PER_BATCH = 4_096
_TEXTS_PER_BATCH = 48


@dataclass(frozen=True)
class PiiModel:
    """A CRF tagger in which label ``i + 1`` is ``kinds[i]`` and label 0 is non-PII text.

    Only the text around cues is decoded, unless ``everywhere`` is set to decode every line in full.
    """

    kinds: Sequence[str]
    field: ConditionalRandomField
    everywhere: bool = False

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        tokens = Tokens(texts, self.everywhere)
        spans_by_text = [[] for _ in texts]
        offsets = tokens.characters.bounds.tolist()
        pattern_mask = np.zeros(offsets[-1], bool)
        # Every pattern requires a digit or an at sign, so texts without cues can be skipped.
        for text_idx in set(tokens.texts_of(tokens.cues).tolist()):
            for kind, start, end in find_pattern_spans(texts[text_idx]):
                spans_by_text[text_idx].append((kind, start, end, True))
                pattern_mask[offsets[text_idx] + start : offsets[text_idx] + end] = True
        for text_idx, kind, start, end in self._entities(tokens):
            if not pattern_mask[start:end].any():
                spans_by_text[text_idx].append(
                    (kind, start - offsets[text_idx], end - offsets[text_idx], False)
                )
        kind_order = [*BASE_KINDS, *self.kinds]
        return [
            sorted(spans, key=lambda span: (span[1], kind_order.index(span[0])))
            for spans in spans_by_text
        ]

    def _entities(self, tokens: Tokens) -> Iterator[tuple[int, str, int, int]]:
        """Decode entities in bounded batches of cues, including neighbouring cues as context."""
        cues, margin = tokens.cues, 4 * MAX_TOKENS
        boundaries = [0, *cues[_CUES_PER_BATCH::_CUES_PER_BATCH], len(tokens.starts)]
        for start, token_start, token_end in zip(
            range(0, len(cues), _CUES_PER_BATCH), boundaries, boundaries[1:]
        ):
            cues_with_context = cues[
                max(start - margin, 0) : start + _CUES_PER_BATCH + margin
            ]
            token_indices, lattice = tokens.lattice(cues_with_context)
            positions, lengths, labels = self.field.decode(lattice)
            first_tokens = token_indices[positions]
            last_tokens = token_indices[positions + lengths - 1]
            is_batch_entity = (
                (labels > 0)
                & (first_tokens >= token_start)
                & (first_tokens < token_end)
            )
            yield from zip(
                tokens.texts_of(first_tokens[is_batch_entity]).tolist(),
                (self.kinds[label - 1] for label in labels[is_batch_entity]),
                tokens.starts[first_tokens[is_batch_entity]].tolist(),
                tokens.stops[last_tokens[is_batch_entity]].tolist(),
            )


def find_pii(text: ColumnOrName, model: PiiModel) -> Column:
    """Return the PII spans in each full text as an array of ``(kind, start, end, by_pattern)``.

    Includes every span from ``find_pattern_spans``, plus the model spans that overlap none of them.
    Spans are sorted by start, then by kind (email, ip, card, phone). A null or empty text yields an
    empty array, duplicate rows get identical results, and empty input yields no rows. Ties between
    labellings resolve to non-PII. A very long text needs tens of bytes of task memory per character.
    """
    return_type = "array<struct<kind string, start int, end int, by_pattern boolean>>"
    return map_texts(text, model.find, return_type)


def fit_pii_model(
    examples: DataFrame, max_examples: int = 5_000, everywhere: bool = False
) -> PiiModel:
    """Train a model on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    Entity kinds are inferred from the spans, and null ``spans`` are treated as empty. A span that
    overlaps an earlier one or matches no candidate segment is treated as non-PII. A model trained
    without examples predicts no entities.

    A candidate segment must contain or follow a cue, such as a digit, a title or a run of
    capitalised words. If ``everywhere`` is set or any labelled span lacks a cue, every run of tokens
    is a candidate, which is roughly 50 times slower on ordinary prose.
    """
    rows = collect_sample(
        examples.select("text", "spans").dropna(subset="text"), max_examples
    )
    kinds = sorted({span.kind for row in rows for span in row.spans or ()})
    everywhere |= any(map(_has_span_without_cue, batched(rows, _TEXTS_PER_BATCH)))
    batches = [
        _build_labelled_lattice(batch, kinds, everywhere)
        for batch in batched(rows, _TEXTS_PER_BATCH)
    ]
    return PiiModel(
        kinds, ConditionalRandomField.fit(batches, FEATURES, len(kinds) + 1), everywhere
    )


def _has_span_without_cue(rows: Sequence[Row]) -> bool:
    tokens = Tokens([row.text for row in rows])
    return any(
        tokens.lacks_cue(offset + span.start, offset + span.end)
        for row, offset in zip(rows, tokens.characters.bounds.tolist())
        for span in row.spans or ()
        if 0 <= span.start < span.end <= len(row.text)
    )


def _build_labelled_lattice(
    rows: Sequence[Row], kinds: list[str], everywhere: bool
) -> tuple[Lattice, np.ndarray]:
    tokens = Tokens([row.text for row in rows], everywhere)
    token_indices, lattice = tokens.lattice(tokens.cues)
    segment_starts = lattice.lasts - lattice.lengths + 1
    char_ranges = zip(
        tokens.starts[token_indices[segment_starts]].tolist(),
        tokens.stops[token_indices[lattice.lasts]].tolist(),
    )
    segment_by_range = {
        char_range: index for index, char_range in enumerate(char_ranges)
    }
    gold_labels = np.full(len(segment_starts), -1)
    is_labelled = np.zeros(len(token_indices), bool)
    for row, offset in zip(rows, tokens.characters.bounds.tolist()):
        for span in row.spans or ():
            segment = segment_by_range.get((offset + span.start, offset + span.end))
            if segment is not None:
                token_slice = slice(segment_starts[segment], lattice.lasts[segment] + 1)
                if not is_labelled[token_slice].any():
                    gold_labels[segment], is_labelled[token_slice] = (
                        kinds.index(span.kind) + 1,
                        True,
                    )
    gold_labels[(lattice.lengths == 1) & ~is_labelled[lattice.lasts]] = 0
    return lattice, gold_labels
