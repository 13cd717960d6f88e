"""Candidate segment generation and segment-level feature extraction for PII detection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stockflow.llm.arrays import (
    distinct,
    mix64,
    offsets,
    concat_ranges,
    run_start_mask,
    sequence_hashes,
)
from stockflow.llm.crf import Lattice
from stockflow.llm.lexical import LINE_FEED, Characters
from stockflow.llm.pii_names import GIVEN_NAMES, NON_PERSON_NOUNS
from stockflow.llm.pii_patterns import LUHN_DOUBLED

MAX_TOKENS = 16
FEATURES = 1 << 17
# Cue tokens are digits, "@" signs, runs of capitalised words and the words below. A candidate
# segment contains a cue or starts just after one.
CUE_WORDS = (
    "mr",
    "mrs",
    "ms",
    "dr",
    "prof",
    "herr",
    "frau",
    "mme",
    "sr",
    "sra",
    "name",
    "dot",
)
_CUE_WINDOW = 2
_SPACE, _LETTERS, _DIGITS, _MARK = range(4)


class Tokens:
    """Texts tokenized into letter runs, digit runs and single punctuation marks.

    If ``everywhere`` is set, every token is treated as a cue, so every line is decoded in full.
    """

    def __init__(self, texts: Sequence[str], everywhere: bool = False):
        self.characters = Characters.of(texts)
        classes = self.characters.classify(_character_class)
        boundaries = np.flatnonzero(run_start_mask(classes) | (classes == _MARK))
        non_space = np.flatnonzero(classes[boundaries] != _SPACE)
        self.starts = boundaries[non_space]
        self.stops = boundaries[non_space + 1]
        self._classes = classes[self.starts]
        self._line_feeds = np.flatnonzero(self.characters.codes == LINE_FEED)

        is_cue = (self._classes == _DIGITS) | (
            self.characters.codes[self.starts] == ord("@")
        )
        short_tokens = np.flatnonzero(
            self.stops - self.starts <= max(map(len, CUE_WORDS))
        )
        is_cue[short_tokens] |= _in_word_list(self._hashes(short_tokens), CUE_WORDS)
        self._is_explicit_cue = is_cue.copy()
        capitals = np.flatnonzero(
            self.characters.classify(np.strings.isupper, self.starts)
        )
        left, right = capitals[:-1], capitals[1:]
        # A hyphen, or the punctuation after an initial, does not end a run of capitalised words.
        is_initial = self.stops[left] - self.starts[left] == 1
        can_skip_mark = is_initial | (
            self.characters.codes[self.stops[left]] == ord("-")
        )
        in_run = right - left <= 1 + (
            can_skip_mark & (self._classes[left + 1] == _MARK)
        )
        in_run &= np.diff(np.searchsorted(self._line_feeds, self.starts[capitals])) == 0
        is_cue[left[in_run]] = is_cue[right[in_run]] = True
        self.cues = np.flatnonzero(is_cue | everywhere)

    def lacks_cue(self, start: int, end: int) -> bool:
        """Return whether the character range has tokens but no cue within or just before it."""
        first, stop = np.searchsorted(self.starts, (start, end))
        line_start = self._line_feeds[self._line_feeds < start].max(initial=0)
        window_start = max(
            first - _CUE_WINDOW, np.searchsorted(self.starts, line_start)
        )
        return (
            first < stop
            and not ((self.cues >= window_start) & (self.cues < stop)).any()
        )

    def texts_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.characters.bounds, self.starts[tokens], "right") - 1

    def lattice(self, cues: np.ndarray) -> tuple[np.ndarray, Lattice]:
        """Return the indices of tokens near ``cues`` and the lattice of their candidate segments.

        A candidate stays within one line, has at most ``MAX_TOKENS`` tokens and does not split an
        alphanumeric run. Tokens far from every cue are always treated as non-PII.
        """
        tokens = distinct(
            cues[:, None] + np.arange(-MAX_TOKENS - 2, MAX_TOKENS + _CUE_WINDOW + 2)
        )
        tokens = tokens[(tokens >= 0) & (tokens < len(self.starts))]
        starts = self.starts[tokens]
        classes = self._classes[tokens]
        positions = np.arange(len(tokens))
        is_sequence_start = run_start_mask(
            tokens - positions, np.searchsorted(self._line_feeds, starts)
        )
        no_space_before = ~is_sequence_start & (
            starts == np.roll(self.stops[tokens], 1)
        )
        is_alnum = classes != _MARK
        mid_word = no_space_before & is_alnum & np.roll(is_alnum, 1)
        can_start = (is_alnum & ~mid_word) | np.isin(
            self.characters.codes[starts], list(b"+(")
        )
        can_end = is_alnum & ~np.roll(mid_word, -1)

        bounds = np.append(np.flatnonzero(is_sequence_start), len(tokens))
        sequence_ids = np.cumsum(is_sequence_start)
        cues_before = np.searchsorted(cues, np.append(tokens, np.inf))
        max_lengths = np.where(
            can_start, np.minimum(bounds[sequence_ids] - positions, MAX_TOKENS), 1
        )
        first_idx = np.repeat(positions, max_lengths)
        last_idx = concat_ranges(positions, max_lengths)
        window_starts = np.maximum(
            first_idx - _CUE_WINDOW, bounds[sequence_ids - 1][first_idx]
        )
        is_candidate = (first_idx == last_idx) | (
            can_end[last_idx] & (cues_before[last_idx + 1] > cues_before[window_starts])
        )
        first_idx = first_idx[is_candidate]
        last_idx = last_idx[is_candidate]
        features = self._features(
            tokens, sequence_ids, no_space_before, first_idx, last_idx
        )
        return tokens, Lattice(bounds, last_idx, last_idx - first_idx + 1, features)

    def _features(
        self,
        tokens: np.ndarray,
        sequence_ids: np.ndarray,
        no_space_before: np.ndarray,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
    ) -> np.ndarray:
        classes = self._classes[tokens]
        starts = self.starts[tokens]
        word_hashes = self._hashes(tokens)
        first_chars = self.characters.codes[starts]
        lengths = self.stops[tokens] - starts
        starts_upper = self.characters.classify(np.strings.isupper, starts)
        ends_upper = self.characters.classify(np.strings.isupper, starts + lengths - 1)
        coarse_shape = _combine_hashes(
            classes, np.where(classes == _MARK, first_chars, 0)
        )
        digit_counts = np.where(classes == _DIGITS, lengths, 0)
        shape = _combine_hashes(
            coarse_shape, np.minimum(digit_counts, 20), starts_upper, ends_upper
        )

        def capped_sum(values: np.ndarray, cap: int, skip: int = 0) -> np.ndarray:
            prefix_sums = offsets(values)
            return np.minimum(
                prefix_sums[last_idx + 1] - prefix_sums[first_idx + skip], cap
            )

        def hash_segments(values: np.ndarray) -> np.ndarray:
            with_spacing = np.append(
                _combine_hashes(values, no_space_before), np.uint64(0)
            )
            return _combine_hashes(
                values[first_idx],
                sequence_hashes(with_spacing, first_idx + 1, last_idx + 1),
            )

        def at_offset(values: np.ndarray, offset: int) -> np.ndarray:
            shifted = [
                np.pad(column, 3)[3 + offset :][: len(tokens)]
                for column in (values, sequence_ids)
            ]
            return np.where(shifted[1] == sequence_ids, shifted[0], 0).astype(np.uint64)

        n_digits = capped_sum(digit_counts, 35)
        n_spaces = capped_sum(~no_space_before, 7, skip=1)
        n_words = capped_sum(classes == _LETTERS, 7)
        n_dots = capped_sum(first_chars == ord("."), 5)
        n_marks = capped_sum(classes == _MARK, 7)
        n_capitals = capped_sum(starts_upper, 5)
        left_context = _combine_hashes(at_offset(coarse_shape, -1), no_space_before)
        right_context = _combine_hashes(
            at_offset(coarse_shape, 1), at_offset(no_space_before, 1)
        )
        passes_luhn = self._passes_luhn(starts, digit_counts, first_idx, last_idx)
        is_given_name = _in_word_list(word_hashes, GIVEN_NAMES) & starts_upper
        is_non_person_noun = _in_word_list(word_hashes, NON_PERSON_NOUNS) & starts_upper
        has_non_person_noun = capped_sum(is_non_person_noun, 1) | at_offset(
            is_non_person_noun, 1
        )[last_idx].astype(int)
        columns = [
            np.zeros(len(first_idx), np.uint64),
            hash_segments(shape),
            hash_segments(coarse_shape),
            last_idx - first_idx,
            _combine_hashes(n_digits, n_words > 0),
            _combine_hashes(n_digits, n_words > 0, n_marks > 0, passes_luhn),
            _combine_hashes(
                capped_sum(first_chars == ord("@"), 2), n_spaces, n_dots > 0
            ),
            capped_sum(word_hashes == at_offset(word_hashes, -1), 1, skip=1),
            _combine_hashes(n_words, n_spaces, n_digits > 0),
            _combine_hashes(n_words, n_capitals, n_digits > 0),
            _combine_hashes(n_marks, n_dots, n_spaces),
            _combine_hashes(shape[first_idx], shape[last_idx]),
            _combine_hashes(
                is_given_name[first_idx], has_non_person_noun, hash_segments(shape)
            ),
            _combine_hashes(
                is_given_name[first_idx],
                has_non_person_noun,
                n_words == n_capitals,
                last_idx > first_idx,
            ),
            _combine_hashes(
                is_given_name[first_idx], has_non_person_noun, n_words, n_marks
            ),
            _combine_hashes(capped_sum(is_given_name, 1), has_non_person_noun),
            word_hashes[first_idx],
            word_hashes[last_idx],
            _combine_hashes(
                left_context,
                at_offset(shape, -1),
                at_offset(no_space_before, -1) * no_space_before,
            )[first_idx],
            _combine_hashes(
                right_context,
                at_offset(shape, 1),
                at_offset(no_space_before, 2) * at_offset(no_space_before, 1),
            )[last_idx],
            _combine_hashes(left_context, coarse_shape)[first_idx],
            _combine_hashes(right_context, coarse_shape)[last_idx],
            at_offset(word_hashes, -1)[first_idx],
            at_offset(word_hashes, -2)[first_idx],
            _combine_hashes(
                at_offset(word_hashes, -2), at_offset(word_hashes, -1), starts_upper
            )[first_idx],
            at_offset(word_hashes, 1)[last_idx],
        ]
        # Multi-token segments without an explicit cue get separate weights. Otherwise headings
        # would share the weights learned from spelled-out email addresses.
        is_explicit_cue = self._is_explicit_cue[tokens]
        n_preceding_cues = sum(
            at_offset(is_explicit_cue, -lag) for lag in range(1, _CUE_WINDOW + 1)
        )[first_idx]
        salt_offset = (
            (last_idx > first_idx)
            & (capped_sum(is_explicit_cue, 1) == 0)
            & (n_preceding_cues == 0)
        ) * len(columns)
        feature_ids = [
            _combine_hashes(column, salt + salt_offset) % FEATURES
            for salt, column in enumerate(columns)
        ]
        return np.array(feature_ids, np.int32).T

    def _passes_luhn(
        self,
        starts: np.ndarray,
        digit_counts: np.ndarray,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
    ) -> np.ndarray:
        """Run the Luhn check on every segment, using prefix sums for both doubling parities."""
        digits = self.characters.codes[concat_ranges(starts, digit_counts)] - ord("0")
        even_mask = np.arange(len(digits)) % 2 == 0
        doubled = np.take(LUHN_DOUBLED, digits)
        prefix_sums = np.stack(
            [
                offsets(np.where(mask, doubled, digits))
                for mask in (even_mask, ~even_mask)
            ]
        )
        start = offsets(digit_counts)[first_idx]
        stop = offsets(digit_counts)[last_idx + 1]
        return (prefix_sums[stop % 2, stop] - prefix_sums[stop % 2, start]) % 10 == 0

    def _hashes(self, tokens: np.ndarray) -> np.ndarray:
        """Hash the text of each token, ignoring ASCII case."""
        lowercased = Characters(self.characters.codes | 32, self.characters.bounds)
        return lowercased.words_at(self.starts[tokens], self.stops[tokens]).hashes


def _character_class(alphabet: np.ndarray) -> np.ndarray:
    is_digit = (alphabet >= "0") & (alphabet <= "9")
    conditions = [np.strings.isspace(alphabet), np.strings.isalpha(alphabet), is_digit]
    return np.select(conditions, [_SPACE, _LETTERS, _DIGITS], _MARK).astype(np.uint8)


def _in_word_list(hashes: np.ndarray, word_list: Sequence[str]) -> np.ndarray:
    return np.isin(hashes, Characters.of(word_list).spaced_words().hashes)


def _combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    combined = first.astype(np.uint64)
    for values in others:
        combined = combined * np.uint64(0x100000001B3) + np.asarray(values).astype(
            np.uint64
        )
    return mix64(combined)
