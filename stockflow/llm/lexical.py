"""Vectorized character and word arrays for batches of texts, avoiding Python loops in tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stockflow.llm.arrays import mix64, offsets, concat_ranges, sequence_hashes

LINE_FEED = ord("\n")


@dataclass(frozen=True)
class Characters:
    """Code points of texts, each followed by a line feed. Text ``i`` starts at ``bounds[i]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(codes, offsets([len(text) + 1 for text in texts]))

    def classify(
        self,
        func: Callable[[np.ndarray], np.ndarray],
        indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Apply a function such as ``np.strings.isalpha`` to the characters via a lookup table."""
        codes = self.codes[indices]
        alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32)
        return func(alphabet.view("U1")).take(codes)

    def spaced_words(self) -> Words:
        """Tokenize on ASCII whitespace."""
        codes = self.codes
        return self.runs((codes != 32) & ((codes < 9) | (codes > 13)))

    def plain_words(self) -> Words:
        """Tokenize into runs of alphanumeric characters."""
        return self.runs(self.classify(np.strings.isalnum))

    def runs(self, mask: np.ndarray) -> Words:
        """Return the runs of characters where ``mask`` is true. It must be false at line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.words_at(edges[::2], edges[1::2])

    def words_at(self, starts: np.ndarray, stops: np.ndarray) -> Words:
        return Words(self.codes, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Non-empty spans of code points. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, from its code points and a pseudo-random weight per position."""
        positions = concat_ranges(0, self.lengths)
        weighted = mix64(np.arange(self.lengths.max(initial=0))).take(positions)
        positions += np.repeat(self.starts, self.lengths)
        weighted *= self.codes.take(positions) + 1
        return mix64(np.add.reduceat(weighted, offsets(self.lengths)[:-1]))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the shingle count per text.

        A shorter text has one shingle of all its words, and a text without words has none.
        """
        widths = np.minimum(self.counts, size)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            sequence_hashes(self.hashes, starts, starts + np.repeat(widths, counts)),
            counts,
        )
