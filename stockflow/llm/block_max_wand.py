"""An inverted index with fixed-threshold block-max WAND search (Ding and Suel, 2011).

Blocks are entry id ranges aligned across all posting lists (Dimopoulos et al., 2013). This allows
block maxima to be summed for many queries at once, so cursors scan only the few blocks whose upper
bound reaches the threshold. Results are identical to exhaustive scoring.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from stockflow.llm.arrays import (
    find,
    concat_ranges,
    run_start_mask,
    slices_by_size,
    sums,
)

BLOCK_ENTRIES = 4
# Fraction of the threshold that an entry's most frequent terms may contribute without a lookup.
_MINOR_SHARE = 0.3
_ROUNDING_TOLERANCE = 1e-9
_CELLS_AT_ONCE = 1 << 17


@dataclass(slots=True)
class _PostingCursor:
    """A term's remaining postings in a block, with an upper bound on their impact."""

    entries: list[int]
    impacts: list[float]
    bound: float

    def skip_to(self, entry: int) -> None:
        num_skipped = bisect_left(self.entries, entry)
        del self.entries[:num_skipped], self.impacts[:num_skipped]


class BlockMaxIndex:
    """An index of ``(term, entry, impact)`` postings, scored by summing query term impacts."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self.terms, term_ids, frequency = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        order = np.lexsort((entries, term_ids))
        term_ids = term_ids[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        blocks = self._entries // BLOCK_ENTRIES
        self._blocks = blocks.max(initial=0) + 1

        # A cell is the segment of a posting list within a single block.
        cell_starts = np.flatnonzero(run_start_mask(term_ids, blocks))
        self._cells = (term_ids * self._blocks + blocks)[cell_starts]
        self._cell_bounds = np.append(cell_starts, len(blocks))
        self._cell_maxima = np.maximum.reduceat(self._impacts, cell_starts)

        # Long, low-impact posting lists cannot reach the threshold alone. Precompute their
        # contribution to each block's upper bound and add only the other postings at query time.
        minor_impacts = self._minor_impacts(frequency[term_ids])
        minor_by_entry = np.bincount(
            self._entries, minor_impacts, self._blocks * BLOCK_ENTRIES
        )
        self._credit = minor_by_entry.reshape(-1, BLOCK_ENTRIES).max(1)
        maxima = np.maximum.reduceat(self._impacts - minor_impacts, cell_starts)
        major_starts = cell_starts[maxima > 0]
        self._major_blocks = blocks[major_starts]
        self._major_maxima = maxima[maxima > 0]
        self._major_bounds = np.searchsorted(
            term_ids[major_starts], np.arange(len(self.terms) + 1)
        )

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` whose score reaches the threshold.

        The input must be distinct (query, index into ``self.terms``) pairs, sorted by query.
        """
        for query, block in self._promising_blocks(queries, term_ids):
            start, stop = np.searchsorted(queries, (query, query + 1))
            for entry, score in self._wand(self._cursors(term_ids[start:stop], block)):
                yield query, entry, score

    def score(self, term_ids: np.ndarray, entry: int) -> float:
        """Score one entry against a query's distinct terms, ignoring the threshold."""
        cursors = self._cursors(term_ids, entry // BLOCK_ENTRIES)
        return sum(
            c.impacts[c.entries.index(entry)] for c in cursors if entry in c.entries
        )

    def _minor_impacts(self, frequency: np.ndarray) -> np.ndarray:
        """Return impacts for each entry's most frequent terms, up to ``_MINOR_SHARE``, else 0."""
        order = np.lexsort((-frequency, self._entries))
        impacts = self._impacts[order]
        cumsum = np.cumsum(impacts)
        is_entry_start = run_start_mask(self._entries[order])
        entry_cumsum = (
            cumsum - (cumsum - impacts)[is_entry_start][np.cumsum(is_entry_start) - 1]
        )
        minor_impacts = np.zeros(len(order))
        minor_impacts[order] = np.where(
            entry_cumsum < _MINOR_SHARE * self._threshold, impacts, 0
        )
        return minor_impacts

    def _promising_blocks(
        self, queries: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``(query, block)`` pairs whose upper bound reaches the threshold.

        Block maxima are summed in batches of whole queries, limited by cell count.
        """
        sizes = self._major_bounds[term_ids + 1] - self._major_bounds[term_ids]
        query_bounds = np.append(np.flatnonzero(run_start_mask(queries)), len(queries))
        for batch in slices_by_size(sums(sizes, query_bounds), _CELLS_AT_ONCE):
            rows = slice(query_bounds[batch.start], query_bounds[batch.stop])
            cells = concat_ranges(self._major_bounds[term_ids[rows]], sizes[rows])
            pairs = (
                np.repeat(queries[rows] * self._blocks, sizes[rows])
                + self._major_blocks[cells]
            )
            pairs, pair_indices = np.unique(pairs, return_inverse=True)
            query, block = np.divmod(pairs, self._blocks)
            upper_bounds = (
                np.bincount(pair_indices, self._major_maxima[cells])
                + self._credit[block]
            )
            is_candidate = upper_bounds >= self._threshold
            yield from zip(query[is_candidate].tolist(), block[is_candidate].tolist())

    def _cursors(self, term_ids: np.ndarray, block: int) -> list[_PostingCursor]:
        cells = find(self._cells, term_ids * self._blocks + block)
        cells = cells[cells >= 0]
        starts = self._cell_bounds[cells].tolist()
        stops = self._cell_bounds[cells + 1].tolist()
        return [
            _PostingCursor(
                self._entries[start:stop].tolist(),
                self._impacts[start:stop].tolist(),
                bound,
            )
            for start, stop, bound in zip(
                starts, stops, self._cell_maxima[cells].tolist()
            )
        ]

    def _wand(self, cursors: list[_PostingCursor]) -> Iterator[tuple[int, float]]:
        """Run WAND, skipping to the pivot: the first entry whose bound reaches the threshold."""
        while cursors := sorted(
            (c for c in cursors if c.entries), key=lambda c: c.entries[0]
        ):
            pivot_index = bisect_left(
                list(accumulate(c.bound for c in cursors)), self._threshold
            )
            if pivot_index == len(cursors):
                return
            target = pivot = cursors[pivot_index].entries[0]
            if cursors[0].entries[0] == pivot:
                score = sum(
                    cursor.impacts[0]
                    for cursor in cursors
                    if cursor.entries[0] == pivot
                )
                if score >= self._threshold:
                    yield pivot, score
                target += 1
            for cursor in cursors:
                cursor.skip_to(target)
