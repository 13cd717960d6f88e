"""Executor-side logic for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree, a text has a path of ``DEPTH`` labels packed into 64 bits, where each label is one
byte of a MinHash value. The sorted paths form a trie: a node is a run of paths with a common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stockflow.llm.arrays import (
    distinct,
    mix64,
    offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slices_by_size,
    sums,
)
from stockflow.llm.lexical import Characters

DEPTH = 8
LABEL_BITS = 8
_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class LshForest:
    """Links texts whose word shingles have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 1 <= self.trees <= 64
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "Need a threshold in (0, 1], 1 to 64 trees and a word per shingle"
            )
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError("These trees cannot reach that recall at that threshold")

    @property
    def floor(self) -> int:
        """The greatest depth that meets the target recall for pairs exactly at the threshold."""
        depths = range(DEPTH, 0, -1)
        return next(
            depth
            for depth in depths
            if self.chance(self.threshold, depth) >= self.recall
        )

    def chance(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts collide at ``depth`` in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = Characters.of([text.lower() for text in texts]).spaced_words()
        return words.shingles(self.shingle_words)

    def sign(self, texts: list[str]) -> dict[str, np.ndarray | list[np.ndarray]]:
        """Compute each text's shingle count and MinHash signature (one path per tree)."""
        hashes, counts = self.shingles(texts)
        values = hashes.astype(np.uint32)
        starts = offsets(counts)[:-1][counts > 0]
        multipliers = mix64(np.arange(self.trees * DEPTH)).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        labels = np.zeros((len(texts), self.trees * DEPTH), np.uint8)
        labels[counts > 0] = mix64(np.column_stack(min_hashes)).astype(np.uint8)
        return {"shingles": counts, "paths": list(labels.view(">i8").astype(np.int64))}

    def link(self, members: pa.Table, depth: int) -> pa.RecordBatch:
        """Verify candidate pairs whose longest common prefix has exactly ``depth`` labels.

        ``members`` must contain complete tiles. Pairs never leave the task: for each linked member,
        the result holds the number of rows it is linked to and a representative of its connected
        component. Members of the same ``clique`` are not compared.
        """
        text_ids = members["text_no"].to_numpy()
        copies = members["copies"].to_numpy()
        link_counts = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        shingle_sets = None
        for left, right in self._candidates(members, depth):
            shingle_sets = shingle_sets or ShingleSets(
                *self.shingles(members["text"].to_pylist())
            )
            similarity = shingle_sets.similarity(left, right)
            is_match = similarity >= self.threshold
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            _union_components(roots, left, right)
        columns = {
            "text_no": text_ids,
            "connected_to": text_ids[roots],
            "links": link_counts,
        }
        return pa.record_batch(columns).filter(link_counts > 0)

    def _candidates(
        self, members: pa.Table, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of member pairs that share a node at ``depth`` but none of its children.

        A pair may collide in many trees and tiles. It is assigned to the tree with its longest
        common prefix, so it is verified only once overall, without shuffling pairs.
        """
        paths = members["paths"].combine_chunks().flatten().to_numpy()
        paths = paths.view(np.uint64).reshape(-1, self.trees)
        sides = members["side"].to_numpy()
        tree_masks = members["trees"].to_numpy()
        cliques = members["clique"].to_numpy()
        member, tree = np.nonzero(tree_masks[:, None] >> np.arange(self.trees) & 1)
        tile, path = members["tile"].to_numpy()[member], paths[member, tree]
        order = np.lexsort((path, tree, tile))
        member, tree, tile, path = member[order], tree[order], tile[order], path[order]

        def find_node_ends(level: int) -> np.ndarray:
            if level > DEPTH:
                return np.arange(len(path)) + 1
            is_node_start = run_start_mask(
                tile, tree, path >> LABEL_BITS * (DEPTH - level)
            )
            return np.append(np.flatnonzero(is_node_start), len(path))[
                np.cumsum(is_node_start)
            ]

        child_ends = find_node_ends(depth + 1)
        pair_counts = find_node_ends(depth) - child_ends
        by_member = np.argsort(member, kind="stable")
        for batch in slices_by_size(pair_counts[by_member], _PAIRS_PER_BATCH):
            indices = by_member[batch]
            left_idx = np.repeat(indices, pair_counts[indices])
            left = member[left_idx]
            right = member[concat_ranges(child_ends[indices], pair_counts[indices])]
            is_eligible = (sides[left] + sides[right] == 0) & (
                cliques[left] != cliques[right]
            )
            left_idx = left_idx[is_eligible]
            left = left[is_eligible]
            right = right[is_eligible]
            is_assigned_tree = (paths[left] ^ paths[right]).argmin(1) == tree[left_idx]
            if is_assigned_tree.any():
                yield left[is_assigned_tree], right[is_assigned_tree]


class ShingleSets:
    """Distinct shingles per text, dictionary-encoded so that a set fits in a boolean mask."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        encoded = pa.array(hashes).dictionary_encode()
        entries = distinct(parent_indices(counts) << 32 | encoded.indices.to_numpy())
        self._shingles = entries & 0xFFFFFFFF
        self._sizes = np.bincount(entries >> 32, minlength=len(counts))
        self._bounds = offsets(self._sizes)
        self._flags = np.zeros(len(encoded.dictionary), bool)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair. Pairs must be grouped by ``left``."""
        group_starts = np.flatnonzero(run_start_mask(left))
        overlap_chunks = []
        for text_idx, candidates in zip(
            left[group_starts], np.split(right, group_starts[1:])
        ):
            left_shingles = self._shingles[
                self._bounds[text_idx] : self._bounds[text_idx + 1]
            ]
            sizes = self._sizes[candidates]
            self._flags[left_shingles] = True
            hits = self._flags.take(
                self._shingles.take(concat_ranges(self._bounds[candidates], sizes))
            )
            self._flags[left_shingles] = False
            overlap_chunks.append(
                np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
            )
        overlap = np.concatenate(overlap_chunks)
        return overlap / (self._sizes[left] + self._sizes[right] - overlap)

    def assured_similarity(self, reference_indices: np.ndarray) -> np.ndarray:
        """Return per-text bounds such that a pair's similarity is at least the lower of its two.

        Each text is compared with a pivot set: the shingles found in a majority of the reference
        texts (see ``cliques``).
        """
        reference_shingles = self._shingles[
            concat_ranges(
                self._bounds[reference_indices], self._sizes[reference_indices]
            )
        ]
        pivot = 2 * np.bincount(reference_shingles, minlength=len(self._flags)) > len(
            reference_indices
        )
        pivot_size = pivot.sum()
        overlap = sums(pivot[self._shingles], self._bounds)
        return (pivot_size - 2 * (pivot_size - overlap)) / (
            pivot_size + 2 * (self._sizes - overlap)
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``roots`` in place so each member points to the lowest index in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
