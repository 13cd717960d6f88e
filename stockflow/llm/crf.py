"""Semi-Markov conditional random fields (Sarawagi and Cohen, 2004).

A labelling splits a sequence into labelled segments. Its score is the sum of the segments' feature
weights and the label transition weights. Label 0 is restricted to segments of length 1. When all
candidate segments have length 1, this reduces to the linear-chain CRF of Lafferty et al. (2001).

Sequences are processed in batches: loops iterate over positions and NumPy vectorizes over sequences.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_IMPOSSIBLE_SCORE = -1e9


@dataclass(frozen=True)
class Lattice:
    """Candidate segments of concatenated sequences, including every segment of length 1.

    Sequence ``i`` spans positions ``bounds[i]:bounds[i + 1]``. Each segment has a last position,
    a length and a row of feature IDs.
    """

    bounds: np.ndarray
    lasts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def chain(cls, bounds: np.ndarray, features: np.ndarray) -> Lattice:
        return cls(
            bounds, np.arange(len(features)), np.ones(len(features), int), features
        )

    @property
    def finals(self) -> np.ndarray:
        """The last position of each non-empty sequence."""
        return self.bounds[1:][np.diff(self.bounds) > 0] - 1

    def steps(self) -> list[np.ndarray]:
        """Group positions by time step: every sequence's first position, then second, and so on."""
        sizes = np.diff(self.bounds)
        longest_first = np.argsort(-sizes)
        starts = self.bounds[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        return [starts[:count] + step for step, count in enumerate(active_counts)]


@dataclass(frozen=True)
class ConditionalRandomField:
    """Weights by feature and label, and a transition matrix whose last row is the start state."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        features: int,
        labels: int,
        epochs: int = 4,
        learning_rate: float = 0.15,
        decay: float = 0.01,
    ) -> ConditionalRandomField:
        """Maximise the conditional likelihood using Adam, with an L2 penalty of ``decay``.

        Each batch includes the gold label of every segment, or -1 for segments outside the gold
        segmentation. With no batches all weights are 0, so every position decodes to label 0.
        """
        params, first_moment, second_moment = np.zeros(
            (3, features + labels + 1, labels)
        )
        reindexed_batches = [
            (*_reindex_features(lattice), gold_labels)
            for lattice, gold_labels in batches
        ] * epochs
        for iteration, (feature_ids, lattice, gold_labels) in enumerate(
            reindexed_batches
        ):
            rows = np.append(feature_ids, np.arange(features, len(params)))
            grad = np.vstack(
                cls(params[feature_ids], params[features:]).gradient(
                    lattice, gold_labels
                )
            )
            grad += decay * params[rows]
            first_moment[rows] += 0.3 * (grad - first_moment[rows])
            second_moment[rows] += 0.1 * (grad**2 - second_moment[rows])
            step_size = learning_rate * (1 - iteration / len(reindexed_batches))
            params[rows] -= (
                step_size * first_moment[rows] / np.sqrt(second_moment[rows] + 0.01)
            )
        return cls(params[:features].copy(), params[features:].copy())

    def decode(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, length and label of each segment on the Viterbi path.

        Ties are broken from the end backward, by lowest label and then by shortest segment.
        """
        scores = self._scores(lattice)
        start_scores, end_scores = np.zeros((2, len(scores), scores.shape[2]))
        prev_labels, start_offsets = np.zeros((2, *start_scores.shape), np.int16)
        for step, positions in enumerate(lattice.steps()):
            if step:
                transition_scores = (
                    end_scores[positions - 1, :, None] + self.transitions[:-1]
                )
                start_scores[positions], prev_labels[positions] = transition_scores.max(
                    1
                ), transition_scores.argmax(1)
            else:
                start_scores[positions], prev_labels[positions] = (
                    self.transitions[-1],
                    -1,
                )
            _, path_scores = _score_segments_ending_at(
                positions, step, start_scores, scores
            )
            end_scores[positions], start_offsets[positions] = path_scores.max(
                1
            ), path_scores.argmax(1)

        lengths, labels = np.zeros((2, len(scores)), int)
        last = lattice.finals
        label = end_scores[last].argmax(1)
        while len(last):
            first = last - start_offsets[last, label]
            lengths[first], labels[first] = last - first + 1, label
            label = prev_labels[first, label]
            last = first[label >= 0] - 1
            label = label[label >= 0]
        starts = np.flatnonzero(lengths)
        return starts, lengths[starts], labels[starts]

    def gradient(
        self, lattice: Lattice, gold_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        segment_grad, transition_grad = self._expectations(lattice)
        gold_segments = np.flatnonzero(gold_labels >= 0)
        gold_segments = gold_segments[np.argsort(lattice.lasts[gold_segments])]
        segment_grad[gold_segments, gold_labels[gold_segments]] -= 1
        is_sequence_start = np.isin(
            lattice.lasts[gold_segments] - lattice.lengths[gold_segments] + 1,
            lattice.bounds,
        )
        prev_labels = np.where(
            is_sequence_start, -1, np.roll(gold_labels[gold_segments], 1)
        )
        np.subtract.at(transition_grad, (prev_labels, gold_labels[gold_segments]), 1)
        feature_ids = lattice.features.ravel()
        features_per_segment = lattice.features.shape[1]
        weight_grads = [
            np.bincount(
                feature_ids,
                np.repeat(label_grad, features_per_segment),
                len(self.weights),
            )
            for label_grad in segment_grad.T
        ]
        return np.column_stack(weight_grads).astype(float), transition_grad

    def _expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute labelled segment marginals and expected transition counts by forward-backward."""
        scores = self._scores(lattice)
        steps = list(enumerate(lattice.steps()))
        start_scores, end_scores, start_probs, end_probs = np.zeros(
            (4, len(scores), scores.shape[2])
        )
        transitions = self.transitions[:-1]
        for step, positions in steps:
            incoming = (
                _log_sum_exp(end_scores[positions - 1, :, None] + transitions)
                if step
                else self.transitions[-1]
            )
            start_scores[positions] = incoming
            end_scores[positions] = _log_sum_exp(
                _score_segments_ending_at(positions, step, start_scores, scores)[1]
            )

        marginals = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        final_scores = end_scores[lattice.finals]
        end_probs[lattice.finals] = np.exp(
            final_scores - _log_sum_exp(final_scores)[:, None]
        )
        for step, positions in reversed(steps):
            starts, path_scores = _score_segments_ending_at(
                positions, step, start_scores, scores
            )
            segment_probs = (
                np.exp(path_scores - end_scores[positions, None])
                * end_probs[positions, None]
            )
            marginals[positions, : starts.shape[1]] = segment_probs
            start_probs[starts] += segment_probs
            if step:
                prev_label_probs = np.exp(
                    end_scores[positions - 1, :, None]
                    + transitions
                    - start_scores[positions, None]
                )
                pair_probs = prev_label_probs * start_probs[positions, None]
                end_probs[positions - 1] = pair_probs.sum(2)
                transition_counts[:-1] += pair_probs.sum(0)
            else:
                transition_counts[-1] = start_probs[positions].sum(0)
        return marginals[lattice.lasts, lattice.lengths - 1], transition_counts

    def _scores(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by last position, length - 1 and label."""
        shape = (
            lattice.bounds[-1],
            lattice.lengths.max(initial=1),
            self.weights.shape[1],
        )
        scores = np.full(shape, _IMPOSSIBLE_SCORE)
        segment_scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in lattice.features.T
        )
        scores[lattice.lasts, lattice.lengths - 1] = segment_scores
        scores[:, 1:, 0] = _IMPOSSIBLE_SCORE
        return scores


def binned_features(
    measures: Sequence[tuple[np.ndarray, Sequence[float]]],
) -> np.ndarray:
    """Bin each measure's values by its edges, returning one column of feature IDs per measure."""
    columns, offset = [], 0
    for values, edges in measures:
        columns.append(offset + np.searchsorted(edges, values, "right"))
        offset += len(edges) + 1
    return np.column_stack(columns)


def _score_segments_ending_at(
    positions: np.ndarray, step: int, start_scores: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and per-label path scores of all segments ending at ``positions``."""
    max_length = min(step + 1, scores.shape[1])
    starts = positions[:, None] - np.arange(max_length)
    return starts, start_scores[starts] + scores[positions, :max_length]


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    max_scores = scores.max(1)
    return max_scores + np.log(np.exp(scores - max_scores[:, None]).sum(1))


def _reindex_features(lattice: Lattice) -> tuple[np.ndarray, Lattice]:
    """Return the feature IDs a batch uses, and its lattice reindexed to only those features."""
    used_ids, local_ids = np.unique(lattice.features, return_inverse=True)
    return used_ids, Lattice(lattice.bounds, lattice.lasts, lattice.lengths, local_ids)
