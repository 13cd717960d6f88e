"""Test the conditional random field against brute-force enumeration of all labellings."""

from itertools import pairwise

import numpy as np
import pytest

from stockflow.llm.crf import Lattice, ConditionalRandomField

FEATURES, LABELS = 12, 3


def generate_random_case(seed, longest):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 4, 4, 5, 10])
    segments = [
        (last, length)
        for start, stop in pairwise(bounds)
        for last in range(start, stop)
        for length in range(1, min(longest, last - start + 1) + 1)
        if length == 1 or rng.random() < 0.7
    ]
    last_indices, lengths = np.array(segments).T
    lattice = Lattice(
        bounds,
        last_indices,
        lengths,
        rng.integers(FEATURES, size=(len(last_indices), 3)),
    )
    weights = rng.normal(size=(FEATURES, LABELS)), rng.normal(size=(LABELS + 1, LABELS))
    return lattice, ConditionalRandomField(*weights)


def enumerate_labellings(lattice, crf, start, stop, prev_label=-1):
    """Yield ``(score, [(segment, label), ...])`` for every labelling of one sequence."""
    if start == stop:
        yield 0.0, []
        return
    for segment in np.flatnonzero(lattice.lasts - lattice.lengths + 1 == start):
        for label in range(int(lattice.lengths[segment] > 1), LABELS):
            segment_score = crf.weights[lattice.features[segment], label].sum()
            segment_score += crf.transitions[prev_label, label]
            for score, rest in enumerate_labellings(
                lattice, crf, lattice.lasts[segment] + 1, stop, label
            ):
                yield segment_score + score, [(segment, label), *rest]


def enumerate_labellings_by_sequence(lattice, crf):
    return [
        [*enumerate_labellings(lattice, crf, *span)]
        for span in pairwise(lattice.bounds)
    ]


@pytest.mark.parametrize("longest", [1, 3])
@pytest.mark.parametrize("seed", range(8))
def test_viterbi_finds_the_best_labelling(seed, longest):
    lattice, crf = generate_random_case(seed, longest)
    best_path = [
        step
        for labellings in enumerate_labellings_by_sequence(lattice, crf)
        for step in max(labellings)[1]
    ]
    expected = [
        (lattice.lasts[s] - lattice.lengths[s] + 1, lattice.lengths[s], y)
        for s, y in best_path
    ]
    assert [*zip(*crf.decode(lattice))] == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_gradient_matches_finite_differences(longest):
    lattice, crf = generate_random_case(0, longest)
    true_labels = np.full(len(lattice.lasts), -1)
    for labellings in enumerate_labellings_by_sequence(lattice, crf):
        for segment, label in labellings[-1][1]:
            true_labels[segment] = label

    def compute_loss():
        sequence_scores = (
            [score for score, _ in labellings]
            for labellings in enumerate_labellings_by_sequence(lattice, crf)
        )
        return sum(
            np.logaddexp.reduce(scores) - scores[-1] for scores in sequence_scores
        )

    for params, gradients in zip(
        (crf.weights, crf.transitions), crf.gradient(lattice, true_labels)
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_training_learns_label_transitions():
    features = np.array([[0], [2], [2], [1], [2], [2]] * 20)
    lattice = Lattice.chain(np.arange(0, 121, 6), features)
    labels = np.array([0, 0, 0, 1, 1, 1] * 20)
    crf = ConditionalRandomField.fit(
        [(lattice, labels)], features=3, labels=2, epochs=60
    )
    assert crf.decode(lattice)[2].tolist() == labels.tolist()


def test_tie_break_prefers_smaller_label_and_shorter_segment():
    lattice, crf = generate_random_case(0, longest=3)
    tied_crf = ConditionalRandomField(crf.weights * 0 + [-1, 0, 0], crf.transitions * 0)
    _, lengths, labels = tied_crf.decode(lattice)
    assert lengths.tolist() == labels.tolist() == [1] * 10
