"""A linear-chain conditional random field (CRF) with binary labels.

The emission score at a position is the sum of its feature weights for label 1, and zero for label 0. The
transition score depends on both labels and on the type of boundary ("joint") between the two positions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class LabelledSequence(NamedTuple):
    """A labelled training sequence.

    ``joints`` holds the boundary type before each position, and ``before`` is the label preceding the sequence.
    """

    features: Sequence[Sequence[str]]
    joints: Sequence[int]
    labels: Sequence[int]
    before: int = 0


class ChainCrf(NamedTuple):
    """CRF parameters: feature ``weights``, and ``transitions`` indexed by boundary type, previous and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], joints: Sequence[int]
    ) -> list[int]:
        """Return the most likely labels by Viterbi decoding, assuming a preceding label of 0. Ties resolve to 0."""
        scores, backpointers = (0.0, -np.inf), []
        for names, joint in zip(features, joints):
            from_0, from_1 = self.transitions[joint]
            to_0 = (scores[0] + from_0[0], scores[1] + from_1[0])
            to_1 = (scores[0] + from_0[1], scores[1] + from_1[1])
            backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
            scores = (
                max(to_0),
                max(to_1) + sum([self.weights.get(name, 0.0) for name in names]),
            )
        label, labels = int(scores[1] > scores[0]), []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def pair_marginals(log_potentials: np.ndarray, start_labels: np.ndarray) -> np.ndarray:
    """Compute the marginal probability of each pair of adjacent labels with the forward-backward algorithm.

    Both ``log_potentials`` and the result are indexed by position, previous label, current label and sequence.
    """
    potentials = (
        np.exp(log_potentials - log_potentials.max(axis=(1, 2), keepdims=True)) + 1e-100
    )
    forward = np.zeros((len(potentials) + 1, 2, len(start_labels)))
    backward = np.ones_like(forward)
    forward[0, start_labels, np.arange(len(start_labels))] = 1
    for position, potential in enumerate(potentials):
        alpha = (forward[position, :, None] * potential).sum(axis=0)
        forward[position + 1] = alpha / alpha.sum(axis=0)
    for position in reversed(range(len(potentials))):
        beta = (potentials[position] * backward[position + 1]).sum(axis=1)
        backward[position] = beta / beta.sum(axis=0)
    pair_scores = forward[:-1, :, None] * potentials * backward[1:, None]
    return pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)


def fit_crf(
    sequences: Sequence[LabelledSequence],
    n_joints: int,
    l2: float = 1.0,
    epochs: int = 120,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log likelihood with full-batch Adam."""
    names = sorted(
        {name for seq in sequences for features in seq.features for name in features}
    )
    name_to_id = {name: i for i, name in enumerate(names)}
    feature_rows = [features for seq in sequences for features in seq.features]
    feature_ids = np.array(
        [name_to_id[name] for features in feature_rows for name in features], int
    )
    row_ids = np.repeat(
        np.arange(len(feature_rows)), [len(features) for features in feature_rows]
    )
    seq_ids, positions, joints, prev_labels, labels = (
        np.array(
            [
                (seq_id, position, *transition)
                for seq_id, seq in enumerate(sequences)
                for position, transition in enumerate(
                    zip(seq.joints, [seq.before, *seq.labels], seq.labels)
                )
            ],
            int,
        )
        .reshape(-1, 5)
        .T
    )
    start_labels = np.array([seq.before for seq in sequences], int)
    observed = np.eye(4)[2 * prev_labels + labels].reshape(-1, 2, 2)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[: len(names)]
        transitions = parameters[len(names) :].reshape(n_joints, 2, 2)
        log_potentials = np.zeros((positions.max(initial=0) + 1, 2, 2, len(sequences)))
        log_potentials[positions, :, :, seq_ids] = transitions[joints]
        log_potentials[positions, :, 1, seq_ids] += np.bincount(
            row_ids, weights[feature_ids], len(feature_rows)
        )[:, None]
        residuals = (
            observed
            - pair_marginals(log_potentials, start_labels)[positions, :, :, seq_ids]
        )
        weight_grad = np.bincount(
            feature_ids, residuals[:, :, 1].sum(axis=1)[row_ids], len(names)
        )
        transition_grad = np.eye(n_joints)[joints].T @ residuals.reshape(-1, 4)
        return np.concatenate([weight_grad, transition_grad.ravel()]) - l2 * parameters

    parameters, first_moment, second_moment = np.zeros((3, len(names) + 4 * n_joints))
    for epoch in range(1, epochs + 1):
        gradient = compute_gradient(parameters)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        lr = 0.3 * (1 - epoch / (epochs + 1))
        parameters += (
            lr
            * first_moment
            / (1 - 0.8**epoch)
            / (np.sqrt(second_moment / (1 - 0.9**epoch)) + 1e-8)
        )
    return ChainCrf(
        dict(zip(names, parameters.tolist())),
        parameters[len(names) :].reshape(n_joints, 2, 2).tolist(),
    )
