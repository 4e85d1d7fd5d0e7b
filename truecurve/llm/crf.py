"""A linear-chain conditional random field (CRF) over batches of sequences (Lafferty et al., 2001).

Sequences are stored in step-major order, longest first, so that each step of forward-backward or
Viterbi is one vectorized numpy operation over all active sequences.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from truecurve.llm.arrays import lengths_to_offsets


class StepMajorLayout:
    """Step-major (time-major) layout for concatenated, non-empty sequences of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        )
        starts = lengths_to_offsets(batch_sizes)
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence = longest_first[np.arange(starts[-1]) - starts[step]]
        self.tokens = lengths_to_offsets(lengths)[sequence] + step
        self.slices = [slice(*bounds) for bounds in pairwise(starts.tolist())]

    def pairs(self) -> Iterator[tuple[slice, slice]]:
        """Yield (previous, current) step slices, covering the sequences active in both steps."""
        for prev, curr in pairwise(self.slices):
            yield slice(prev.start, prev.start + curr.stop - curr.start), curr


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label sequences from one row of label scores per token."""
    layout = StepMajorLayout(lengths)
    path_scores = np.ascontiguousarray(scores[layout.tokens].T)
    for prev, curr in layout.pairs():
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    labels = np.empty(len(scores), np.int64)
    next_labels = np.empty(0, np.int64)
    for curr in reversed(layout.slices):
        step_scores = path_scores[:, curr]
        step_scores[:, : len(next_labels)] += transitions[:, next_labels]
        labels[layout.tokens[curr]] = next_labels = step_scores.argmax(axis=0)
    return labels


def marginals(
    scores: np.ndarray, transitions: np.ndarray, layout: StepMajorLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label probabilities in step-major order, and expected transition counts."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    forward /= forward.sum(axis=1, keepdims=True)
    for prev, curr in layout.pairs():
        forward[curr] = forward[prev] @ exp_trans * potentials[curr]
        scale = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= scale
        potentials[curr] /= scale
    transition_counts = np.zeros_like(exp_trans)
    for prev, curr in reversed(list(layout.pairs())):
        message = potentials[curr] * backward[curr]
        backward[prev] = message @ exp_trans.T
        transition_counts += forward[prev].T @ message
    return forward * backward, transition_counts * exp_trans


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 60,
    l2_penalty: float = 0.05,
    learning_rate: float = 0.6,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights, of ``shape`` (features, labels), and the transition scores.

    ``features`` has one row of feature indices per token. Training maximizes the L2-regularized
    log-likelihood with full-batch AdaGrad.
    """
    layout = StepMajorLayout(lengths)
    features, labels = features[layout.tokens], labels[layout.tokens]
    one_hot = np.eye(shape[1])[labels]
    observed_counts = sum(
        (one_hot[prev].T @ one_hot[curr] for prev, curr in layout.pairs()), 0.0
    )
    feature_order = np.argsort(features.ravel(), kind="stable")
    feature_ids, starts = np.unique(features.ravel()[feature_order], return_index=True)
    token_idx = feature_order // features.shape[1]

    parameters = np.zeros((sum(shape), shape[1]))
    weights = parameters[: shape[0]]
    transitions = parameters[shape[0] :]
    squared_grad_sum = np.ones_like(parameters)
    for _ in range(epochs):
        scores = sum(weights[feature_column] for feature_column in features.T)
        probabilities, expected_counts = marginals(scores, transitions, layout)
        gradient = -l2_penalty * parameters
        errors = np.ascontiguousarray((one_hot - probabilities).T, np.float32)
        gradient[feature_ids] += np.add.reduceat(
            errors.take(token_idx, axis=1), starts, axis=1
        ).T
        gradient[shape[0] :] += observed_counts - expected_counts
        squared_grad_sum += gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights.astype(np.float32), transitions.astype(np.float32)
