"""A linear-chain conditional random field over numeric features, in NumPy.

``fit`` learns by full-batch gradient steps on padded sequences;
``viterbi`` labels any number of sequences of any length together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray  # (features, labels)
    transitions: np.ndarray  # (label before, label)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_labels: int,
    steps: int = 200, rate: float = 0.1, penalty: float = 1e-3,
) -> ChainModel:
    """Learn from labelled sequences; sequence ``i`` is rows ``offsets[i]`` to ``offsets[i + 1]``.

    Without any sequence, all weights are zero.
    """
    lengths = np.diff(offsets)
    starts, lengths = offsets[:-1][lengths > 0], lengths[lengths > 0]
    weights = np.zeros((features.shape[1], n_labels))
    transitions = np.zeros((n_labels, n_labels))
    if not len(lengths):
        return ChainModel(weights, transitions)
    place = np.arange(lengths.max())
    real = place[None, :] < lengths[:, None]
    rows = np.where(real, starts[:, None] + place[None, :], 0)
    x = features[rows] * real[:, :, None]
    truth = np.eye(n_labels)[labels[rows]] * real[:, :, None]
    pairs = np.einsum("sta,stb->ab", truth[:, :-1], truth[:, 1:])
    moments = [np.zeros_like(weights), np.zeros_like(transitions)], [np.zeros_like(weights), np.zeros_like(transitions)]
    total = real.sum()
    for step in range(1, steps + 1):
        scores = x @ weights
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in place[1:]:
            moved = _log_sum(forward[:, t - 1, :, None] + transitions, 1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], moved, forward[:, t - 1])
        for t in place[:-1][::-1]:
            moved = _log_sum(transitions + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], moved, 0)
        norm = _log_sum(forward[:, -1], 1)[:, None, None]
        single = np.exp(forward + backward - norm) * real[:, :, None]
        joint = np.exp(
            forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None, :] - norm[..., None]
        ) * real[:, 1:, None, None]
        slopes = (
            np.einsum("stf,stl->fl", x, truth - single) / total - penalty * weights,
            (pairs - joint.sum(axis=(0, 1))) / total - penalty * transitions,
        )
        for value, slope, mean, square in zip((weights, transitions), slopes, *moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainModel(weights, transitions)


def viterbi(model: ChainModel, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The likeliest label of every row; the sequences advance side by side, longest first."""
    emission = (features @ model.weights.astype(np.float32)).astype(np.float32)
    n_labels = emission.shape[1]
    transitions = model.transitions.astype(np.float32)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    labels = np.zeros(len(emission), dtype=np.int8)
    if not len(order):
        return labels
    starts, lengths = offsets[:-1][order], lengths[order]
    open_at = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sequences longer than t
    came_from = np.zeros((len(emission), n_labels), dtype=np.int8)
    score = emission[starts]
    for t in range(1, lengths[0]):
        n, rows = open_at[t], starts[: open_at[t]] + t
        before = score[:n].copy()
        for label in range(n_labels):
            best, source = before[:, 0] + transitions[0, label], np.zeros(n, dtype=np.int8)
            for other in range(1, n_labels):
                value = before[:, other] + transitions[other, label]
                better = value > best
                best = np.where(better, value, best)
                source[better] = other
            score[:n, label] = best + emission[rows, label]
            came_from[rows, label] = source
    current = score.argmax(axis=1).astype(np.int8)
    for t in range(lengths[0] - 1, -1, -1):
        n = open_at[t]
        rows = starts[:n] + t
        labels[rows] = current[:n]
        current[:n] = came_from[rows, current[:n]]
    return labels
