"""A linear-chain conditional random field over many sequences at once.

All sequences of a batch lie end to end in one feature matrix.  Each step of the
recursions handles the next element of every sequence that is long enough, so
the number of array operations is the length of the longest one.  Where that is
over LONG, sums over ever longer runs of elements are joined in pairs instead, and
the number of operations grows with its logarithm.  Both ways sums over paths are
known up to a factor for each element, which probabilities don't depend on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


LONG = 2000


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the first, second, .. elements of all sequences."""
    order = np.argsort(-lengths, kind="stable")
    starts, ranked = (np.cumsum(lengths) - lengths)[order], lengths[order]
    for k in range(int(ranked[0]) if len(ranked) else 0):
        yield starts[: np.searchsorted(-ranked, -k, side="left")] + k


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _joined(steps: np.ndarray, longest: int) -> np.ndarray:
    """For each element the sum over paths through it and at least ``longest`` - 1
    elements before it, by first and last state."""
    span = 1
    while span < longest:
        pairs = _log_sum(steps[:-span, :, :, None] + steps[span:, None, :, :], 2)
        steps = np.concatenate([steps[:span], pairs - pairs.max(axis=(1, 2), keepdims=True)])
        span *= 2
    return steps


@dataclass
class Chain:
    weights: np.ndarray  # (features, states)
    moves: np.ndarray  # (states, states), from one element to the next

    def _forward(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if lengths.max(initial=0) > LONG:
            steps = self.moves + scores[:, None, :]
            first = np.cumsum(lengths) - lengths
            steps[first] = scores[first][:, None, :]  # what came before doesn't matter
            return _log_sum(_joined(steps, int(lengths.max())), 1)
        out = scores.copy()
        for k, at in enumerate(_steps(lengths)):
            if k:
                out[at] += _log_sum(out[at - 1][:, :, None] + self.moves, 1)
        return out

    def _backward(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if lengths.max(initial=0) > LONG:
            steps = np.zeros((len(scores), *self.moves.shape))
            steps[:-1] = self.moves + scores[1:, None, :]
            steps[np.cumsum(lengths) - 1] = 0
            turned = steps[::-1].transpose(0, 2, 1)
            return _log_sum(_joined(turned, int(lengths.max()))[::-1], 1)
        out = np.zeros_like(scores)
        for at in reversed(list(_steps(lengths))[1:]):
            out[at - 1] = _log_sum((out[at] + scores[at])[:, None, :] + self.moves, 2)
        return out

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each state at each element."""
        scores = features @ self.weights
        both = self._forward(scores, lengths) + self._backward(scores, lengths)
        return np.exp(both - _log_sum(both, 1)[:, None])

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """States of the most likely path of each sequence (Viterbi)."""
        best, steps = features @ self.weights, list(_steps(lengths))
        back = np.zeros(best.shape, dtype=np.int64)
        for at in steps[1:]:
            paths = best[at - 1][:, :, None] + self.moves
            back[at] = paths.argmax(axis=1)
            best[at] += paths.max(axis=1)
        states = best.argmax(axis=1)  # right at the last element of each sequence
        for at in reversed(steps[1:]):
            states[at - 1] = back[at, states[at]]
        return states


def fit_chain(
    features: np.ndarray, states: np.ndarray, lengths: np.ndarray, n_states: int, rounds: int = 120, penalty: float = 1e-4
) -> Chain:
    """Maximum likelihood with an L2 penalty, by Adam on all sequences.  Without
    any element all weights are zero, so every state is as likely."""
    if not len(states):
        return Chain(np.zeros((features.shape[1], n_states)), np.zeros((n_states, n_states)))
    n = max(1, len(states))
    hot = np.eye(n_states)[states]
    ends = np.cumsum(lengths)
    inner = np.setdiff1d(np.arange(n), ends - lengths)  # elements that follow another
    seen = np.zeros((n_states, n_states))
    np.add.at(seen, (states[inner - 1], states[inner]), 1)
    chain = Chain(np.zeros((features.shape[1], n_states)), np.zeros((n_states, n_states)))
    first, second = [0.0, 0.0], [0.0, 0.0]
    for k in range(1, rounds + 1):
        scores = features @ chain.weights
        ahead, behind = chain._forward(scores, lengths), chain._backward(scores, lengths)
        total = _log_sum(ahead + behind, 1)
        pairs = ahead[inner - 1][:, :, None] + chain.moves + (scores + behind)[inner][:, None, :]
        expected = np.exp(pairs - _log_sum(_log_sum(pairs, 1), 1)[:, None, None]).sum(axis=0)
        slopes = [
            features.T @ (np.exp(ahead + behind - total[:, None]) - hot) / n + penalty * chain.weights,
            (expected - seen) / n + penalty * chain.moves,
        ]
        for i, (value, slope) in enumerate(zip((chain.weights, chain.moves), slopes)):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            value -= 0.15 * (first[i] / (1 - 0.9**k)) / (np.sqrt(second[i] / (1 - 0.99**k)) + 1e-8)
    return chain


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 25, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last is the intercept."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
