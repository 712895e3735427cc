"""A linear-chain conditional random field over string features, in numpy batches."""

from __future__ import annotations

import numpy as np

#: Weight of the squared parameters against the likelihood.
PENALTY = 0.01


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


class ChainModel:
    """Weights of features by state, and of steps from state to state.  State 0 surrounds each chain."""

    def __init__(self, states: int):
        self.names: dict[str, int] = {}
        self.emission = np.zeros((1, states))
        self.step = np.zeros((states, states))

    def scores(self, chains: list[list[list[str]]]) -> np.ndarray:
        """Scores (chain, place, state) of chains of feature lists; places beyond a chain are state 0."""
        length = max(map(len, chains)) + 1
        rows = np.zeros((len(chains), length, self.emission.shape[1]))
        for i, chain in enumerate(chains):
            for j, features in enumerate(chain):
                rows[i, j] = self.emission[[self.names[f] for f in features if f in self.names]].sum(axis=0)
            rows[i, len(chain):, 1:] = -1e9
        return rows

    def fit(self, chains: list[list[list[str]]], labels: list[list[int]], rounds: int = 300,
            rate: float = 0.5) -> "ChainModel":
        """Maximise the likelihood of the labels by gradient steps of adapted size."""
        for f in (f for chain in chains for features in chain for f in features):
            self.names.setdefault(f, len(self.names))
        states = len(self.step)
        self.emission = np.zeros((len(self.names), states))
        n, length = len(chains), max(map(len, chains)) + 1
        true = np.zeros((n, length), dtype=np.int64)
        has = np.zeros((n, length, len(self.names)))
        for i, (chain, own) in enumerate(zip(chains, labels)):
            true[i, :len(own)] = own
            for j, features in enumerate(chain):
                has[i, j, [self.names[f] for f in features]] = 1
        inside = np.arange(length)[None, :] < np.array([len(c) for c in chains])[:, None]
        before = np.hstack([np.zeros((n, 1), np.int64), true[:, :-1]])
        steps = np.zeros((states, states))
        np.add.at(steps, (before, true), 1)
        wanted = np.einsum("ntf,nts->fs", has, np.eye(states)[true])
        past = [np.full_like(self.emission, 1e-8), np.full_like(self.step, 1e-8)]
        for _ in range(rounds):
            rows = has @ self.emission
            rows[~inside, 1:] = -1e9
            forward = np.zeros_like(rows)
            forward[:, 0] = rows[:, 0] + self.step[0]
            for t in range(1, length):
                forward[:, t] = rows[:, t] + _log_sum(forward[:, t - 1, :, None] + self.step, 1)
            backward = np.zeros_like(rows)
            for t in range(length - 2, -1, -1):
                backward[:, t] = _log_sum(self.step + (rows[:, t + 1] + backward[:, t + 1])[:, None], 2)
            whole = _log_sum(forward[:, -1], 1)
            state = np.exp(forward + backward - whole[:, None, None])
            pair = np.exp(forward[:, :-1, :, None] + self.step + (rows + backward)[:, 1:, None]
                          - whole[:, None, None, None]).sum(axis=(0, 1))
            pair[0] += state[:, 0].sum(axis=0)
            for weights, gradient, seen in (
                    (self.emission, wanted - np.einsum("ntf,nts->fs", has, state), past[0]),
                    (self.step, steps - pair, past[1])):
                gradient = gradient - PENALTY * weights
                seen += gradient ** 2
                weights += rate * gradient / np.sqrt(seen)
        return self

    def decode(self, chains: list[list[list[str]]]) -> list[list[int]]:
        """The likeliest states of each chain (Viterbi), for chains of about equal length."""
        rows = self.scores(chains)
        best, came = rows[:, 0] + self.step[0], []
        for t in range(1, rows.shape[1]):
            ways = best[:, :, None] + self.step
            came.append(ways.argmax(axis=1))
            best = rows[:, t] + ways.max(axis=1)
        path = [best.argmax(axis=1)]
        for back in reversed(came):
            path.append(back[np.arange(len(chains)), path[-1]])
        return [states[:len(chain)].tolist() for states, chain in zip(np.stack(path[::-1], 1), chains)]
