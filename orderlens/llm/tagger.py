"""A character tagger in NumPy: a bidirectional LSTM whose tags are tied by CRF transitions."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    """Tags windows of symbols, all of one length: arrays of windows x length.

    Hidden states of a forward and a backward LSTM give each tag a score at each position; a
    table gives a score to each tag after each tag. Training maximises the probability of the
    labelled tag sequence; decoding finds the best sequence.
    """

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 7, dtype: type = np.float32):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3 / np.sqrt(shape[0] / 16 + 1), shape)

        self.hidden, self.tags = hidden, tags
        self.weights = {
            "in": draw(symbols, 2, 4 * hidden).transpose(1, 0, 2).copy(),
            "own": draw(hidden, 2, 4 * hidden).transpose(1, 0, 2).copy(),
            "out": draw(2 * hidden, tags),
            "bias": np.zeros(tags),
            "after": np.zeros((tags, tags)),
        }
        self.weights["in"][:, :, hidden : 2 * hidden] += 1.0  # remember at first
        self.weights = {name: w.astype(dtype) for name, w in self.weights.items()}
        self.dtype = dtype

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States of both LSTMs (windows x length x 2 hidden), and what their gradients need.

        The second reads the windows from the end; both take their steps together.
        """
        w_in, size = self.weights["in"], self.hidden
        given = np.stack([w_in[0][x.T], w_in[1][x.T[::-1]]], axis=1)
        h, c = np.zeros((2, 2, len(x), size), self.dtype)
        states, kept = np.zeros((x.shape[1], 2, len(x), size), self.dtype), []
        for t in range(x.shape[1]):
            gates = given[t] + h @ self.weights["own"]
            open_ = _sigmoid(gates[..., : 3 * size])
            i, f, o = open_[..., :size], open_[..., size : 2 * size], open_[..., 2 * size :]
            g = np.tanh(gates[..., 3 * size :])
            new = f * c + i * g
            squashed = np.tanh(new)
            kept.append((i, f, o, g, c, squashed, h))
            c, h = new, o * squashed
            states[t] = h
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2), kept

    def _learn_run(self, x: np.ndarray, kept: list, slope: np.ndarray) -> dict:
        """Gradients of both LSTMs by going back through their steps."""
        own, size = np.zeros_like(self.weights["own"]), self.hidden
        slope = slope.transpose(1, 0, 2)
        slope = np.stack([slope[..., :size], slope[::-1, :, size:]], axis=1)
        gates = np.zeros((x.shape[1], 2, len(x), 4 * size), self.dtype)
        dh_next, dc = np.zeros((2, 2, len(x), size), self.dtype)
        back = self.weights["own"].transpose(0, 2, 1)
        for t in reversed(range(x.shape[1])):
            i, f, o, g, c, squashed, h = kept[t]
            dh = slope[t] + dh_next
            dc = dc + dh * o * (1 - squashed**2)
            gates[t] = np.concatenate(
                [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=2
            )
            own += h.transpose(0, 2, 1) @ gates[t]
            dh_next, dc = gates[t] @ back, dc * f
        one_hot = np.eye(self.weights["in"].shape[1], dtype=self.dtype)
        flat = [gates[:, 0].reshape(x.size, -1), gates[::-1, 1].reshape(x.size, -1)]
        return {"own": own, "in": np.stack([one_hot[x.T.ravel()].T @ side for side in flat])}

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """A score for each tag at each position."""
        return self._run(x)[0] @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood per window of the tags ``y``, and its gradients."""
        (states, kept), after, (n, length) = self._run(x), self.weights["after"], x.shape
        scores = states @ self.weights["out"] + self.weights["bias"]
        top, step = scores.max(axis=2, keepdims=True), np.exp(after)
        local = np.exp(scores - top)
        alpha, beta, scale = np.zeros_like(scores), np.ones_like(scores), np.zeros_like(top)
        for t in range(length):  # probabilities of the tags so far, scaled to add up to one
            alpha[:, t] = local[:, t] * (alpha[:, t - 1] @ step if t else 1.0)
            scale[:, t] = alpha[:, t].sum(axis=1, keepdims=True)
            alpha[:, t] /= scale[:, t]
        for t in reversed(range(length - 1)):
            beta[:, t] = (local[:, t + 1] * beta[:, t + 1] / scale[:, t + 1]) @ step.T
        whole = float(np.log(scale).sum() + top.sum())
        slope = alpha * beta
        rows, places = np.arange(n)[:, None], np.arange(length)
        slope[rows, places, y] -= 1
        ahead_of = (local * beta / scale)[:, 1:].reshape(-1, self.tags)
        grads = {"after": alpha[:, :-1].reshape(-1, self.tags).T @ ahead_of * step}
        np.add.at(grads["after"], (y[:, :-1], y[:, 1:]), -1)
        gold = scores[rows, places, y].sum() + after[y[:, :-1], y[:, 1:]].sum()
        flat = slope.reshape(-1, self.tags)
        grads |= {"out": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0)}
        grads |= self._learn_run(x, kept, slope @ self.weights["out"].T)
        return (whole - gold) / n, {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.02, seed: int = 1) -> Tagger:
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            _, grads = self.gradients(x[rows], y[rows])
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * change
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most probable tag sequence of each window."""
        scores, after = self.emissions(x), self.weights["after"]
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + after
            came[:, t] = paths.argmax(1)
            best = paths.max(1) + scores[:, t]
        tags = np.zeros(x.shape, np.int8)
        tags[:, -1] = best.argmax(1)
        for t in reversed(range(1, x.shape[1])):
            tags[:, t - 1] = came[np.arange(len(x)), t, tags[:, t]]
        return tags
