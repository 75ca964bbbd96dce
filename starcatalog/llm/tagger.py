"""A character tagger: bidirectional LSTM scores with CRF transitions, trained in numpy.

Tags are 0 for other text and, for kind k, 2k + 1 for its first character and 2k + 2 for the rest.
"""

from __future__ import annotations

import numpy as np

CHARS = 130  # code points below 128, any other character, and padding
OTHER, PADDING = 128, 129


def char_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(codes, OTHER).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Weights and methods on windows of characters, given as arrays (time, window)."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "in0": small(CHARS, 4 * hidden), "rec0": small(hidden, 4 * hidden),
            "in1": small(CHARS, 4 * hidden), "rec1": small(hidden, 4 * hidden),
            "out": small(2 * hidden, n_tags), "bias": np.zeros(n_tags, np.float32), "next": np.zeros((n_tags, n_tags), np.float32),
        }

    def _lstm(self, codes: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        inputs, recurrent, n = self.weights[f"in{side}"], self.weights[f"rec{side}"], self.hidden
        h = c = np.zeros((codes.shape[1], n), np.float32)
        out, steps = np.empty((*codes.shape, n), np.float32), []
        for t, row in enumerate(codes):
            z = inputs[row] + h @ recurrent
            gates, g = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before = (h, c)
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            out[t] = h
            steps.append((*before, i, f, o, g, tc))
        return out, steps

    def _lstm_slopes(self, codes: np.ndarray, side: int, steps: list, slope: np.ndarray, slopes: dict) -> None:
        recurrent = self.weights[f"rec{side}"]
        dh = dc = np.zeros_like(slope[0])
        dz_all = np.empty((*codes.shape, 4 * self.hidden), np.float32)
        for t in range(len(codes) - 1, -1, -1):
            h0, c0, i, f, o, g, tc = steps[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            slopes[f"rec{side}"] += h0.T @ dz
            dz_all[t] = dz
            dh, dc = dz @ recurrent.T, dc * f
        np.add.at(slopes[f"in{side}"], codes.ravel(), dz_all.reshape(-1, 4 * self.hidden))

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of every tag for every character, without the transitions."""
        both = np.concatenate([self._lstm(codes, 0)[0], self._lstm(codes[::-1], 1)[0][::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log likelihood of the tag sequences."""
        ahead, steps0 = self._lstm(codes, 0)
        back, steps1 = self._lstm(codes[::-1], 1)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        step = self.weights["next"]
        length, count, _ = scores.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = scores[t] + _sum_exp(alpha[t - 1][:, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _sum_exp(step + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _sum_exp(alpha[-1], 1)
        wrong = np.exp(alpha + beta - total[None, :, None])
        np.subtract.at(wrong, (*np.indices(tags.shape), tags), 1)
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        pairs = alpha[:-1, :, :, None] + step + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
        found["next"] = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(found["next"], (tags[:-1], tags[1:]), 1)
        found["out"] = np.tensordot(both, wrong, ((0, 1), (0, 1)))
        found["bias"] = wrong.sum(axis=(0, 1))
        slope = wrong @ self.weights["out"].T
        self._lstm_slopes(codes, 0, steps0, slope[:, :, : self.hidden], found)
        self._lstm_slopes(codes[::-1], 1, steps1, slope[::-1, :, self.hidden :], found)
        return {name: x / count for name, x in found.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 5) -> None:
        """Adam on random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for n in range(1, steps + 1):
            chosen = rng.integers(0, codes.shape[1], batch)
            pace = rate * min(1.0, 2 * (1 - (n - 1) / steps))
            for name, slope in self.slopes(codes[:, chosen], tags[:, chosen]).items():
                slope = np.clip(slope, -1, 1)
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                self.weights[name] -= (pace * mean[name] / (1 - 0.9**n) / (np.sqrt(square[name] / (1 - 0.99**n)) + 1e-6)).astype(np.float32)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every window."""
        scores, step = self.scores(codes), self.weights["next"]
        best, came = scores[0], []
        for row in scores[1:]:
            through = best[:, :, None] + step
            came.append(through.argmax(axis=1))
            best = row + through.max(axis=1)
        tags = np.empty(codes.shape, np.int64)
        tags[-1] = best.argmax(axis=1)
        across = np.arange(codes.shape[1])
        for t in range(len(came) - 1, -1, -1):
            tags[t] = came[t][across, tags[t + 1]]
        return tags
