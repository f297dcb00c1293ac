"""A small convolutional text network with max pooling, trained in numpy.

A text is a sequence of positions, each with one or more embedding rows that
are added up. Filters of one or several widths slide over the positions; the
strongest answer of every filter anywhere in the text goes into one logistic
unit. Texts of any length are read whole, in overlapping chunks, so memory does
not grow with a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

CHUNK = 8192  # positions held as vectors at once


@dataclass
class TextConvolution:
    """Parameters; ``filters[i]`` has shape (widths[i] * dimensions, number of filters)."""

    embeddings: np.ndarray
    widths: tuple[int, ...]
    stride: int
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    intercept: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))

    @classmethod
    def start(cls, embeddings: np.ndarray, widths: tuple[int, ...], per_width: int, stride: int = 1, seed: int = 7):
        """Random filters over the given first embeddings."""
        rng = np.random.default_rng(seed)
        d = embeddings.shape[1]
        return cls(
            embeddings.astype(np.float32),
            widths,
            stride,
            [rng.normal(0, (2 / (w * d)) ** 0.5, (w * d, per_width)).astype(np.float32) for w in widths],
            [np.zeros(per_width, np.float32) for _ in widths],
            rng.normal(0, 0.3, per_width * len(widths)).astype(np.float32),
        )

    def _parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, *self.biases, self.output, self.intercept]

    def _answers(self, rows: np.ndarray):
        """For each chunk of positions and each width: where the chunk begins, and all filters' answers."""
        widest = max(self.widths)
        for begin in range(0, len(rows), CHUNK):  # CHUNK is a multiple of every stride in use
            own = rows[begin : begin + CHUNK + widest - 1]
            vectors = np.take(self.embeddings, own[:, 0], axis=0)
            for k in range(1, own.shape[1]):
                vectors += np.take(self.embeddings, own[:, k], axis=0)
            for i, width in enumerate(self.widths):
                if len(own) >= width:
                    seen = np.lib.stride_tricks.sliding_window_view(vectors.ravel(), width * vectors.shape[1])
                    yield i, begin, seen[:: self.stride * vectors.shape[1]] @ self.filters[i]

    def _filled(self, rows: np.ndarray) -> np.ndarray:
        """Filled up with row 0, so that the last place of the widest filter covers the end of the text."""
        widest = max(self.widths)
        missing = widest - len(rows) if len(rows) < widest else -(len(rows) - widest) % self.stride
        return np.concatenate([rows, np.zeros((missing, rows.shape[1]), rows.dtype)]) if missing else rows

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer, and the position where it stands."""
        top = [np.full(len(b), -np.inf, np.float32) for b in self.biases]
        place = [np.zeros(len(b), np.int64) for b in self.biases]
        for i, begin, answer in self._answers(self._filled(rows)):
            here = answer.argmax(axis=0)
            value = answer[here, np.arange(len(here))]
            better = value > top[i]
            top[i][better], place[i][better] = value[better], begin + here[better] * self.stride
        return np.concatenate(top) + np.concatenate(self.biases), np.concatenate(place)

    def score(self, rows: np.ndarray) -> float:
        """Probability of label 1."""
        top = [np.full(len(b), -np.inf, np.float32) for b in self.biases]
        for i, _, answer in self._answers(self._filled(rows)):
            np.maximum(top[i], answer.max(axis=0), out=top[i])
        answer = np.maximum(np.concatenate(top) + np.concatenate(self.biases), 0)
        return float(1 / (1 + np.exp(-np.clip(answer @ self.output + self.intercept[0], -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float, batch: int = 32, decay: float = 1e-5, seed: int = 7):
        """Adam on the log loss; only the positions that won the pooling carry gradient."""
        rng = np.random.default_rng(seed)
        moments = Moments.of(self)
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            speed = rate * (1 - epoch / epochs)
            for begin in range(0, len(order), batch):
                chosen = order[begin : begin + batch]
                self.improve([texts[i] for i in chosen], labels[chosen], moments, speed, decay)
        return self

    def improve(self, texts: Sequence[np.ndarray], labels: np.ndarray, moments: Moments, speed: float, decay: float = 1e-5) -> None:
        """One step of Adam on a few texts."""
        values = self._parameters()
        gradients = [np.zeros_like(p) for p in values]
        for text, label in zip(texts, labels, strict=True):
            self._add_gradient(text, float(label), gradients, len(self.widths))
        moments.step += 1
        for p, g, m, v in zip(values, gradients, moments.first, moments.second, strict=True):
            g = g / len(texts) + decay * p
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= speed * (m / (1 - 0.9**moments.step)) / (np.sqrt(v / (1 - 0.999**moments.step)) + 1e-8)

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([p.ravel() for p in self._parameters()])

    def set_flat(self, parameters: np.ndarray) -> None:
        begin = 0
        for p in self._parameters():
            p[...] = parameters[begin : begin + p.size].reshape(p.shape)
            begin += p.size

    def _add_gradient(self, rows: np.ndarray, label: float, gradients: list[np.ndarray], n_widths: int) -> None:
        top, place = self.pooled(rows)
        answer = np.maximum(top, 0)
        error = 1 / (1 + np.exp(-np.clip(answer @ self.output + self.intercept[0], -30, 30))) - label
        gradients[-2] += error * answer
        gradients[-1] += error
        back = error * self.output * (top > 0)
        rows, begin = self._filled(rows), 0
        for i, width in enumerate(self.widths):
            n = self.filters[i].shape[1]
            own, at = back[begin : begin + n], place[begin : begin + n]
            begin += n
            seen = rows[at[:, None] + np.arange(width)]  # filter, position, embedding row
            vectors = self.embeddings[seen].sum(axis=2).reshape(n, -1)
            gradients[1 + i] += (vectors * own[:, None]).T
            gradients[1 + n_widths + i] += own
            spread = (self.filters[i].T * own[:, None]).reshape(n, width, 1, -1)
            np.add.at(gradients[0], seen, np.broadcast_to(spread, (*seen.shape, spread.shape[-1])))


@dataclass
class Moments:
    """What Adam remembers of earlier gradients."""

    first: list[np.ndarray]
    second: list[np.ndarray]
    step: int = 0

    @classmethod
    def of(cls, network: TextConvolution):
        return cls(*([np.zeros_like(p) for p in network._parameters()] for _ in range(2)))
