"""Text quality by a convolutional network over bytes, trained and applied in numpy.

A document's bytes are cut into overlapping chunks that cover all of it.  Learned
filters slide over each chunk and keep their highest answer; a dense layer turns
these into features of the chunk, and the highest and the mean features of all
chunks are combined into one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from covisit.llm.common import text_runs

CHUNK, STRIDE = 512, 384   # bytes in a chunk, and from one chunk to the next
STEP = 4                   # a filter reads 2 * STEP bytes and moves by STEP
BYTE, FILTERS, HIDDEN = 8, 48, 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte values plus one (0 beyond the end) by chunk, bytes in each chunk, first chunk of each text."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(r) for r in raw], dtype=np.int64)
    number = np.maximum(1, -(-(sizes - CHUNK) // STRIDE) + 1)
    first = np.cumsum(number) - number
    begin = np.cumsum(sizes) - sizes
    start = (np.arange(number.sum()) - np.repeat(first, number)) * STRIDE
    left = np.minimum(CHUNK, np.repeat(sizes, number) - start)
    data = np.frombuffer(b"".join(raw) + bytes(CHUNK), dtype=np.uint8)
    at = np.repeat(begin, number) + start
    chunks = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[at].astype(np.int16) + 1
    chunks[np.arange(CHUNK) >= left[:, None]] = 0
    return chunks, left, first


class QualityModel:
    """The network: ``fit`` on texts and labels, then ``scores`` of any texts."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.params = {
            "bytes": normal(257, BYTE, scale=1),
            "filters": normal(2 * STEP * BYTE, FILTERS, scale=(2 * STEP * BYTE) ** -0.5),
            "dense": normal(FILTERS + 1, HIDDEN, scale=FILTERS ** -0.5),
            "shift": np.zeros(HIDDEN, dtype=np.float32),
            "out": normal(2 * HIDDEN, scale=HIDDEN ** -0.5),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def _pooled(self, chunks: np.ndarray, places: bool = False):
        """Highest answer of every filter in every chunk, and where it was given."""
        half = STEP * BYTE
        high = np.empty((len(chunks), FILTERS), dtype=np.float32)
        where = np.empty((len(chunks), FILTERS), dtype=np.int64) if places else None
        for k in range(0, len(chunks), 256):
            steps = self.params["bytes"][chunks[k:k + 256]].reshape(-1, CHUNK // STEP, half)
            answers = steps[:, :-1] @ self.params["filters"][:half]
            answers += steps[:, 1:] @ self.params["filters"][half:]
            high[k:k + 256] = answers.max(axis=1)
            if places:
                where[k:k + 256] = answers.argmax(axis=1)
        return high, where

    def _combined(self, high: np.ndarray, left: np.ndarray, first: np.ndarray):
        p = self.params
        features = np.concatenate([np.tanh(high), (left / CHUNK)[:, None].astype(np.float32)], axis=1)
        hidden = np.tanh(features @ p["dense"] + p["shift"])
        counts = np.diff(np.append(first, len(high)))[:, None]
        top = np.maximum.reduceat(hidden, first)
        mean = np.add.reduceat(hidden, first) / counts
        joined = np.concatenate([top, mean], axis=1)
        return joined @ p["out"] + p["bias"], features, hidden, joined, counts

    def _gradient(self, chunks: np.ndarray, left: np.ndarray, first: np.ndarray,
                  labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy; only the highest answers pass it on."""
        p = self.params
        high, where = self._pooled(chunks, places=True)
        scores, features, hidden, joined, counts = self._combined(high, left, first)
        wrong = ((_sigmoid(scores) - labels) / len(labels)).astype(np.float32)
        grad = {"out": wrong @ joined, "bias": wrong.sum(keepdims=True)}
        owner = np.repeat(np.arange(len(first)), counts[:, 0])
        to_joined = wrong[:, None] * p["out"]
        is_top = hidden == joined[owner, :HIDDEN]
        ties = np.add.reduceat(is_top.astype(np.float32), first)
        to_hidden = (is_top * (to_joined[:, :HIDDEN] / ties)[owner]
                     + (to_joined[:, HIDDEN:] / counts)[owner]) * (1 - hidden ** 2)
        grad["dense"], grad["shift"] = features.T @ to_hidden, to_hidden.sum(axis=0)
        to_high = (to_hidden @ p["dense"][:-1].T) * (1 - features[:, :-1] ** 2)
        at = where[..., None] * STEP + np.arange(2 * STEP)
        seen = chunks[np.arange(len(chunks))[:, None, None], at]
        vectors = p["bytes"][seen].reshape(len(chunks), FILTERS, -1)
        grad["filters"] = np.einsum("cf,cfv->vf", to_high, vectors)
        to_bytes = (to_high[..., None] * p["filters"].T).reshape(-1, BYTE)
        grad["bytes"] = np.stack([np.bincount(seen.ravel(), to_bytes[:, b], minlength=257)
                                  for b in range(BYTE)], axis=1).astype(np.float32)
        return grad

    def fit(self, texts: list[str], labels: list[int], batch: int = 64, steps: int = 300,
            rate: float = 0.01, seed: int = 0) -> QualityModel:
        """Train by gradient steps over shuffled batches until ``steps`` are made.

        Without texts of both classes the network stays as it is.
        """
        if len(set(labels)) < 2:
            return self
        draw, wanted = np.random.default_rng(seed), np.array(labels, dtype=np.float32)
        means = {k: np.zeros_like(v) for k, v in self.params.items()}
        squares = {k: np.zeros_like(v) for k, v in self.params.items()}
        step = 0
        while step < steps:
            order = draw.permutation(len(texts))
            for k in range(0, len(texts), batch):
                some, step = order[k:k + batch], step + 1
                grad = self._gradient(*_chunks([texts[i] for i in some]), wanted[some])
                slow = rate * min(1, 2 * (1 - step / (steps + len(texts) / batch)))
                for name, g in grad.items():
                    means[name] += 0.1 * (g - means[name])
                    squares[name] += 0.01 * (g * g - squares[name])
                    size = np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-6
                    self.params[name] -= slow * means[name] / (1 - 0.9 ** step) / size
        return self

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is of high quality; null counts as empty."""
        if not texts:
            return np.zeros(0)
        chunks, left, first = _chunks(texts)
        return _sigmoid(self._combined(self._pooled(chunks)[0], left, first)[0].astype(np.float64))

    def score(self, text: Column | str) -> Column:
        """Column of the scores of whole texts."""
        model = self

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(np.concatenate(
                [model.scores(part) for part in text_runs(texts, 4_000_000)] or [[]]))
        return of(text)
