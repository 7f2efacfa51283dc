"""Toxicity by a small recurrent network over words, trained and applied in numpy.

A word enters as a learned vector of its own plus the mean of learned vectors of
its character runs, so new forms of a known stem are recognised.  A gated
recurrent network reads each window of words in both directions, attention pools
its states into one score, and a document scores as its highest window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from covisit.llm.common import text_runs

ROWS = 1 << 16          # rows of the vector table: hashed words and character runs
RUNS = (3, 5)           # lengths of the character runs, in bytes
SIZE, STATES = 16, 8    # of a word's vector, and of the state in each direction
WINDOW, STEP = 64, 56   # words in a window, and from one window to the next
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sums(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` and the sums of the rows of ``values`` that have them."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.add.reduceat(values[order], first)


@dataclass
class Words:
    """Distinct words of some texts as rows of the vector table, and the windows over them."""

    rows: np.ndarray      # table rows, word after word: the word itself, then its runs
    starts: np.ndarray    # where each distinct word begins in ``rows``
    windows: np.ndarray   # distinct words of each window, -1 beyond a text's end
    first: np.ndarray     # first window of each text

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(
            pa.array([t or "" for t in texts], pa.large_string()))))
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        rows, starts = _table_rows(coded.dictionary.to_pylist())
        number = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
        first = np.cumsum(number) - number
        begin = np.cumsum(counts) - counts
        inside = (np.arange(number.sum()) - np.repeat(first, number)) * STEP
        at = inside[:, None] + np.arange(WINDOW)
        known = at < np.repeat(counts, number)[:, None]
        at += np.repeat(begin, number)[:, None]
        indices = np.append(coded.indices.to_numpy(zero_copy_only=False), 0)
        windows = np.where(known, indices[np.where(known, at, 0)], -1)
        return cls(rows, starts, windows, first)

    def only(self, windows: np.ndarray) -> Words:
        """Some of the windows, with the words they hold."""
        held, windows = np.unique(windows, return_inverse=True)
        if held[0] < 0:
            held, windows = held[1:], windows - 1
        counts = np.diff(np.append(self.starts, len(self.rows)))[held]
        starts = np.cumsum(counts) - counts
        rows = self.rows[np.repeat(self.starts[held] - starts, counts) + np.arange(counts.sum())]
        return Words(rows, starts, windows.reshape(-1, WINDOW), np.arange(len(windows)))


def _table_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and of its character runs, with marks at both ends."""
    if not words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    marked = [b"\x02" + w.encode("utf-8", "surrogatepass") + b"\x03" for w in words]
    ends = np.cumsum(np.fromiter(map(len, marked), dtype=np.int64, count=len(marked)))
    begins = np.concatenate([[0], ends[:-1]])
    chars = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), ends - begins)
    mixed = (chars + np.uint64(1)) * _MIX
    place = (np.arange(len(chars)) - begins[owner]).astype(np.uint64)
    whole = np.add.reduceat(mixed * (place * place + np.uint64(7)), begins)
    found, owners = [whole], [np.arange(len(words))]
    run = np.zeros(len(chars), dtype=np.uint64)
    for length in range(1, max(RUNS) + 1):
        count = len(chars) - length + 1
        if count <= 0:
            break
        run = run[:count] * np.uint64(1_000_003) + mixed[length - 1:]
        if length in RUNS:
            inside = owner[:count] == owner[length - 1:]
            found.append(run[inside] + np.uint64(length))
            owners.append(owner[:count][inside])
    keys, owners = np.concatenate(found) * _MIX, np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(words))
    return (keys[order] >> np.uint64(48)).astype(np.int64), np.cumsum(counts) - counts


class ToxicityModel:
    """The network: ``fit`` on texts and labels, then ``scores`` of any texts."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.params = {
            "table": normal(ROWS, SIZE, scale=0.1),
            "inputs": normal(2, SIZE, 3 * STATES, scale=SIZE ** -0.5),
            "gates": normal(2, STATES, 2 * STATES, scale=STATES ** -0.5),
            "state": normal(2, STATES, STATES, scale=STATES ** -0.5),
            "shift": np.zeros((2, 1, 3 * STATES), dtype=np.float32),
            "attend": normal(2 * STATES, scale=0.1),
            "out": normal(2 * STATES, scale=0.5),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def _vectors(self, words: Words) -> np.ndarray:
        """A vector for each distinct word, and a last one of zeros for the space after a text."""
        table = self.params["table"]
        count = len(words.starts)
        vectors = np.zeros((count + 1, SIZE), dtype=np.float32)
        ends = np.append(words.starts[1:], len(words.rows))
        for low in range(0, count, 50_000):
            high = min(count, low + 50_000)
            begin = words.starts[low]
            taken = table[words.rows[begin:ends[high - 1]]]
            vectors[low:high] = np.add.reduceat(taken, words.starts[low:high] - begin)
        vectors[:count] /= (ends - words.starts)[:, None] ** 0.5
        return vectors

    def _forward(self, windows: np.ndarray, vectors: np.ndarray, keep: bool = False):
        """Window scores before the sigmoid, with what the gradient needs if ``keep``."""
        p = self.params
        entering = vectors @ p["inputs"] + p["shift"]
        known = (windows >= 0)
        both = np.stack([windows, windows[:, ::-1]])
        h = np.zeros((2, len(windows), STATES), dtype=np.float32)
        states = np.empty((WINDOW, 2, len(windows), STATES), dtype=np.float32)
        steps = []
        for t in range(WINDOW):
            word = both[:, :, t]
            x = np.stack([entering[0][word[0]], entering[1][word[1]]])
            gates = _sigmoid(x[..., :2 * STATES] + h @ p["gates"])
            update, reset = gates[..., :STATES], gates[..., STATES:]
            fresh = np.tanh(x[..., 2 * STATES:] + (reset * h) @ p["state"])
            update = update * (word >= 0)[..., None]
            if keep:
                steps.append((h, update, reset, fresh))
            h = h + update * (fresh - h)
            states[t] = h
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        weight = np.where(known.T, joined @ p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * known.T
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tns->ns", weight, joined)
        scores = pooled @ p["out"] + p["bias"]
        return (scores, steps, joined, weight, pooled, both) if keep else scores

    def _gradient(self, words: Words, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy over the windows of ``words``."""
        p = self.params
        vectors = self._vectors(words)
        scores, steps, joined, weight, pooled, both = self._forward(
            words.windows, vectors, keep=True)
        wrong = ((_sigmoid(scores) - labels) / len(labels)).astype(np.float32)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        grad["out"], grad["bias"] = wrong @ pooled, wrong.sum(keepdims=True)
        to_pool = wrong[:, None] * p["out"]
        to_weight = np.einsum("ns,tns->tn", to_pool, joined)
        to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grad["attend"] = np.einsum("tn,tns->s", to_weight, joined)
        to_joined = weight[..., None] * to_pool + to_weight[..., None] * p["attend"]
        to_states = np.stack([to_joined[..., :STATES], to_joined[::-1, :, STATES:]], axis=1)
        to_inputs = np.empty((WINDOW, 2, len(labels), 3 * STATES), dtype=np.float32)
        back = np.zeros_like(to_states[0])
        for t in range(WINDOW - 1, -1, -1):
            h, update, reset, fresh = steps[t]
            back = back + to_states[t]
            to_fresh = back * update * (1 - fresh ** 2)
            to_reset_h = to_fresh @ p["state"].transpose(0, 2, 1)
            to_update = back * (fresh - h) * update * (1 - update)
            to_reset = to_reset_h * h * reset * (1 - reset)
            to_gates = np.concatenate([to_update, to_reset], axis=-1)
            grad["state"] += (reset * h).transpose(0, 2, 1) @ to_fresh
            grad["gates"] += h.transpose(0, 2, 1) @ to_gates
            to_inputs[t] = np.concatenate([to_gates, to_fresh], axis=-1)
            back = back * (1 - update) + to_reset_h * reset + to_gates @ p["gates"].transpose(0, 2, 1)
        to_vectors = np.zeros((2, len(vectors), 3 * STATES), dtype=np.float32)
        for way in (0, 1):
            held, sums = _sums(to_inputs[:, way].reshape(-1, 3 * STATES), both[way].T.ravel())
            to_vectors[way, held] = sums
        to_vectors[:, -1] = 0
        grad["shift"] = to_vectors.sum(axis=1, keepdims=True)
        grad["inputs"] = vectors.T @ to_vectors
        to_words = np.einsum("wvg,wsg->vs", to_vectors, p["inputs"])[:-1]
        counts = np.diff(np.append(words.starts, len(words.rows)))
        if len(counts):
            held, sums = _sums(np.repeat(to_words / counts[:, None] ** 0.5, counts, axis=0), words.rows)
            grad["table"][held] = sums
        return grad

    def fit(self, texts: list[str], labels: list[int], batch: int = 64,
            steps: int = 150, rate: float = 0.01, share: float | None = None,
            seed: int = 0) -> ToxicityModel:
        """Train so that a toxic text has a window that scores high, and a clean one has none.

        Each step improves the highest window of every text in the batch.  The
        texts are gone through until ``steps`` steps are made.
        ``share`` is the part of all texts that is toxic, if the sample was drawn
        with another; scores are shifted to match.  Without texts of both classes
        the network stays as it is.
        """
        if len(set(labels)) < 2:
            return self
        draw, wanted = np.random.default_rng(seed), np.array(labels, dtype=np.float32)
        batches = [np.sort(b) for b in np.array_split(
            draw.permutation(len(texts)), -(-len(texts) // batch))]
        read = [Words.of([texts[i] for i in b]) for b in batches]
        means = {k: np.zeros_like(v) for k, v in self.params.items()}
        squares = {k: np.zeros_like(v) for k, v in self.params.items()}
        step = 0
        for _ in range(-(-steps // len(batches))):
            for n in draw.permutation(len(batches)):
                words, step = read[n], step + 1
                scores = self._window_scores(words)
                ends = np.append(words.first[1:], len(words.windows))
                top = np.array([a + scores[a:b].argmax() for a, b in zip(words.first, ends)])
                grad = self._gradient(words.only(words.windows[top]), wanted[batches[n]])
                for k, g in grad.items():
                    means[k] += 0.1 * (g - means[k])
                    squares[k] += 0.01 * (g * g - squares[k])
                    size = np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-6
                    self.params[k] -= rate * means[k] / (1 - 0.9 ** step) / size
        if share:
            odds = lambda part: np.log(part / (1 - part))
            self.params["bias"] += np.float32(odds(share) - odds(wanted.mean()))
        return self

    def _window_scores(self, words: Words) -> np.ndarray:
        vectors = self._vectors(words)
        return np.concatenate([self._forward(words.windows[k:k + 2_048], vectors)
                               for k in range(0, len(words.windows), 2_048)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text: that of its highest window; null counts as empty."""
        if not texts:
            return np.zeros(0)
        words = Words.of(texts)
        top = np.maximum.reduceat(self._window_scores(words), words.first)
        return _sigmoid(top.astype(np.float64))

    def score(self, text: Column | str) -> Column:
        """Column of the scores of whole texts."""
        model = self

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(np.concatenate(
                [model.scores(part) for part in text_runs(texts, 5_000_000)] or [[]]))
        return of(text)
