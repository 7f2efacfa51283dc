"""Documents that contain benchmark passages, also with some words replaced.

A seed is a fixed mask over consecutive words: the marked positions must agree,
the others are ignored.  Any run of 13 words with at most two replaced agrees
with the benchmark on one of the two seeds below, wherever the two words lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEDS = ("10110111", "111001011")
WORD = re.compile(r"\w+")
# Pairs of equal hashes that are listed at once.
PAIRS = 1 << 20
SCHEMA = "doc_id long, item_id long, words long, matched long, first_word long, last_word long"


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _run_starts(at: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks the places whose hash differs from that of the place before."""
    starts = np.ones(len(at), dtype=bool)
    starts[1:] = (np.diff(at) != 1) | (keys[1:] != keys[:-1])
    return starts


class PassageIndex:
    """Seed hashes of benchmark items, and the items' words to check a hit against."""

    def __init__(self, items: Iterable[tuple[int, str]], window: int = 13, replaced: int = 2):
        self.window, self.replaced = window, replaced
        self.vocabulary: dict[str, int] = {}
        self.masks = [np.flatnonzero([c == "1" for c in seed]) for seed in SEEDS]
        self.gap = max(map(len, SEEDS))
        self.ids, parts, self.spans, at = [], [], [], 0
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _words(text)]
            parts += [words, [0] * self.gap]
            self.ids.append(item_id)
            self.spans.append((at, at + len(words)))
            at += len(words) + self.gap
        self.words = np.array([w for p in parts for w in p], dtype=np.int64)
        self.owner = np.repeat(np.arange(len(self.spans)), [b - a + self.gap for a, b in self.spans])
        lengths = np.array([b - a for a, b in self.spans], dtype=np.int64)
        self.tables = [self._table(mask, self.words) for mask in self.masks]
        # Items shorter than the seeds are looked up whole.
        for size in sorted(set(lengths[(lengths > 0) & (lengths < min(map(len, SEEDS)))].tolist())):
            self.masks.append(np.arange(size))
            self.tables.append(self._table(self.masks[-1], np.where(lengths[self.owner] == size, self.words, 0)))

    def _table(self, mask: np.ndarray, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted hashes and their places: all, and those that don't repeat the hash before them."""
        at, keys = self._keys(words, mask)
        order, first = np.argsort(keys, kind="stable"), _run_starts(at, keys)
        return [(keys[order], at[order]), (keys[order][first[order]], at[order][first[order]])]

    @staticmethod
    def _keys(words: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where every marked word is known, and the hashes there."""
        count = max(0, len(words) - int(mask[-1]))
        known = np.ones(count, dtype=bool)
        for offset in mask:
            known &= words[offset:offset + count] > 0
        at = np.flatnonzero(known)
        keys = np.zeros(len(at), dtype=np.uint64)
        for offset in mask:
            keys = (keys + words[at + offset].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return at, keys

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct ``(item, shift)`` rows: the item's words lie ``shift`` further on.

        Where both texts repeat one hash, the next place of both has the same shift,
        so one of the two is always the start of its run.
        """
        span, found = len(words) + len(self.words) + 1, [np.zeros(0, dtype=np.int64)]
        for mask, (every, starts) in zip(self.masks, self.tables):
            at, wanted = self._keys(words, mask)
            first = _run_starts(at, wanted)
            for (keys, places), at, wanted in ((every, at[first], wanted[first]), (starts, at[~first], wanted[~first])):
                low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
                ends = np.cumsum(high - low)
                cuts = np.searchsorted(ends, np.arange(PAIRS, ends[-1] + PAIRS, PAIRS)) + 1 if len(ends) else []
                for a, b in zip([0, *cuts], cuts):
                    times = (high - low)[a:b]
                    place = places[np.repeat(low[a:b] - np.cumsum(times) + times, times) + np.arange(times.sum())]
                    shift = np.repeat(at[a:b], times) - place + len(self.words)
                    found.append(np.unique(self.owner[place] * span + shift))
        item, shift = np.divmod(np.unique(np.concatenate(found)), span)
        return np.stack([item, shift - len(self.words)], axis=1)

    def search(self, text: str | None) -> list[tuple[int, int, int, int, int]]:
        """``(item_id, words, matched, first_word, last_word)`` of each item in ``text``."""
        words = np.fromiter((self.vocabulary.get(w, 0) for w in _words(text)), dtype=np.int64)
        best: dict[int, tuple[int, int, int, int]] = {}
        for item, shift in self._hits(words).tolist():
            low, high = self.spans[item]
            window = min(self.window, high - low)
            replaced = self.replaced if high - low >= min(map(len, SEEDS)) else 0
            start, end = max(0, low + shift), min(len(words), high + shift)
            if end - start < window:
                continue
            same = words[start:end] == self.words[start - shift:end - shift]
            sums = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(sums[window:] - sums[:-window] >= window - replaced)
            if len(good):
                inside = np.zeros(len(same) + 1, dtype=np.int64)
                np.add.at(inside, good, 1)
                np.add.at(inside, good + window, -1)
                covered = np.cumsum(inside[:-1]) > 0
                row = (int(covered.sum()), int((same & covered).sum()),
                       start + int(good[0]), start + int(good[-1]) + window - 1)
                best[item] = max(best.get(item, row), row)
        return [(self.ids[item], *row) for item, row in sorted(best.items())]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in lists of about ``block_chars`` characters, one held at a time."""
    block, size = [], 0
    for item_id, text in benchmark.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, replaced: int = 2,
                       block_chars: int = 8 << 20) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored.  A shared passage is a run of ``window`` words, or the
    whole item if that is shorter, in the same order with at most ``replaced``
    words different.  Case and punctuation don't count.  ``words`` is the length
    of the item's best overlap, ``matched`` its equal words, ``first_word`` and
    ``last_word`` its place in the document.  Null or empty texts match nothing.
    An item under 8 words, the length of a seed, must be there as it is; one of 8
    to 12 words may be missed if the replaced words leave no seed whole.

    The benchmark is sent to the tasks in blocks of bounded size; every block is
    held against all documents, whose texts are never shuffled.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    result = docs.sparkSession.createDataFrame([], SCHEMA)
    for number, block in enumerate(_blocks(items, block_chars)):
        index = sc.broadcast(PassageIndex(block, window, replaced))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist())
                        for hit in index.value.search(text)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)],
                        [c.split()[0] for c in SCHEMA.split(", ")])

        found = texts.mapInArrow(search, SCHEMA)
        result = found if number == 0 else result.unionByName(found)
    return result
