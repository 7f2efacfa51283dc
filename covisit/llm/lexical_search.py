"""Ranked search of whole texts by two trees, one over queries and one over documents.

Every tree node holds the greatest value that each term has below it.  The
product of two nodes' values bounds every score between their members, so a pair
of nodes whose bound stays below the weakest listed score of all its queries is
dropped with everything under it.  What remains is scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.llm.common import stored

FANOUT = 8
# Cells of the largest table of term values that a task holds at once.
CELLS = 4 << 20
# A null id sorts and is stored as this one.
NO_ID = (1 << 63) - 1
# One document in so many is searched first, to start with high scores to beat.
EARLY = 16

# Bytes that separate terms become spaces, and A-Z lower case; all bytes of
# characters beyond ASCII belong to terms.
_FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
              for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of digits, letters and anything beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: all terms of a document, and those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, numbers, counts, ends = [], [], [], [0]
            for text in batch[1]:
                found = terms(text.as_py())
                lengths.append(len(found))
                for term, times in Counter(found).items():
                    if (number := known.get(term)) is not None:
                        numbers.append(number)
                        counts.append(times)
                ends.append(len(numbers))
            cut = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(cut, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(cut, pa.array(counts, pa.int64()))],
                ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def _tree(rows: np.ndarray, least: int = 1) -> list[np.ndarray]:
    """Coordinate maxima of every node, from the rows themselves to at most ``least`` nodes."""
    levels = [rows]
    while len(levels[-1]) > least:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    return levels


class QueryTree:
    """Queries as 0/1 rows over their vocabulary, ordered so that neighbours share terms."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray):
        rows = np.zeros((len(queries), len(weights)))
        for row, numbers in zip(rows, queries):
            row[numbers] = 1
        # Neighbours in this order have their most telling terms in common.
        telling = [sorted(numbers, key=lambda n: -weights[n])[:3] for numbers in queries]
        self.order = np.array(sorted(range(len(queries)), key=lambda q: telling[q]), dtype=np.int64)
        self.weights, self.levels = weights, _tree(rows[self.order])

    def search(self, values: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Add the documents in ``values`` (a row of term values each) that ``best`` has room for."""
        order = np.argsort(values.sum(axis=1), kind="stable")[::-1]
        values, ids = values[order], ids[order]
        docs = _tree(values)
        depth = max(len(docs), len(self.levels))
        level = lambda tree, n: tree[min(n, len(tree) - 1)]
        d, q = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        for number in range(depth - 1, 0, -1):
            bounds = level(docs, number) @ level(self.levels, number).T
            weakest = np.minimum.reduceat(best.floors[self.order], np.arange(
                0, len(self.order), FANOUT ** min(number, len(self.levels) - 1)))
            keep = (bounds[d, q] >= weakest[q]) & (bounds[d, q] > 0)
            d, q = d[keep], q[keep]
            if not len(d):
                return
            d, q = self._children(d, q, docs, number)
        low = level(docs, 0)
        for query in np.unique(q):
            rows = d[q == query]
            best.add(self.order[query], low[rows] @ self.levels[0][query], ids[rows])

    def _children(self, d: np.ndarray, q: np.ndarray, docs: list[np.ndarray],
                  number: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of the two nodes' children; a tree that is already at its root's level stays."""
        def split(nodes: np.ndarray, other: np.ndarray, tree: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            if number > len(tree) - 1:
                return nodes, other
            below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = below < len(tree[number - 1])
            return below[inside], np.repeat(other, FANOUT)[inside]

        d, q = split(d, q, docs)
        q, d = split(q, d, self.levels)
        return d, q


class Best:
    """Each query's ``k`` highest scores so far, and the least score that can still enter."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors.copy(), k
        self.scores = [np.zeros(0)] * len(floors)
        self.ids = [np.zeros(0, dtype=np.int64)] * len(floors)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floors[query]
        if not good.any():
            return
        scores = np.concatenate([self.scores[query], scores[good]])
        ids = np.concatenate([self.ids[query], ids[good]])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[first], ids[first]
        if len(first) == self.k:
            self.floors[query] = max(self.floors[query], scores[first[-1]])


def _search(counts: DataFrame, tree: QueryTree, floors: np.ndarray, k: int, mean: tuple[int, int]) -> DataFrame:
    """The ``k`` best documents of every task for each query: ``query, doc_id, score``."""
    shared = counts.sparkSession.sparkContext.broadcast((tree, floors))
    documents, total = mean

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, floors = shared.value
        best, size = Best(floors, k), max(FANOUT, CELLS // max(1, len(tree.weights)))
        for whole in batches:
            for first in range(0, whole.num_rows, size):
                batch = whole.slice(first, size)
                ends = np.diff(batch["terms"].offsets.to_numpy())
                row = np.repeat(np.arange(batch.num_rows), ends)
                term, times = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
                length = batch["length"].to_numpy()
                norm = 50 + 50 * length * documents // max(1, total)
                values = np.zeros((batch.num_rows, len(tree.weights)))
                # Whole numbers below 2^53, so that the products of doubles are exact.
                values[row, term] = tree.weights[term] * (
                    1_000_000_000 * times // (1_000 * times + 20 * norm[row]))
                tree.search(values, batch["doc_id"].fill_null(NO_ID).to_numpy(), best)
        sizes = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64()),
             pa.array(np.concatenate(best.ids), pa.int64()),
             pa.array(np.concatenate(best.scores).astype(np.int64), pa.int64())], ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query long, doc_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _blocks(queries: DataFrame, most_terms: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """The queries' ids and terms in blocks of about ``most_terms``, one held at a time."""
    block, size = [], 0
    for item_id, text in queries.toLocalIterator():
        found = set(terms(text))
        if found:
            block.append((item_id, found))
            size += len(found)
        if size >= most_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, block_terms: int = 50_000) -> DataFrame:
    """Rows ``item_id, rank, doc_id, score``: each query's ``k`` highest-scoring documents.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other
    columns are ignored.  A query's terms count once each.  A term found ``tf``
    times in a document adds its weight times ``tf / (tf + m / 50)``, in whole
    millionths, where ``m`` runs from 50 for an empty text over 100 for one of mean
    length.  The weight is 1,000 times the logarithm of the share of documents
    without the term, rounded down.  Only scores above 0 are listed.  Equal scores
    are ordered by id; a null id comes last.  Null and empty texts have no terms.
    Queries without terms give no rows, repeated documents and queries one each.

    The queries are taken in blocks of bounded size, and each block's result is
    stored before the next is built.  Documents are read once a block, reduced to
    the counts of the block's terms, and never shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = queries.select(F.col("item_id").cast("long"), "text")
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(wanted, block_terms):
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(found for _, found in block))))}
        counts = stored(_term_counts(texts, vocabulary))
        documents, total = counts.agg(F.count(F.when(F.col("length") > 0, 1)),
                                      F.coalesce(F.sum("length"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary))
        # One row for each term of the block.
        for term, holding in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            weights[term] = math.floor(1_000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        tree = QueryTree([sorted(vocabulary[t] for t in found) for _, found in block], weights)

        some = counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(EARLY)) == 0)
        floors = np.ones(len(block))
        for query, score in _top(_search(some, tree, floors, k, (documents, total)), k).where(
                F.col("rank") == k).select("query", "score").collect():
            floors[query] = max(1, score)
        ids = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)], "query long, item_id long")
        best = _top(_search(counts, tree, floors, k, (documents, total)), k).join(F.broadcast(ids), "query")
        result = result.unionByName(stored(best.select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")))
    return result
