"""Approximate answers for view logs too large for exact counting."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.session_index import read_session_index, score_pairs, write_session_index
from covisit.operators.similarity import (
    DEFAULT_BLOCK_SIZE,
    blocked_group_pairs,
    cosine_expr,
    item_sessions,
    jaccard_expr,
    top_similar,
)
from covisit.session import scratch_dir


def approx_support(interactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sessions per item from HLL sketches.

    Uses Spark's DataSketches HLL aggregate: small session sets are held as
    exact hash lists, large ones as ``2^lg_config_k`` registers (about 0.8%
    standard error at the default), and partial sketches merge before the
    shuffle, so a hot item costs one bounded sketch per task.  Repeat views
    cannot inflate the estimate.
    """
    sketch = F.hll_sketch_agg(F.col("session_id"), lg_config_k)
    return interactions.groupBy("item").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("support_est"))


def session_sketches(interactions: DataFrame, size: int = 512) -> DataFrame:
    """The ``size`` sessions of smallest hash of every item (a bottom-k MinHash sketch).

    Columns ``item, session_id, rate, support_est``.  All items share one hash,
    so a session that two items have in common is in both sketches or, beyond
    the smaller ``rate``, in neither.  ``rate`` is the share of hash values that
    the sketch covers: 1 for an item with at most ``size`` sessions, whose sketch
    is complete.  Spark cuts to the smallest hashes before the shuffle, which
    it does for sizes below 1,000.
    """
    place = F.shiftrightunsigned(F.xxhash64("session_id"), 11) / F.lit(float(1 << 53))
    of_item = Window.partitionBy("item")
    smallest = (item_sessions(interactions).withColumn("_place", place)
                .withColumn("_rank", F.row_number().over(of_item.orderBy("_place", "session_id")))
                .where(F.col("_rank") <= size + 1))
    found = F.max("_rank").over(of_item)
    rate = F.when(found > size, F.max("_place").over(of_item)).otherwise(1.0)
    return (smallest.withColumn("rate", rate)
            .withColumn("support_est", F.least(found, F.lit(size)) / F.col("rate"))
            .where(F.col("_rank") <= size).drop("_place", "_rank"))


def likely_neighbours(interactions: DataFrame, k: int, sketch_size: int = 512,
                      symmetric: bool = False) -> DataFrame:
    """The ``k`` neighbours of each item that its sketch ranks highest, scored on all sessions.

    Columns ``p1, p2, n_both, n1, n2, jaccard, cosine``.  Every two items whose sketches
    share a session get an estimate: the shared sessions over the smaller of the two
    rates stand for the common sessions.  Pairing is that of the exact job, on at most
    ``sketch_size`` sessions an item.

    Two complete sketches hold all common sessions, so only the other pairs are scored
    from the index.
    """
    spark = interactions.sparkSession
    pairs = blocked_group_pairs(session_sketches(interactions, sketch_size), DEFAULT_BLOCK_SIZE,
                                ["rate", "support_est"])
    shared = pairs.groupBy("p1", "p2", "rate_1", "rate_2", "support_est_1", "support_est_2").agg(
        F.count(F.lit(1)).alias("shared"))
    n1, n2 = F.col("support_est_1"), F.col("support_est_2")
    both = F.least(F.col("shared") / F.least("rate_1", "rate_2"), n1, n2)
    complete = F.least("rate_1", "rate_2") == 1
    estimated = shared.select(
        "p1", "p2", (both / (n1 + n2 - both)).alias("estimate"), F.when(complete, F.col("shared")).alias("shared"),
        *[F.when(complete, n).cast("long").alias(name) for n, name in ((n1, "n1"), (n2, "n2"))])
    likely = top_similar(estimated, "estimate", k, symmetric=symmetric).drop("estimate", "rank")

    folder = scratch_dir(spark, "likely_neighbours")
    likely.write.parquet(f"{folder}/candidates")
    candidates = spark.read.schema(likely.schema).parquet(f"{folder}/candidates")
    write_session_index(interactions, f"{folder}/sessions")
    scored = score_pairs(candidates.where("shared is null").select("p1", "p2"),
                         read_session_index(spark, f"{folder}/sessions"), "p1", "p2")
    n_both, n1, n2 = F.col("shared"), F.col("n1"), F.col("n2")
    known = candidates.where("shared is not null").select(
        "p1", "p2", n_both.alias("n_both"), "n1", "n2", jaccard_expr(n_both, n1, n2).alias("jaccard"),
        cosine_expr(n_both, n1, n2).alias("cosine"))
    return known.unionByName(scored.withColumnsRenamed({"n_a": "n1", "n_b": "n2"}))


def approx_similar_items(interactions: DataFrame, k: int = 20, sketch_size: int = 512,
                         symmetric: bool = False, candidates: int = 5) -> DataFrame:
    """Approximate top-``k`` Jaccard neighbours from sketches of each item's sessions.

    Columns ``p1, p2, jaccard_est, rank``.  The sketches propose ``candidates * k``
    neighbours of each item and all sessions decide, so only a neighbour that the sketches
    rank far too low is missed.  By default an item ranks only neighbours that sort
    below it, like the exact job; ``symmetric=True`` looks both ways.
    """
    best = top_similar(likely_neighbours(interactions, k * candidates, sketch_size, symmetric), "jaccard", k)
    return best.select("p1", "p2", F.col("jaccard").alias("jaccard_est"), "rank")


_WORD = re.compile(r"[^ \t\n\r\f]+")


def _keep_largest(counts: Counter, size: int) -> Counter:
    """At most ``size`` counters: all lose the count of the first one beyond them.

    Each such step takes its loss from ``size + 1`` counters, so all losses of a
    word together stay below the words counted over ``size + 1``.
    """
    if len(counts) <= size:
        return counts
    loss = nlargest(size + 1, counts.values())[-1]
    return Counter({word: n - loss for word, n in counts.items() if n > loss})


def frequent_words(docs: DataFrame, text: str, one_in: int = 1_000, counters: int | None = None) -> DataFrame:
    """Rows ``word, n_est``: the words that make up at least one in ``one_in`` of all words.

    Words are runs of characters other than space, tab, line feed, carriage return and
    form feed.  A task holds at most twice ``counters`` words beside those of one text
    part, however many there are.  ``n_est`` is never above the true count and below it
    by at most all words over ``counters`` (10 times ``one_in`` by default).  No word
    under half of the wanted share is listed.  Null texts have no words.
    """
    size = counters or 10 * one_in

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for value in batch[0]:
                for part in _WORD.finditer(value.as_py() or ""):
                    counts[part[0]] += 1
                    total += 1
                    if len(counts) > 2 * size:
                        counts = _keep_largest(counts, size)
        counts = _keep_largest(counts, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *counts], pa.string()), pa.array([total, *counts.values()], pa.int64())], ["word", "n"])

    # The row without a word holds the number of all words.
    summed = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_est"))
    found = summed.where("word is null").select(F.col("n_est").alias("total"))
    least = F.col("total") / one_in - F.col("total") / size
    return (summed.where("word is not null").join(F.broadcast(found), F.col("n_est") >= least)
            .select("word", "n_est"))
