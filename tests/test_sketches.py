"""Approximate jobs checked against the exact answers."""

import pytest
from pyspark.sql import functions as F

from covisit.operators import similarity as sim
from covisit.operators.sketches import approx_similar_items, approx_support
from covisit.plans.similar_items import interactions_from_views
from covisit.sources import read_view_table


def test_approx_support_within_five_percent(spark, data_dir):
    inter = interactions_from_views(read_view_table(spark, f"{data_dir}/sf0.01"))
    exact = sim.support_counts(inter)
    est = approx_support(inter.union(inter))
    joined = exact.join(est, "item", "full")
    assert joined.where(F.col("support").isNull() | F.col("support_est").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("support_est") / F.col("support") - 1))).first()[0]
    assert worst <= 0.05


def test_minhash_finds_identical_sets(spark):
    # Items a, b share every session; c shares one of three; d shares none.
    rows = [(i, s) for s in ("1", "2", "3") for i in ("a", "b")] + [("c", "1"), ("c", "9"),
                                                                  ("c", "8"), ("d", "7")]
    df = spark.createDataFrame(rows, "item string, session_id string")
    got = {(r.p1, r.p2): r.jaccard_est for r in approx_similar_items(df, k=5).collect()}
    assert got[("b", "a")] == 1.0
    assert all(p2 != "d" and p1 != "d" for p1, p2 in got)


@pytest.mark.parametrize("sketch_size,found_share", [(512, 0.95), (64, 0.8)])
def test_sketches_find_the_exact_top_twenty(spark, data_dir, sketch_size, found_share):
    inter = interactions_from_views(read_view_table(spark, f"{data_dir}/sf0.01"))
    approx = approx_similar_items(inter, k=20, sketch_size=sketch_size)
    exact = sim.top_similar(sim.pair_scores(inter), "jaccard", 20)
    found = exact.join(approx, ["p1", "p2"], "left_semi").count()
    assert found >= found_share * exact.count()


def test_sketches_find_neighbours_of_the_most_viewed_items(spark, data_dir):
    inter = interactions_from_views(read_view_table(spark, f"{data_dir}/sf0.1"))
    popular = [r["item"] for r in sim.support_counts(inter).orderBy(F.desc("support"), "item").take(12)]
    exact = sim.top_similar(sim.pair_scores(inter), "jaccard", 20).where(F.col("p1").isin(popular)).cache()
    found = exact.join(approx_similar_items(inter, k=20), ["p1", "p2"], "left_semi").count()
    assert found >= 0.9 * exact.count()


def test_frequent_words_stay_within_their_bounds(spark):
    import random
    from collections import Counter

    from covisit.operators.sketches import frequent_words
    draw = random.Random(3)
    words = [f"w{int(1 / (draw.random() + 0.002))}" if draw.random() < 0.7 else f"once{n}" for n in range(30_000)]
    texts = [(" \t".join(words[n:n + 50]),) for n in range(0, len(words), 50)] + [(None,), ("",)]
    docs = spark.createDataFrame(texts, "text string").repartition(7)
    true, found = Counter(words), {r.word: r.n_est for r in frequent_words(docs, "text", one_in=100, counters=500).collect()}
    assert {w for w, n in true.items() if n >= len(words) / 100} <= set(found)
    assert all(true[w] >= len(words) / 200 and 0 <= true[w] - n <= len(words) / 500 for w, n in found.items())
    assert frequent_words(docs.where("text is null"), "text").count() == 0


def test_complete_sketches_need_no_index(spark, monkeypatch):
    from covisit.operators import sketches
    looked_up = []
    score = sketches.score_pairs
    monkeypatch.setattr(sketches, "score_pairs", lambda pairs, *rest: looked_up.append(pairs.count()) or score(pairs, *rest))
    df = spark.createDataFrame([(i, f"s{n}") for i, some in (("a", 3), ("b", 2), ("c", 9)) for n in range(some)],
                               "item string, session_id string")
    got = {(r.p1, r.p2): (r.n_both, r.n1, r.n2) for r in sketches.likely_neighbours(df, 5, sketch_size=4).collect()}
    assert {pair: n for pair, n in got.items() if pair == ("b", "a")} == {("b", "a"): (2, 2, 3)}
    assert looked_up == [len(got) - 1] and all(n == (min(n[1:]), *n[1:]) for n in got.values())
