"""Similarity operators on small hand-built interactions."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from covisit.operators import similarity as sim

# Views of four items in six sessions.
INTERACTIONS = [
    ("tea", "m1"), ("cup", "m1"), ("tea", "m2"), ("pot", "m1"), ("jam", "m3"),
    ("cup", "m2"), ("tea", "m1"), ("jam", "m1"), ("pot", "m4"), ("cup", "m4"),
    ("jam", "m4"), ("pot", "m4"), ("cup", "m5"), ("tea", "m5"), ("jam", "m6"),
]

EXPECTED_SCORES = {
    ("jam", "cup"): (2, 4, 4, 0.333333, 0.5),
    ("pot", "cup"): (2, 2, 4, 0.5, 0.707107),
    ("pot", "jam"): (2, 2, 4, 0.5, 0.707107),
    ("tea", "cup"): (3, 3, 4, 0.75, 0.866025),
    ("tea", "jam"): (1, 3, 4, 0.166667, 0.288675),
    ("tea", "pot"): (1, 3, 2, 0.25, 0.408248),
}


@pytest.fixture()
def interactions(spark):
    return spark.createDataFrame(INTERACTIONS, "item string, session_id string")


def _scores(df):
    return {(r.p1, r.p2): (r.n_both, r.n1, r.n2, round(r.jaccard, 6), round(r.cosine, 6))
            for r in df.collect()}


def test_support_counts(interactions):
    got = {r.item: r.support for r in sim.support_counts(interactions).collect()}
    assert got == {"tea": 3, "cup": 4, "pot": 2, "jam": 4}


def test_item_support_rows_equal_support(interactions):
    rows = sim.item_support(interactions).collect()
    per_item = {}
    for r in rows:
        per_item.setdefault(r.item, set()).add((r.session_id, r.support))
    assert all(len(v) == next(iter(v))[1] for v in per_item.values())


def test_pair_scores(interactions):
    assert _scores(sim.pair_scores(interactions)) == EXPECTED_SCORES


@pytest.mark.parametrize("block_size", [1, 2, 3, 500])
def test_blocked_equals_unblocked(interactions, block_size):
    assert _scores(sim.pair_scores(interactions, block_size=block_size)) == EXPECTED_SCORES


def test_top_one_sided(interactions):
    top = sim.top_similar(sim.pair_scores(interactions), "jaccard", k=1)
    assert {(r.p1, r.p2) for r in top.collect()} == {("tea", "cup"), ("pot", "cup"), ("jam", "cup")}


def test_top_symmetric_breaks_ties_by_p2(interactions):
    top = sim.top_similar(sim.pair_scores(interactions), "jaccard", k=1, symmetric=True)
    assert {(r.p1, r.p2) for r in top.collect()} == {
        ("cup", "tea"), ("tea", "cup"), ("pot", "cup"), ("jam", "pot")}


def test_cosine_rank_tells_close_scores_apart(spark):
    # These two scores differ, yet are the same double.
    rows = [("x", "a", 12001, 14472, 28687), ("x", "b", 12039, 17849, 23407)]
    exact = max(rows, key=lambda r: Fraction(r[2] ** 2, r[3] * r[4]))[1]
    for names in ("ab", "ba"):
        named = [("x", names["ab".index(r[1])], *r[2:]) for r in rows]
        df = spark.createDataFrame(named, "p1 string, p2 string, n_both long, n1 long, n2 long")
        df = df.withColumn("cosine", sim.cosine_expr(F.col("n_both"), F.col("n1"), F.col("n2")))
        best = sim.top_similar(df, "cosine", k=1).first()
        assert best.p2 == names["ab".index(exact)]


def test_string_order_of_numeric_ids(spark):
    df = spark.createDataFrame([("9", "s"), ("10", "s")], "item string, session_id string")
    row = sim.cooccurrence(df).collect()[0]
    assert (row.p1, row.p2, row.n_both) == ("9", "10", 1)


def test_long_session_spans_blocks(spark):
    # One session of 1,001 distinct items: 500,500 pairs over three blocks.
    items = spark.range(1001).select(
        F.format_string("i%04d", "id").alias("item"), F.lit("s").alias("session_id"))
    counts = sim.cooccurrence(items, block_size=500)
    assert counts.count() == 500500
    assert counts.where("n_both != 1 OR p1 <= p2").count() == 0


def test_cosine_ties_ranked_exactly(spark):
    # 1/sqrt(2*2) and 2/sqrt(4*4) are both exactly 0.5; 3/sqrt(18) and
    # 1/sqrt(2) are equal but may round differently: ties go by p2.
    scores = spark.createDataFrame(
        [("z", "b", 3, 3, 6), ("z", "a", 1, 1, 2)],
        "p1 string, p2 string, n_both long, n1 long, n2 long")
    scores = scores.withColumn("cosine", sim.cosine_expr(F.col("n_both"), F.col("n1"), F.col("n2")))
    top = sim.top_similar(scores, "cosine", k=2).orderBy("rank").collect()
    assert [r.p2 for r in top] == ["a", "b"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from(["1", "2", "3", "4"])),
                min_size=1, max_size=30),
       st.integers(min_value=1, max_value=4))
def test_properties(spark, rows, block_size):
    df = spark.createDataFrame(rows, "item string, session_id string")
    scores = sim.pair_scores(df, block_size=block_size).collect()
    for r in scores:
        assert 0 < r.jaccard <= r.cosine + 1e-12 <= 1 + 1e-12
        assert r.n_both <= min(r.n1, r.n2)
    doubled = sim.pair_scores(df.union(df), block_size=1).collect()
    assert sorted(scores) == sorted(doubled)


def test_units_hold_at_most_block_size_items(spark):
    # One long session plus short ones: every join unit (session, i, j) takes
    # at most block_size items from each side.
    long_session = spark.range(1234).select(
        F.format_string("i%05d", "id").alias("item"), F.lit("crawler").alias("session_id"))
    short = spark.createDataFrame([("a", "s1"), ("b", "s1"), ("c", "s2")],
                                  "item string, session_id string")
    tagged = long_session.unionByName(short)
    left, right = sim._session_blocks(tagged, 100, [])
    for side in (left, right):
        biggest = side.groupBy("session_id", "_bi", "_bj").count().agg(F.max("count")).first()[0]
        assert biggest <= 100
    assert sim.cooccurrence(tagged, block_size=100).count() == 1234 * 1233 // 2 + 1


def test_cosine_of_very_popular_items(spark):
    from covisit.operators.similarity import cosine_expr, top_similar
    big = 5_000_000_000
    rows = [("z", "a", big - 2, big, big), ("z", "b", big - 1, big, big), ("z", "c", big - 1, big, big), ("z", "d", 3, big, 9)]
    scores = spark.createDataFrame(rows, "p1 string, p2 string, n_both long, n1 long, n2 long")
    scores = scores.withColumn("cosine", cosine_expr(scores.n_both, scores.n1, scores.n2))
    got = sorted(top_similar(scores, "cosine").collect(), key=lambda r: r.rank)
    assert [r.p2 for r in got] == ["b", "c", "a", "d"] and 0.99 < got[0].cosine <= 1


def test_mirroring_reads_the_pairs_once(spark):
    scores = spark.createDataFrame([("b", "a", 1, 2, 3)], "p1 string, p2 string, n_both long, n1 long, n2 long")
    both = sim.mirror_pairs(scores)
    assert sorted(map(tuple, both.collect())) == [("a", "b", 1, 3, 2), ("b", "a", 1, 2, 3)]
    assert "Union" not in both._jdf.queryExecution().analyzed().toString()


def test_blocks_need_only_the_size_of_a_session(spark):
    tagged = spark.createDataFrame([("a", "s1"), ("b", "s1")], "item string, session_id string")
    left, _ = sim._session_blocks(tagged, 100, [])
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_a_session_sends_one_list_per_item(spark):
    # Made up for the test: five items seen together make ten pairs, but four lists.
    tagged = spark.createDataFrame([(i, "s1", 1) for i in "abcde"], "item string, session_id string, support long")
    lists = sim.partner_lists(tagged, 100).collect()
    assert sorted((r.p1, "".join(sorted(p.item for p in r.partners))) for r in lists) == [
        ("b", "a"), ("c", "ab"), ("d", "abc"), ("e", "abcd")]


def test_lists_spread_over_tasks_give_the_same_scores(interactions, monkeypatch):
    monkeypatch.setattr(sim, "LISTS_PER_TASK", 1)
    assert _scores(sim.pair_scores(interactions)) == EXPECTED_SCORES


@pytest.mark.parametrize("metric", ["jaccard", "cosine"])
def test_coarse_key_is_the_first_part_of_the_exact_one(spark, metric):
    rows = [(1, 3, 7), (5, 5, 5), (12001, 14472, 28687), (90_000, 90_000, 90_000), (7, 90_000, 89_999), (3, 90_001, 8)]
    scores = spark.createDataFrame(rows, "n_both long, n1 long, n2 long")
    got = scores.select(sim.coarse_key(metric).alias("coarse"), sim.rank_key(metric)["col1"].alias("exact")).collect()
    assert all(r.coarse == int(r.exact) for r in got)


def test_support_shares_the_shuffle_of_its_rows(spark):
    rows = spark.createDataFrame([("A", "s"), ("B", "s"), ("A", "t"), ("A", "t")], "item string, session_id string")
    tagged = sim.item_support(rows)
    assert sorted(map(tuple, tagged.collect())) == [("A", "s", 2), ("A", "t", 2), ("B", "s", 1)]
    assert "ReusedExchange" in tagged._jdf.queryExecution().executedPlan().toString()


def test_ranking_shuffles_counts_but_no_scores(spark, tmp_dir):
    rows = spark.createDataFrame([("A", "s"), ("B", "s"), ("A", "t")], "item string, session_id string")
    sim.pair_scores(rows).write.parquet(f"{tmp_dir}/scores")
    best = sim.top_similar(spark.read.parquet(f"{tmp_dir}/scores"), "cosine", symmetric=True)
    assert {(r.p1, r.p2, r.rank) for r in best.collect()} == {("A", "B", 1), ("B", "A", 1)}
    assert all(abs(r.cosine - 0.5 ** 0.5) < 1e-12 and r.jaccard == 0.5 for r in best.collect())
    below = best._jdf.queryExecution().optimizedPlan().toString().rsplit("Window", 1)[1].splitlines()[1]
    assert "n_both" in below and "cosine" not in below and "jaccard" not in below
