"""Session operators on hand-built page views."""

import pytest
from pyspark.sql import functions as F

from covisit.operators import sessions as ses
from covisit.operators.views import valid_views

# Page views: the interactions of test_similarity with the row number as time.
VIEWS = [
    ("tea", "m1"), ("cup", "m1"), ("tea", "m2"), ("pot", "m1"), ("jam", "m3"),
    ("cup", "m2"), ("tea", "m1"), ("jam", "m1"), ("pot", "m4"), ("cup", "m4"),
    ("jam", "m4"), ("pot", "m4"), ("cup", "m5"), ("tea", "m5"), ("jam", "m6"),
]


@pytest.fixture()
def views(spark):
    rows = [(s, i, f"{n:02d}") for n, (i, s) in enumerate(VIEWS, start=1)]
    return spark.createDataFrame(rows, "session_id string, sku string, time string")


def _counts(df):
    return {(r.p1, r.p2): r.n for r in df.collect()}


def test_session_sequences(views):
    got = {r.session_id: r["items"] for r in ses.session_sequences(views).collect()}
    assert got == {"m1": ["tea", "cup", "pot", "tea", "jam"], "m2": ["tea", "cup"], "m3": ["jam"],
                   "m4": ["pot", "cup", "jam", "pot"], "m5": ["cup", "tea"], "m6": ["jam"]}


def test_transitions_skip_first(views):
    got = _counts(ses.view_transitions(views, skip_first=True))
    assert got == {("cup", "jam"): 1, ("cup", "pot"): 1, ("jam", "pot"): 1, ("pot", "tea"): 1,
                   ("tea", "jam"): 1}


def test_transitions_all(views):
    got = _counts(ses.view_transitions(views, skip_first=False))
    assert got == {("cup", "jam"): 1, ("cup", "pot"): 1, ("cup", "tea"): 1, ("jam", "pot"): 1,
                   ("pot", "cup"): 1, ("pot", "tea"): 1, ("tea", "cup"): 2, ("tea", "jam"): 1}


def test_transitions_edge_cases(spark):
    # A blank view is removed first, so its neighbours become adjacent;
    # repeats make no transition; a quoted code loses its quotes afterwards.
    rows = [("s1", "A", "1"), ("s1", " ", "2"), ("s1", "B", "3"),
            ("s2", "A", "1"), ("s2", "A", "2"), ("s2", "B", "3"),
            ("s3", '"X"', "1"), ("s3", "X", "2"),
            ("s4", "A", None)]
    df = spark.createDataFrame(rows, "session_id string, sku string, time string")
    assert _counts(ses.view_transitions(df, skip_first=False)) == {
        ("A", "B"): 2, ("X", "X"): 1}


def test_sequence_lines_round_trip(views):
    lines = ses.sequence_lines(ses.session_sequences(views))
    assert _counts(ses.sequence_line_transitions(lines)) == _counts(
        ses.view_transitions(views, skip_first=True))


def test_ordered_pairs(spark):
    rows = [("s", "A", "1"), ("s", "B", "2"), ("s", " ", "3"), ("s", "A", "4")]
    df = spark.createDataFrame(rows, "session_id string, sku string, time string")
    assert _counts(ses.ordered_pair_counts(df)) == {("A", "B"): 1, ("A", "A"): 1, ("B", "A"): 1}


@pytest.mark.parametrize("block_size", [1, 2, 500])
def test_ordered_pairs_sum(views, block_size):
    total = sum(ses.ordered_pair_counts(views, block_size=block_size).toPandas()["n"])
    assert total == 10 + 1 + 6 + 1     # pairs of the sessions with two views or more


def test_ordered_pairs_of_a_long_session_are_not_formed_one_by_one(spark):
    # 100,000 views of three items make 5,000 million pairs of places.
    views = spark.range(100_000).select(
        F.lit("s").alias("session_id"), F.format_string("i%d", F.col("id") % 3).alias("sku"),
        F.format_string("%06d", "id").alias("time"))
    got = _counts(ses.ordered_pair_counts(views))
    assert len(got) == 9 and sum(got.values()) == 100_000 * 99_999 // 2
    assert got["i0", "i0"] == 33_334 * 33_333 // 2 and got["i0", "i1"] == 33_333 * 33_334 // 2


def test_item_sessions_index(spark):
    rows = [("s2", "A", None), ("s1", "A", "t"), (" ", "A", "t"), ("s1", "A", "t"),
            (" ", "B", "t"), (None, "C", "t")]
    df = spark.createDataFrame(rows, "session_id string, sku string, time string")
    got = {r.item: r.sessions for r in ses.item_sessions_index(df).collect()}
    assert got == {"A": "s1, s1, s2", "B": ""}


def test_session_item_bags(spark):
    rows = [("s", "B", "1"), ("s", " ", "2"), ("s", "A", "3"), ("s", "B", "4")]
    df = spark.createDataFrame(rows, "session_id string, sku string, time string")
    r = ses.session_item_bags(df).collect()[0]
    assert r.items == [" ", "A", "B", "B"] and r.items_text == " , A, B, B, "


def test_valid_views_keeps_values(spark):
    rows = [("s", " A", "t"), ("\t", "A", "t"), ("s", "", "t"), ("s", "A", None)]
    df = spark.createDataFrame(rows, "session_id string, sku string, time string")
    assert [(r.session_id, r.item) for r in valid_views(df).collect()] == [("s", " A")]


def test_adjacent_pairs_short_lists(spark):
    df = spark.createDataFrame([([],), (["x"],), (["x", "y"],), (["x", "y", "z"],)],
                               "t array<string>")
    got = [len(r.p) for r in df.select(ses.adjacent_token_pairs(F.col("t"), 1).alias("p")).collect()]
    assert got == [0, 0, 0, 1]


def test_neighbours(spark, views):
    from covisit.operators.ordering import with_neighbours
    got = with_neighbours(views, ["session_id"], [F.col("time").asc(), F.col("sku").asc()], ["sku"])
    rows = sorted((r.session_id, r.time, r.sku, r.next_sku, r.is_first) for r in got.collect())
    assert rows[:3] == [("m1", "01", "tea", "cup", True), ("m1", "02", "cup", "pot", False),
                        ("m1", "04", "pot", "tea", False)]
    assert sum(r[4] for r in rows) == 6 and sum(r[3] is None for r in rows) == 6


def test_hot_session_is_spread_over_tasks(spark):
    # One session holds half of all views, and a quarter of its views are equal.
    from covisit.operators.ordering import _sorted_checkpoint, with_group_rank, with_neighbours
    n = 40_000
    views = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("s"),
        F.when(F.col("id") % 8 == 0, 0).otherwise(F.col("id")).alias("t"))
    order = [F.col("t").asc()]
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = _sorted_checkpoint(views, [F.col("s").asc(), *order]).groupBy("_part").count()
        sizes = [r["count"] for r in parts.collect()]
        assert len(sizes) > 4 and max(sizes) < 2 * n / len(sizes)
        ranked = with_group_rank(views, ["s"], order).where("s = 'hot'")
        assert ranked.agg(F.count("*"), F.countDistinct("rank0"), F.max("rank0"),
                          F.max("group_size")).first() == (n // 2, n // 2, n // 2 - 1, n // 2)
        steps = with_neighbours(views, ["s"], order, ["t"]).where("s = 'hot'")
        assert steps.agg(F.count_if(F.col("is_first")), F.count_if(F.col("next_t").isNull()),
                         F.count_if(F.col("next_t") < F.col("t"))).first() == (1, 1, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_scan_skip_and_limit(spark):
    from covisit.operators.views import scan
    df = spark.range(10).select(F.col("id").alias("view_id"), (F.col("id") % 3).alias("k"))
    page = scan(df, where=F.col("k") != 0, fields=["view_id"], sort=[F.col("view_id").desc()],
                skip=2, limit=3)
    assert [r.view_id for r in page.collect()] == [5, 4, 2]
    assert scan(df, skip=0, limit=0).count() == 10
    assert [r.view_id for r in scan(df, sort=["view_id"], skip=8).collect()] == [8, 9]


def test_weighted_transitions_count_each_list_alone(spark):
    rows = [("s", "A", "1", -1), ("s", "C", "3", -1),
            ("s", "A", "1", 1), ("s", "B", "2", 1), ("s", "C", "3", 1), ("s", "A", "4", 1), ("s", "B", "5", 1)]
    views = spark.createDataFrame(rows, "session_id string, sku string, time string, sign int")
    got = ses.view_transitions(views, skip_first=False, weight="sign").collect()
    assert {(r.p1, r.p2): r.n for r in got} == {("A", "C"): -1, ("A", "B"): 2, ("B", "C"): 1, ("C", "A"): 1}
