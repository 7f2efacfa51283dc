"""Tag neighbours and the session index on hand-built rows."""

import random

from pyspark.sql import functions as F

from covisit.operators.session_index import read_session_index, score_pairs, write_session_index
from covisit.operators.tags import nearest_by_tags


def test_nearest_by_tags_equals_brute_force(spark):
    draw = random.Random(1)
    # One tag is in nearly every set, and some sets are equal or empty.
    sets = {f"p{n:03}": sorted({"all"} if draw.random() < 0.9 else set()) + sorted(
        {f"t{int(draw.random() ** 2 * 40)}" for _ in range(draw.randint(0, 6))}) for n in range(250)}
    records = spark.createDataFrame(list(sets.items()), "sku string, tag_set array<string>")
    got = {}
    for r in nearest_by_tags(records, records.where("sku < 'p060'"), 9).collect():
        got.setdefault(tuple(sorted(r.tag_set)), []).append((-r.similarity, r.sku))
    for sku in list(sets)[:60]:
        own = set(sets[sku])
        near = sorted((-len(own & set(s)) / len(own | set(s)), other) for other, s in sets.items() if own & set(s))
        assert sorted(got.get(tuple(sorted(own)), [])) == near[:9]


def test_pieces_stay_small_and_score_like_whole_sets(spark, tmp_dir):
    sizes = {"hot": 900, "warm": 60, "rare": 3}
    draw = random.Random(2)
    sessions = {item: set(draw.sample(range(1_000), n)) for item, n in sizes.items()}
    rows = [(item, f"s{n}") for item, some in sessions.items() for n in some] + [("rare", "s1"), ("rare", "s1")]
    sessions["rare"].add(1)
    write_session_index(spark.createDataFrame(rows, "item string, session_id string"), f"{tmp_dir}/index", piece=64)
    index = read_session_index(spark, f"{tmp_dir}/index")
    assert index.agg(F.max(F.size("sessions"))).first()[0] <= 64 and index.where("item = 'hot'").count() == 32
    asked = [("hot", "rare"), ("rare", "hot"), ("hot", "warm"), ("hot", "hot"), ("warm", "none"), ("none", "none"), (None, "hot")]
    pairs = spark.createDataFrame([(n, *p) for n, p in enumerate(asked)], "pair_id long, x string, y string")
    for r in score_pairs(pairs, index, "x", "y").collect():
        a, b = sessions.get(r.x, set()), sessions.get(r.y, set())
        assert (r.n_a, r.n_b, r.n_both) == (len(a), len(b), len(a & b))
        assert r.jaccard == (len(a & b) / len(a | b) if a | b else None)


def test_pairs_of_popular_items_do_not_carry_their_sessions(spark, tmp_dir):
    held = {"a": range(0, 90), "b": range(30, 120), "c": range(85, 95), "d": range(200, 203)}
    rows = [(item, f"s{n}") for item, some in held.items() for n in some]
    write_session_index(spark.createDataFrame(rows, "item string, session_id string"), f"{tmp_dir}/index")
    index = read_session_index(spark, f"{tmp_dir}/index")
    pairs = spark.createDataFrame([(x, y) for x in held for y in held], "x string, y string")
    for frequent in (0, 20, 512):
        scored = score_pairs(pairs, index, "x", "y", frequent=frequent)
        assert {(r.x, r.y): r.n_both for r in scored.collect()} == {
            (x, y): len(set(held[x]) & set(held[y])) for x in held for y in held}
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" not in plan
