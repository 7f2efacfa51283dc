"""Recommendations for sessions, and purchases of the sessions that viewed an item."""

import pytest

from covisit.plans import recommendations as rec

# Made up for the test.
VIEWS = [("s1", "tea"), ("s1", "cup"), ("s2", "tea"), ("s3", "jam"), ("s3", "cup"), ("s3", "tea"), ("s4", "pot")]
NEIGHBOURS = [("tea", "cup", 0.5), ("tea", "pot", 0.25), ("cup", "pot", 0.125), ("cup", "jam", 0.5), ("jam", "tea", 0.75)]


@pytest.mark.parametrize("groups", [1, 7])
def test_recommend(spark, monkeypatch, groups):
    monkeypatch.setattr(rec, "MIN_GROUPS", groups)
    got = rec.recommend(spark.createDataFrame(VIEWS, "session_id string, item string"),
                        spark.createDataFrame(NEIGHBOURS, "p1 string, p2 string, cosine double"))
    assert sorted((r.session_id, r["rank"], r.item, r.score) for r in got.collect()) == [
        ("s1", 1, "jam", 0.5), ("s1", 2, "pot", 0.375), ("s2", 1, "cup", 0.5), ("s2", 2, "pot", 0.25),
        ("s3", 1, "pot", 0.375)]
    # A popular item's list is not copied for tasks that may not need it.
    assert "_salt" not in got._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("long_session", [1, 500])
def test_view_to_buy(spark, monkeypatch, long_session):
    monkeypatch.setattr(rec, "LONG_SESSION", long_session)
    views = spark.createDataFrame([(i, s, item, "2026-03-02T00:00:00Z") for i, (s, item) in enumerate(VIEWS)],
                                  "view_id long, session_id string, sku string, time string")
    lines = spark.createDataFrame([(1, '"b1","tea-x,pot-y"'), (2, "b2,pot-z"), (3, "b3,jam")], "line_id long, line string")
    purchases = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "s9")], "line_id long, session_id string")
    got = rec.view_to_buy(views, lines, purchases).collect()
    assert sorted((r.p1, r.p2, r.n, r["rank"]) for r in got) == [
        ("cup", "pot", 1, 1), ("cup", "tea", 1, 2), ("tea", "pot", 2, 1)]
