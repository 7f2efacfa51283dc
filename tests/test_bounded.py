"""Bounded ranking equals ranking all pairs, and counts fewer of them."""

import pytest

from covisit.operators import similarity as sim
from covisit.operators.bounded import pairs_within_bounds, top_similar_bounded


@pytest.fixture(scope="module")
def interactions(spark):
    # Ten items share most of their sessions; every such group is half as popular as the last.
    return (spark.range(640).selectExpr("CAST(id AS string) AS session_id", "id", "explode(sequence(0, 59)) AS n")
            .where("id % shiftleft(1, n DIV 10) = 0 AND pmod(xxhash64(id, n), 10) > 0")
            .selectExpr("concat('i', pmod(n * 37, 61)) AS item", "session_id").cache())


@pytest.mark.parametrize("metric,symmetric", [("jaccard", False), ("cosine", True)])
def test_equals_ranking_of_all_pairs(interactions, metric, symmetric):
    columns = ["p1", "p2", "rank", "n_both", metric]
    every = sim.pair_scores(interactions)
    expected = sim.top_similar(every, metric, 5, symmetric).select(columns).collect()
    found = top_similar_bounded(interactions, metric, 5, symmetric).select(columns).collect()
    assert sorted(found) == sorted(expected)
    assert pairs_within_bounds(interactions, metric, 5, symmetric).count() < 0.8 * every.count()
