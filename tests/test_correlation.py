"""Correlation of vector positions equals the plain formulas."""

import math

import numpy as np
import pytest

from covisit.operators.correlation import vector_correlation


def _expected(rows, i, j):
    both = [(r[i], r[j]) for r in rows if r and len(r) > j and all(
        v is not None and math.isfinite(v) for v in (r[i], r[j]))]
    if not both:
        return 0, None, None
    x, y = np.array(both).T
    common = (x * y).sum() - x.sum() * y.sum() / len(x)
    plain = common / math.sqrt((x * x).sum() * (y * y).sum()) if x.any() and y.any() else None
    varied = len(set(x)) > 1 and len(set(y)) > 1
    return len(x), plain, np.corrcoef(x, y)[0, 1] if varied else None


def test_absent_numbers_and_short_lists(spark):
    rng = np.random.default_rng(3)
    rows = [list(map(float, rng.normal(5, 2, 6))) for _ in range(60)]
    for row in rows:
        row[2], row[3] = 7.1, 0.0
    rows[0][0], rows[1][1], rows[2][4] = None, math.nan, math.inf
    rows += [None, [], [1.0], [1.0, 2.0, None], [3.0] * 7, rows[5], rows[5]]
    found = vector_correlation(spark.createDataFrame([(r,) for r in rows], "v array<double>").repartition(5), "v")
    found = {(r.i, r.j): r for r in found.collect()}
    assert len(found) == 21
    for (i, j), row in found.items():
        n, plain, pearson = _expected(rows, i, j)
        assert row.n == n
        assert row.uncentered == (None if plain is None else pytest.approx(plain, abs=1e-9))
        assert row.pearson == (None if pearson is None else pytest.approx(pearson, abs=1e-9))


def test_a_thousand_positions(spark):
    rows = spark.range(300).selectExpr(
        "transform(sequence(0, 999), p -> CAST(xxhash64(id, p % 999) % 1000 AS double)) AS v")
    found = vector_correlation(rows, "v").cache()
    assert found.count() == 1_000 * 999 // 2
    assert [(r.i, r.j) for r in found.where("pearson > 0.999").collect()] == [(0, 999)]


def test_empty_table(spark):
    assert vector_correlation(spark.createDataFrame([], "v array<double>"), "v").count() == 0
