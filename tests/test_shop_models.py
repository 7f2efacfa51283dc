import numpy as np

from covisit.operators.attention import link_attention
from covisit.operators.factors import view_factors
from covisit.operators.rules import association_rules
from covisit.plans.clean_views import run_clean_views
from covisit.plans.shop_models import product_sets, view_counts
from covisit.sources import read_view_table


def balance(links, follow=0.85):
    """Attention by solving the balance equations of all items at once."""
    items = sorted({i for a, b, _ in links for i in (a, b)})
    place = {item: i for i, item in enumerate(items)}
    moves = np.zeros((len(items), len(items)))
    for a, b, n in links:
        moves[place[b], place[a]] += n
    out = moves.sum(axis=0)
    moves = np.where(out > 0, follow * moves / np.where(out > 0, out, 1) + (1 - follow) / len(items),
                     1 / len(items))
    equations = np.vstack([moves - np.eye(len(items)), np.ones(len(items))])
    scores = np.linalg.lstsq(equations, np.append(np.zeros(len(items)), 1.0), rcond=None)[0]
    return dict(zip(items, scores))


def test_attention_solves_the_balance_equations(spark):
    # b links to itself, d has no links, and e is never linked to.
    links = [("a", "b", 3), ("a", "c", 1), ("b", "b", 5), ("b", "a", 1), ("c", "d", 2), ("e", "a", 7)]
    scores = link_attention(spark.createDataFrame(links, "p1 string, p2 string, n long"), tolerance=1e-5)
    got = {r.item: r.score for r in scores.collect()}
    want = balance(links)
    assert got.keys() == want.keys()
    assert sum(abs(got[i] - want[i]) for i in want) < 1e-5


def test_attention_without_links(spark):
    assert link_attention(spark.createDataFrame([], "p1 string, p2 string, n long")).collect() == []


def half_sweep(fixed, own, other, r, count):
    """The best vectors of one side for the given vectors of the other."""
    gram = fixed.T @ fixed
    best = np.empty((count, fixed.shape[1]))
    for i in range(count):
        mine = own == i
        seen, times = fixed[other[mine]], r[mine]
        best[i] = np.linalg.solve(gram + (seen * times[:, None]).T @ seen
                                  + 0.1 * mine.sum() * np.eye(fixed.shape[1]), seen.T @ (1 + times))
    return best


def total(x, y, s, p, r):
    """Fit over all session-product pairs plus the penalty on the vectors."""
    dots = x @ y.T
    fit = (dots ** 2).sum() + ((1 + r) * (1 - dots[s, p]) ** 2 - dots[s, p] ** 2).sum()
    lengths = [(v ** 2).sum(axis=1) @ np.bincount(side) for v, side in ((x, s), (y, p))]
    return fit + 0.1 * sum(lengths)


def test_view_factors_are_near_their_optimum(spark, data_dir):
    counts = view_counts(read_view_table(spark, f"{data_dir}/sf0.01"))
    rows = counts.collect()
    vectors = {(v.kind, v.id): v.vector for v in view_factors(counts).collect()}
    sessions, products = sorted({v.session_id for v in rows}), sorted({v["item"] for v in rows})
    assert vectors.keys() == {("session", i) for i in sessions} | {("product", i) for i in products}
    x = np.array([vectors["session", i] for i in sessions])
    y = np.array([vectors["product", i] for i in products])
    assert x.shape[1] == 16 and np.isfinite(x).all() and np.isfinite(y).all()
    s = np.searchsorted(sessions, [v.session_id for v in rows])
    p = np.searchsorted(products, [v["item"] for v in rows])
    r = np.array([v.r for v in rows], dtype=float)
    before = total(x, y, s, p, r)
    x = half_sweep(y, s, p, r, len(sessions))
    y = half_sweep(x, p, s, r, len(products))
    assert 0 <= before - total(x, y, s, p, r) < 0.001 * before


def test_rules_of_three_products(spark):
    lines = ['"b1","x-S,y-M,z"'] * 10 + ["b2,x,x-L"] * 5 + ["b3,y-S, ,"] * 5 + ["b4", "", "b5,,"]
    baskets = product_sets(spark.createDataFrame([(line,) for line in lines], "line string"))
    rules = {(r.antecedent, r.consequent): (r.n, r.confidence, r.lift) for r in association_rules(baskets).collect()}
    assert len(rules) == 9
    assert rules["x,y", "z"] == (10, 1.0, 2.0)
    assert rules["z", "x"] == (10, 1.0, 20 / 15)


def test_rules_need_ten_baskets(spark):
    few = spark.createDataFrame([(["x", "y"],)] * 9, "items array<string>")
    assert association_rules(few).collect() == []
    assert association_rules(few.limit(0)).collect() == []


def test_clean_views_replace_both_tables(spark, tmp_dir):
    seen = "2026-03-14T07:27:20Z"
    views = [(1, " AB ", '"sk1"', seen), (1, " AB ", '"sk1"', seen), (2, "ab", "SK1 ", "2026-03-14T07:27:20.000Z"),
             (3, " ", "SK1", "unknown"), (4, "ab", None, seen), (5, "ab", None, "unknown"), (6, "É", "SK1", seen)]
    catalog = spark.createDataFrame([("SK1",)], "sku string")
    schema = "view_id long, session_id string, sku string, time string"
    for rows in (views[:2], views):
        targets = run_clean_views(spark, spark.createDataFrame(rows, schema), catalog, tmp_dir)
    accepted = spark.read.parquet(targets["accepted"]).orderBy("view_id").collect()
    assert [(v.view_id, v.session_id, v.sku) for v in accepted] == [(1, "ab", "SK1"), (6, "É", "SK1")]
    refused = {v.view_id: v.reason for v in spark.read.parquet(targets["set_aside"]).collect()}
    assert refused == {2: "repeat", 3: "session", 4: "sku", 5: "time"}
