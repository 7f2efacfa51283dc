"""Near copies by word shingles against a comparison of all pairs."""

import random

import numpy as np

from pyspark.sql import functions as F

from covisit.llm.minhash import (
    HASHES, _may_be_similar, _signatures, _signed, least_matches, minima, parities, similar_sets)
from covisit.llm.shingles import shingle_hashes


def plain_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def plain_components(docs, percent=85):
    sets = {i: plain_sets(t) for i, t in docs}
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def changed(words, times, draw):
    words = list(words)
    for _ in range(times):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def test_components_equal_brute_force(spark):
    draw = random.Random(8)
    docs = []
    for _ in range(12):
        # A chain of copies, each made from the one before, and copies at many distances of one text.
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([30, 90, 200]))]
        step = words
        for _ in range(12):
            step = changed(step, draw.randint(0, 2), draw)
            docs.append(" ".join(step))
            docs.append("  ".join(changed(words, draw.randint(0, len(words) // 12), draw)).upper())
    docs += ["one", "ONE", "one two", "two one", "a b c", "a b c a b c", "", " \n", None]
    draw.shuffle(docs)
    docs = list(enumerate(docs))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in similar_sets(table).collect()}
    assert got == plain_components(docs)


def test_similar_sets_of_odd_rows(odd_docs, no_docs):
    rows = similar_sets(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert [component[n] for n in (1, 2, 8, 9)] == [1] * 4 and [component[n] for n in (3, 4, 5)] == [3, 4, 5]
    assert [r.kept for r in rows if r.doc_id in (None, 6, 7)] == [True] * 3
    assert similar_sets(no_docs).count() == 0


def test_long_texts_are_cut_at_words_only():
    words = [f"{'x' * (n % 700)}{n}" for n in range(9_000)]
    assert len(shingle_hashes(" ".join(words), 3)) == len(words) - 2
    assert len(shingle_hashes("z" * 3_000_000, 3)) == 1


def test_signature_bounds_keep_similar_sets():
    draw = np.random.default_rng(1)
    least = least_matches(0.85, 1e-6)
    assert least == sorted(least) and least[-1] < HASHES * 0.925
    for _ in range(200):
        whole = draw.integers(0, 1 << 63, 400, dtype=np.uint64)
        equal = minima(whole[:370]) == minima(whole[30:])
        assert abs(equal.mean() - 0.85) < 0.12


def test_parities_never_exceed_the_difference():
    draw = np.random.default_rng(2)
    for size in (1, 40, 400, 4_000):
        whole = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        for differ in range(0, size, max(1, size // 20)):
            bins = np.bitwise_count((parities(whole) ^ parities(whole[differ:])).view(np.uint64)).sum()
            assert bins <= differ and (bins >= 0.6 * differ or differ > 40)


def test_sets_just_below_the_similarity_are_not_compared_in_full(spark):
    draw = random.Random(3)
    base = [f"w{k}" for k in range(80)]
    texts = [" ".join(changed(base, 3, draw)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", F.lit(0).cast("long"), "text")
    signed = _signatures(docs, 3).select(F.col("id").alias("no"), F.col("n_shingles").alias("n"), "bits", "odd")
    pairs = _signed(signed, "a", "own").join(_signed(signed, "b", "other"), F.col("a") < F.col("b")).where(
        _may_be_similar("own", "other", 85, 1e-5))
    kept = {(r.a, r.b) for r in pairs.select("a", "b").collect()}
    sets = [plain_sets(t) for t in texts]
    linked = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
              if i < j and 100 * len(a & b) >= 85 * len(a | b)}
    assert linked <= kept and len(kept) < len(linked) + 100
