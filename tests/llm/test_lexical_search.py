"""Ranked search against a plain computation over all pairs."""

import math
import random
import re
from collections import Counter

from covisit.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, queries, k):
    words = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(words(t)), len(words(t))) for i, t in docs]
    n, total = sum(c > 0 for _, _, c in counts), sum(c for _, _, c in counts)
    holding = Counter(w for _, found, _ in counts for w in found)
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, found, length in counts:
            m = 100 - 50 + (50 * length * n) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                        * ((1_000_000_000 * found[w]) // (1000 * found[w] + 20 * m))
                        for w in set(words(text)) if found[w])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def test_rankings_equal_brute_force(spark, odd_docs):
    draw = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)] + ["Größe", "漢字", "It", "x9"]
    text = lambda most: draw.choice([" ", ", ", "\n"]).join(
        vocabulary[int(len(vocabulary) * draw.random() ** 2)] for _ in range(draw.randint(0, most)))
    docs = [(n, text(80)) for n in range(700)]
    docs += [(n + 700, t) for n, t in docs[:60]] + [tuple(r)[:2] for r in odd_docs.select("doc_id", "text").collect()]
    queries = [(n, text(12)) for n in range(40)] + [(90, None), (91, "..."), (92, "alpha GAMMA word id"), (93, "zz")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    items = spark.createDataFrame(queries, "item_id long, text string")
    for k, block in ((7, 60), (50, 10_000)):
        got = sorted((tuple(r) for r in best_documents(table, items, k, block).collect()), key=str)
        assert got == plain_ranking(docs, queries, k)


def test_search_of_empty_tables(spark, no_docs):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert best_documents(no_docs, items).count() == 0
    assert best_documents(no_docs, items.limit(0)).count() == 0
