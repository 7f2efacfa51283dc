"""Exact and near duplicates against brute force."""

import random

from pyspark.sql import functions as F

from covisit.llm.components import connected_components
from covisit.llm.exact_dedup import exact_duplicates
from covisit.llm.simhash import fingerprint_links, near_duplicates, text_fingerprint


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_docs).collect()}
    copies = {(n, 2, 5, n == 2) for n in (1, 2, 8, 9)}       # the longest as written stays
    assert got == copies | {(3, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True), (6, 6, 1, True),
                            (7, 7, 1, True), (None, None, 1, True), (10, 10, 1, True)}
    assert exact_duplicates(odd_docs).count() == odd_docs.count()
    assert exact_duplicates(no_docs).count() == 0


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = [(-4, "ab"), (-9, "a b"), (2, "ac"), (3, "x"), (2**62, "ac")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_duplicates(docs, digest=lambda text: F.substring(text, 1, 1)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {
        (-4, -9, 2), (-9, -9, 2), (2, 2, 2), (2**62, 2, 2), (3, 3, 1)}


def test_links_match_brute_force(spark):
    draw = random.Random(3)
    values = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (1, 2, 3, 5):
        expected = {(a, b) for a in signed for b in signed
                    if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {tuple(r) for r in fingerprint_links(table, most).collect()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (None, 3), (1, 2)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(table, "a", "b").collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    component = {r.doc_id: r.component_id for r in rows}
    assert [component[n] for n in (1, 2, 8, 9)] == [1] * 4 and [component[n] for n in (3, 4, 5)] == [3] * 3
    assert near_duplicates(no_docs).count() == 0
    assert text_fingerprint(None) == text_fingerprint(" ") == 0 != text_fingerprint("one")
    assert text_fingerprint("A b C d") == text_fingerprint("a\tB  c D ")
