"""The Merkle manifest against a plain computation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from covisit.llm.merkle import folded_root, merkle_proofs, proof_digest, record_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, arity):
    """The root of ``leaves`` and each leaf's siblings, lowest level first."""
    proofs, nodes, below = [[] for _ in leaves], leaves, [[n] for n in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(n, min(n + arity, len(nodes))) for n in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf] += [nodes[other] for other in run if other != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_equal_a_plain_computation(spark, arity):
    sizes = {None: 4, "": 1, "b": 29, "é": 2, "z": 10, "a": 3, "B": 9}
    rows = [(n * 31 % 101 + 1_000 * k, source, "clash") for k, (source, size) in enumerate(sizes.items())
            for n in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, source string, place string").repartition(5)
    leaves = table.withColumn("leaf", record_digest(F.col("doc_id"), F.col("source")))
    got = merkle_proofs(leaves, "source", "doc_id", arity=arity)
    got = {r.doc_id: r for r in got.select("*", proof_digest(F.col("path")).alias("proof"),
                                           folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()}
    assert len(got) == len(rows)

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        ids = sorted(i for i, s, _ in rows if s == source)
        trees.append((ids, *tree([digest(field(i) + field(source)) for i in ids], arity)))
    root, upper = tree([subroot for _, subroot, _ in trees], arity)
    for (ids, subroot, proofs), above in zip(trees, upper):
        for doc_id, proof in zip(ids, proofs):
            row = got[doc_id]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert row.proof == digest("".join(proof + above))


def test_changed_rows_lead_to_another_root(spark):
    # Texts made up for the test; every second one is changed after the manifest was made.
    table = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("x").alias("source"),
                                   F.concat(F.lit("line\n"), "id").alias("text"))
    found = merkle_proofs(table.withColumn("leaf", record_digest(F.col("text"))), "source", "doc_id")
    now = record_digest(F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    rows = found.select("doc_id", (folded_root(now, F.col("path")) == F.col("root")).alias("same")).collect()
    assert {r.doc_id: r.same for r in rows} == {n: n % 2 == 1 for n in range(20)}


def test_manifest_of_odd_rows(odd_docs, no_docs):
    leaves = odd_docs.withColumn("leaf", record_digest(F.col("doc_id"), F.col("text")))
    rows = merkle_proofs(leaves, "size", "doc_id").select(
        "*", folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(rows) == odd_docs.count() and all(r.folded == r.root for r in rows)
    empty = no_docs.select("*", F.lit("s").alias("source"), record_digest(F.col("text")).alias("leaf"))
    assert merkle_proofs(empty, "source", "doc_id").count() == 0
    one = merkle_proofs(leaves.where("doc_id = 1"), "shard", "doc_id").first()
    assert (one.subroot, one.root, one.path) == (one.leaf, one.leaf, [])
