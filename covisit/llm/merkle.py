"""A Merkle manifest: one digest for a whole table, and a short proof for every row.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree.  A level is built by equi-joins of its nodes with
themselves: a node at place ``p`` of its tree finds the others of its run at
places computed from ``p``, and the first node of each run emits the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.common import join_lookup, written
from covisit.operators.ordering import with_position


def record_digest(*fields: Column) -> Column:
    """SHA-256, in lowercase hex, of fields that can't run into each other.

    A null is written as ``-``, any other value as its UTF-8 length, a colon and
    the value.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Each node with the digests ``before`` and ``after`` it in its run of ``arity``."""
    slot = F.col("place") % arity
    found, before, after, nothing = nodes, [], [], F.lit(b"")
    for shift in range(1, arity):
        name = f"digest_{shift}"
        other = nodes.select("tree", F.col("place").alias("other"), F.col("digest").alias(name))
        found = found.withColumn("other", F.col("place") - slot + (slot + shift) % arity).join(
            other, ["tree", "other"], "left")
        digest = F.coalesce(name, nothing)
        before.append(F.when(slot + shift >= arity, digest).otherwise(nothing))
        after.append(F.when(slot + shift < arity, digest).otherwise(nothing))
    return found.select(*nodes.columns, F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _climb(nodes: DataFrame, largest: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels below the roots, and the roots with the level they stand on.

    ``nodes`` has ``tree, place, size, digest``; ``largest`` is the greatest size.
    """
    levels, roots = [], None
    while True:
        done = nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("level"))
        roots = done if roots is None else roots.unionByName(done)
        if largest <= 1:
            return levels, roots
        level = written(_with_siblings(nodes.where("size > 1"), arity), "merkle_level")
        levels.append(level)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree", (F.col("place") / arity).cast("long").alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.unhex(F.sha2(_hex(F.concat("digest", "after")), 256)).alias("digest"))
        largest = -(-largest // arity)


def _descend(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int,
             carry: list[str]) -> DataFrame:
    """``leaves`` with the way up from each: ``path``, and the ``carry`` columns of its root.

    ``roots`` has ``tree, level, path`` and the carried columns.
    """
    above = None
    for number in range(len(levels), -1, -1):
        own = leaves.columns if number == 0 else ["tree", "place"]
        top = roots.where(F.col("level") == number).drop("level")
        here = (leaves.where("size = 1").join(top, "tree") if number == 0
                else top.withColumn("place", F.lit(0).cast("long"))).select(*own, "path", *carry)
        if number < len(levels):
            parents = above.select("tree", F.col("place").alias("parent"), F.col("path").alias("rest"), *carry)
            level = levels[number].withColumn("parent", (F.col("place") / arity).cast("long"))
            here = here.unionByName(level.join(parents, ["tree", "parent"]).select(
                *own, F.concat(F.array(F.struct("before", "after")), "rest").alias("path"), *carry))
        above = written(here, "merkle_proofs") if number else here
    return above


def _sizes(nodes: DataFrame) -> tuple[int, int]:
    """The greatest size of a tree, and the number of rows."""
    return tuple(v or 0 for v in nodes.agg(F.max("size"), F.sum("size")).first())


def merkle_proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf",
                  arity: int = 3) -> DataFrame:
    """``leaves`` with ``subroot, root, path``: the digests above each row and its proof.

    ``digest`` names a column with each row's SHA-256 in hex.  The rows of a
    ``group``, ascending by ``order`` (nulls first, ties by digest), are the
    leaves of its tree; every ``arity`` neighbours, or what is left at the end,
    become the digest of their joined digests until one remains, the group's
    ``subroot``.  The subroots, in order of the group as UTF-8 bytes with null
    first, give the ``root`` in the same way.  ``path`` holds, level by level, the
    digests ``before`` and ``after`` the row's ancestor in its run, as bytes.  A
    table without rows gives none.  Columns of ``leaves`` named like those added,
    or ``tree``, ``place``, ``size``, ``before`` or ``after``, are replaced.

    Rows are numbered over the whole table, so a group of any size is spread over
    tasks, and every join finds at most one row for a key and ``arity`` children.
    """
    made = ("tree", "place", "size", "before", "after", "subroot", "root", "path", "digest")
    kept = [c for c in leaves.columns if c not in made or c in (group, order, digest)]
    # A key that is never null and sorts like the group with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(order).alias("order"),
                         F.unhex(digest).alias("digest"))
    rows = written(with_position(rows, [F.col("tree"), F.col("order").asc_nulls_first(), F.col("digest")]),
                   "merkle_leaves")
    trees = written(rows.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size")),
                    "merkle_trees")
    largest, total = _sizes(trees)
    nodes = join_lookup(rows, trees, "tree", "size", total).select(
        "row", "tree", (F.col("position") - F.col("first")).alias("place"), "size", "digest")
    levels, subroots = _climb(nodes, largest, arity)

    subroots = written(with_position(subroots, [F.col("tree")]), "merkle_subroots")
    count = subroots.count()
    tops = subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"),
                           F.lit(count).cast("long").alias("size"), "digest",
                           F.col("tree").alias("group"), F.col("level").alias("stands"))
    upper, summit = _climb(tops, count, arity)
    nothing = F.array().cast("array<struct<before:binary,after:binary>>")
    summit = summit.select("tree", "level", nothing.alias("path"), _hex(F.col("digest")).alias("root"))
    placed = written(_descend(tops, upper, summit, arity, ["root"]).select(
        F.col("group").alias("tree"), F.col("stands").alias("level"), "path", "root",
        _hex(F.col("digest")).alias("subroot")), "merkle_proofs")
    return _descend(nodes, levels, placed, arity, ["subroot", "root"]).select(
        "row.*", "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the lowest level to the root."""
    return F.sha2(F.array_join(F.transform(
        path, lambda step: _hex(F.concat(step["before"], step["after"]))), ""), 256)
