"""Exact neighbour lists without counting pairs that are too unequal to enter one.

This pays where most items have ``k`` neighbours of high similarity.  Where
neighbours are hardly similar, nearly all pairs stay possible, and ranking all pair
scores is quicker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.operators.similarity import (
    DEFAULT_BLOCK_SIZE,
    blocked_group_pairs,
    cosine_expr,
    item_support,
    jaccard_expr,
    top_similar,
)
from covisit.operators.sketches import likely_neighbours
from covisit.operators.skew import spread_join
from covisit.session import scratch_dir

# Keeps pairs whose bound and floor differ only by rounding.
SLACK = 1e-9


def highest_score(metric: str, n1: Column, n2: Column) -> Column:
    """The score of two items if the rarer one's sessions all hold the other."""
    share = F.least(n1, n2) / F.greatest(n1, n2)
    if metric == "jaccard":
        return share
    if metric == "cosine":
        return F.sqrt(share)
    raise ValueError(f"unknown metric {metric!r}")


def list_floors(likely: DataFrame, metric: str, k: int) -> DataFrame:
    """``item, floor``: the least score in the list of each item with ``k`` likely neighbours."""
    return (top_similar(likely, metric, k).where(F.col("rank") == k)
            .select(F.col("p1").alias("item"), F.col(metric).alias("floor")))


def pairs_within_bounds(interactions: DataFrame, metric: str = "jaccard", k: int = 20, symmetric: bool = False,
                        sketch_size: int = 64, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Scores of the co-viewed pairs that the two supports allow into a list of ``k``.

    Columns ``p1, p2, n_both, n1, n2`` and ``metric``, ``p1 > p2``.  Small sketches find ``k``
    likely neighbours of an item; the least of their true scores is a floor for its list.
    Pairs below it are dropped where they are formed, before they are shuffled and counted.
    """
    spark = interactions.sparkSession
    floors = list_floors(likely_neighbours(interactions, k, sketch_size, symmetric), metric, k)
    support = item_support(interactions)
    items = support.select("item").distinct().join(floors, "item", "left").select(
        "item", F.coalesce("floor", F.lit(0.0)).alias("floor"))
    tagged = spread_join(support, items, "item", "session_id").select("item", "session_id", "support", "floor")
    folder = scratch_dir(spark, "items_with_floors")
    tagged.write.parquet(folder)

    pairs = blocked_group_pairs(spark.read.schema(tagged.schema).parquet(folder), block_size, ["support", "floor"])
    floor = F.least("floor_1", "floor_2") if symmetric else F.col("floor_1")
    n_both, n1, n2 = F.col("n_both"), F.col("n1"), F.col("n2")
    score = {"jaccard": jaccard_expr, "cosine": cosine_expr}[metric]
    return (pairs.where(highest_score(metric, F.col("support_1"), F.col("support_2")) >= floor - SLACK)
            .groupBy("p1", "p2", F.col("support_1").alias("n1"), F.col("support_2").alias("n2"))
            .agg(F.count("*").alias("n_both"))
            .select("p1", "p2", "n_both", "n1", "n2", score(n_both, n1, n2).alias(metric)))


def top_similar_bounded(interactions: DataFrame, metric: str = "jaccard", k: int = 20,
                        symmetric: bool = False) -> DataFrame:
    """The rows of ``top_similar`` over all pair scores, from fewer pairs."""
    return top_similar(pairs_within_bounds(interactions, metric, k, symmetric), metric, k, symmetric)
