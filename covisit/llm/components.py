"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.common import stored

# Up to this many links (16 bytes each) are contracted in one task: shuffling so few costs more than the work itself.
FEW_LINKS = 500_000


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select("high", F.least("high", "least").alias("least"))
    return (both.where("low > high").join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(smallest, "high").where("low <> least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(smallest.withColumnRenamed("least", "low")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``node, root``: each linked node with the smallest node it can reach.

    A root appears as its own node.  Self links and null ends are ignored;
    repeated links count once.  Every step is a grouped minimum and an
    equi-join over the links, stored before the next one; the number of steps
    grows with the logarithm of a component's diameter.  A table of few links
    goes through the same steps in one partition.
    """
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(links)
    while state[0]:
        few = state[0] <= FEW_LINKS
        links = stored(_small_star(_large_star(links.coalesce(1) if few else links)))
        previous, state = state, _state(links)
        if state == previous:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
