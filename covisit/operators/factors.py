"""Vectors of sessions and items whose products tell which items a session views."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.operators.ordering import with_position
from covisit.operators.skew import spread_join
from covisit.session import checkpoint_root, scratch_dir

# Views in one block of the solver, 12 bytes each.
BLOCK_ROWS = 5_000_000


def view_factors(views: DataFrame, size: int = 16, penalty: float = 0.1, sweeps: int = 20,
                 seed: int = 7) -> DataFrame:
    """``kind, id, vector`` for every session and product of ``views``.

    ``views`` has ``session_id, item, r`` with the number of views ``r`` above 0, one row
    per pair.  Dot products approach 1 for viewed pairs, weighted by ``1 + r``, and 0 for
    all others; the penalty on a vector's length grows with its number of pairs.
    Sessions and products are numbered in 32 bits, which bounds both at 2 billion, and
    all pairs of one product lie in one block of the solver.
    """
    spark = views.sparkSession
    checkpoint_root(spark)
    folder = scratch_dir(spark, "view_factors")
    for kind, column in (("session", "session_id"), ("product", "item")):
        numbered = with_position(views.select(F.col(column).alias("id")).distinct(), [F.col("id")], "number")
        numbered.select("id", F.col("number").cast("int").alias("number")).write.parquet(f"{folder}/{kind}")
    sessions, products = (spark.read.parquet(f"{folder}/{kind}") for kind in ("session", "product"))
    by_session = spread_join(views, sessions.select(F.col("id").alias("session_id"), F.col("number").alias("s")),
                             "session_id", "item")
    pairs = spread_join(by_session, products.select(F.col("id").alias("item"), F.col("number").alias("p")),
                        "item", "session_id")
    pairs.select("s", "p", F.col("r").cast("float").alias("r")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    blocks = max(8, -(-pairs.count() // BLOCK_ROWS))
    model = ALS(rank=size, maxIter=sweeps, regParam=penalty, implicitPrefs=True, alpha=1.0, seed=seed,
                numUserBlocks=blocks, numItemBlocks=blocks, userCol="s", itemCol="p", ratingCol="r",
                checkpointInterval=5).fit(pairs)

    def named(kind: str, ids: DataFrame, vectors: DataFrame) -> DataFrame:
        return ids.join(vectors, ids["number"] == vectors["id"]).select(
            F.lit(kind).alias("kind"), ids["id"], F.col("features").cast("array<double>").alias("vector"))

    return named("session", sessions, model.userFactors).unionByName(
        named("product", products, model.itemFactors))
