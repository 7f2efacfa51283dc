"""An index of each item's sessions in small pieces, to score any pairs of items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators.similarity import DEFAULT_BLOCK_SIZE, blocked_group_pairs, item_support

PIECE = 4_096
# An item with more sessions than this is never looked up session by session.
FREQUENT = 512


def write_session_index(interactions: DataFrame, path: str, piece: int = PIECE) -> None:
    """Store the sessions of every item of ``item, session_id`` rows, in pieces.

    Rows ``item, support, pieces, piece, sessions``.  An item has 1, 2, 4, ... pieces, as
    many as keep them at half of ``piece`` sessions on average, and a hash of the
    session picks its piece; so a popular item has more pieces, not larger ones.
    """
    tagged = item_support(interactions)
    doublings = F.greatest(F.ceil(F.log2(F.col("support") * 2 / piece)), F.lit(0))
    tagged = tagged.withColumn("pieces", F.pow(F.lit(2), doublings).cast("long"))
    (tagged.withColumn("piece", F.pmod(F.xxhash64("session_id"), F.col("pieces")))
     .groupBy("item", "support", "pieces", "piece").agg(F.collect_list("session_id").alias("sessions"))
     .write.mode("overwrite").parquet(path))


def read_session_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("item string, support long, pieces long, piece long, sessions array<string>").parquet(path)


def score_pairs(pairs: DataFrame, index: DataFrame, a: str, b: str, frequent: int = FREQUENT) -> DataFrame:
    """``pairs`` with ``n_a, n_b, n_both, jaccard, cosine`` from a session index.

    ``n_a`` and ``n_b`` count the sessions of each item, 0 for an unknown one, and
    ``n_both`` those with both.  A score with nothing to divide by is null.  Every row
    is kept, and equal pairs are scored once.

    The sessions of a pair's rarer item are looked up among those of the other, at most
    ``frequent`` a pair.  Where both items have more, all pairs of such items are counted
    session by session.  No pair carries the sessions of a popular item.
    """
    supports = index.select("item", "support").distinct()
    side = lambda name: supports.select(F.col("item").alias(name), F.col("support").alias(f"n_{name}"))
    different = F.col(a) != F.col(b)
    low, high = F.when(different, F.least(a, b)).alias("low"), F.when(different, F.greatest(a, b)).alias("high")
    known = pairs.select(low, high).distinct().join(side("low"), "low").join(side("high"), "high")
    low_is_rarer = F.col("n_low") <= F.col("n_high")
    looked_up = known.where(F.least("n_low", "n_high") <= frequent).select(
        F.when(low_is_rarer, F.col("low")).otherwise(F.col("high")).alias("rarer"),
        F.when(low_is_rarer, F.col("high")).otherwise(F.col("low")).alias("other"))
    rare = index.where(F.col("support") <= frequent).select(F.col("item").alias("rarer"), "sessions")
    held = index.select("item", "support", F.explode("sessions").alias("session_id"))
    few = (looked_up.join(rare, "rarer").select("rarer", "other", F.explode("sessions").alias("session_id"))
           .join(held.select(F.col("item").alias("other"), "session_id"), ["other", "session_id"])
           .groupBy("rarer", "other").agg(F.count(F.lit(1)).alias("n_both"))
           .select(F.least("rarer", "other").alias("low"), F.greatest("rarer", "other").alias("high"), "n_both"))
    popular = held.where(F.col("support") > frequent).select("item", "session_id")
    many = (blocked_group_pairs(popular, DEFAULT_BLOCK_SIZE, [])
            .groupBy(F.col("p2").alias("low"), F.col("p1").alias("high")).agg(F.count(F.lit(1)).alias("n_both")))

    rows = pairs.withColumns({"low": low, "high": high}).join(few.unionByName(many), ["low", "high"], "left")
    for name, n in ((a, "n_a"), (b, "n_b")):
        counts = supports.select(F.col("item").alias(name), F.col("support").alias(n))
        rows = rows.join(counts, name, "left").withColumn(n, F.coalesce(n, F.lit(0)))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    n_both = F.when(F.col(a) == F.col(b), n_a).otherwise(F.coalesce("n_both", F.lit(0)))
    return rows.select(
        *pairs.columns, "n_a", "n_b", n_both.alias("n_both"),
        F.try_divide(n_both, n_a + n_b - n_both).alias("jaccard"),
        F.try_divide(n_both, F.sqrt(n_a.cast("double") * n_b)).alias("cosine"))
