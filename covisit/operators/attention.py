"""Long-run attention of items when shoppers keep following links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from covisit.operators.skew import spread_join
from covisit.session import scratch_dir


def link_attention(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """``item, score``: the share of visits each item gets in the long run.

    ``links`` has ``p1, p2, n``.  A shopper at ``p1`` follows one of its links with
    probability ``follow``, in proportion to ``n``, and otherwise jumps to any item; an
    item without links is always left by a jump.  Steps go on until all scores together
    are within ``tolerance`` of the balance, whatever number of steps that takes.  Each
    step is stored, so a lost executor repeats one step at most.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "link_attention")
    out = links.groupBy("p1").agg(F.sum("n").alias("_all"))
    shares = spread_join(links, out, "p1", "p2").select("p1", "p2", (F.col("n") / F.col("_all")).alias("share"))
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    items = (shares.select(F.col("p1").alias("item"), F.lit(True).alias("leads"))
             .unionByName(shares.select(F.col("p2").alias("item"), F.lit(False).alias("leads")))
             .groupBy("item").agg(F.max("leads").alias("leads")))
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    total, leading = items.agg(F.count("*"), F.count_if("leads")).first()
    if total == 0:
        return items.select("item", F.lit(0.0).alias("score"))

    scores = items.withColumn("score", F.lit(1.0 / total))
    step, on_links, change = 0, leading / total, 1.0
    # The distance to the balance is at most this multiple of the last change.
    while change * follow / (1 - follow) > tolerance:
        passed = spread_join(shares, scores.select(F.col("item").alias("p1"), "score"), "p1", "p2").select(
            F.col("p2").alias("item"), (F.col("share") * F.col("score")).alias("gain"))
        gained = scores.select("item", "leads", "score", F.lit(0.0).alias("gain")).unionByName(
            passed, allowMissingColumns=True)
        jumps = (1 - follow * on_links) / total
        seen = Observation()
        (gained.groupBy("item").agg(F.max("leads").alias("leads"), F.max("score").alias("_old"),
                                    (F.sum("gain") * follow + jumps).alias("score"))
         .observe(seen, F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
                  F.sum(F.when(F.col("leads"), F.col("score")).otherwise(0.0)).alias("on_links"))
         .drop("_old").write.parquet(f"{folder}/step_{step}"))
        scores = spark.read.parquet(f"{folder}/step_{step}")
        change, on_links = seen.get["change"], seen.get["on_links"]
        step += 1
    return scores.select("item", "score")
