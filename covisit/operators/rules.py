"""Association rules: products that make a further product of a basket likely."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.session import scratch_dir


def frequent_sets(baskets: DataFrame, least: int, total: int) -> DataFrame:
    """``items, n``: every set of items that at least ``least`` of ``total`` baskets hold.

    ``baskets`` has ``items``, an array of distinct texts.
    """
    # Half a basket below the bound, so that rounding the share can't move it.
    share = min((least - 0.5) / max(total, 1), 1.0)
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"),
                                                     F.col("freq").alias("n"))


def association_rules(baskets: DataFrame, least_count: int = 10, one_in: int = 1000) -> DataFrame:
    """``antecedent, consequent, n, confidence, lift`` of every frequent set of two or more items.

    A set is frequent if at least ``least_count`` baskets and one basket in ``one_in`` hold
    all its items.  It gives one rule for each of its items, whose antecedent is the
    other items, sorted and joined by commas; items must not hold commas.
    """
    total = baskets.count()
    least = max(least_count, -(-total // one_in))
    folder = scratch_dir(baskets.sparkSession, "frequent_sets")
    frequent_sets(baskets, least, total).write.parquet(folder)
    sets = baskets.sparkSession.read.parquet(folder)
    counts = sets.select(F.array_join("items", ",").alias("key"), F.col("n").alias("count"))
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_join(F.array_remove("items", F.col("consequent")), ","))
    of_antecedent = counts.select(F.col("key").alias("antecedent"), F.col("count").alias("_n1"))
    of_consequent = counts.select(F.col("key").alias("consequent"), F.col("count").alias("_n2"))
    confidence = F.col("n") / F.col("_n1")
    return rules.join(of_antecedent, "antecedent").join(of_consequent, "consequent").select(
        "antecedent", "consequent", "n", confidence.alias("confidence"),
        (confidence * total / F.col("_n2")).alias("lift"))
