"""The records most similar by their tags, without comparing all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.skew import spread_join
from covisit.session import scratch_dir

# Least similarities looked for in turn, in quarters; 0 takes any common tag.
QUARTERS = (3, 2, 1, 0)


def _stored(df: DataFrame) -> DataFrame:
    folder = scratch_dir(df.sparkSession, "tag_neighbours")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _prefixes(sets: DataFrame, quarters: int) -> DataFrame:
    """``sets`` by each tag of their prefix.

    ``tags`` runs from the rarest tag to the most frequent.  Two sets of a
    similarity of at least ``quarters / 4`` have that share of either set in common,
    so the prefixes, which leave out one tag less than that, have one in common.
    """
    needed = F.greatest(F.ceil(F.size("tags") * quarters / 4), F.lit(1))
    prefix = F.slice("tags", 1, F.size("tags") - needed + 1)
    return sets.withColumn("prefix", prefix).withColumn("tag", F.explode("prefix"))


def nearest_by_tags(records: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """For each tag set in ``wanted``, the ``k`` records most similar by tags.

    ``records`` has ``sku, tag_set`` and ``wanted`` has ``tag_set``, both arrays of
    distinct tags.  Returns ``tag_set, sku, similarity``, where the similarity is the
    common tags over all tags of the two, and equal ones go to the smaller ``sku``.
    Records without a common tag are no neighbours.

    Records with equal tags are one set, of which the first ``k`` records can
    matter.  Sets are joined on the rare tags in their prefixes, first for high
    similarities; only sets with fewer than ``k`` records so far go on to lower ones,
    and none joins on its frequent tags before the last round.  The sets of one tag
    are spread over tasks.
    """
    tags = records.select(F.explode("tag_set").alias("tag")).groupBy("tag").count()
    sorted_set = F.array_sort("tag_set")
    first = Window.partitionBy("key").orderBy("sku")
    members = (records.where(F.size("tag_set") > 0).select(sorted_set.alias("key"), "sku")
               .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
               .groupBy("key").agg(F.collect_list("sku").alias("skus")))
    by_rarity = F.array_sort(F.collect_list(F.struct("count", "tag")))
    ordered = (members.select("key", F.explode("key").alias("tag")).join(tags, "tag")
               .groupBy("key").agg(F.transform(by_rarity, lambda t: t["tag"]).alias("tags")))
    sets = _stored(members.join(ordered, "key"))
    open_sets = sets.join(wanted.select(sorted_set.alias("key")).distinct(), "key", "left_semi").select("key", "tags")

    found = []
    for quarters in QUARTERS:
        left = _prefixes(open_sets, quarters).select(
            "tag", F.col("key").alias("own"), F.col("prefix").alias("own_prefix"))
        common = F.size(F.array_intersect("own", "key"))
        union = F.size("own") + F.size("key") - common
        # A pair with several common prefix tags counts at the first of them.
        pairs = spread_join(_prefixes(sets, quarters), left, "tag", "key").where(
            (F.get(F.array_intersect("own_prefix", "prefix"), F.lit(0)) == F.col("tag"))
            & (common * 4 >= union * quarters))
        best = Window.partitionBy("own").orderBy(F.col("similarity").desc(), "sku")
        near = _stored(pairs.select("own", (common / union).alias("similarity"), F.explode("skus").alias("sku"))
                       .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))
        full = near.where(F.col("place") == k).select(F.col("own").alias("key"))
        done = near if quarters == 0 else near.join(full, near["own"] == full["key"], "left_semi")
        found.append(done.select(F.col("own").alias("tag_set"), "sku", "similarity"))
        open_sets = _stored(open_sets.join(full, "key", "left_anti"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def complete_lists(lists: DataFrame, records: DataFrame, k: int) -> DataFrame:
    """Lists of ``k`` neighbours for every record, filled up by tag similarity.

    ``lists`` has ``p1, p2, rank`` and ``records`` has ``sku, tag_set``.  Each record's
    list starts with its rows of ``lists`` (source ``views``); a shorter list goes on
    with the records most similar by tags that it doesn't hold yet (source ``tags``).
    """
    own = lists.join(records.select(F.col("sku").alias("p1")), "p1", "left_semi").select("p1", "p2", "rank")
    held = own.groupBy("p1").agg(F.count("*").alias("held"))
    short = _stored(records.join(held, records["sku"] == held["p1"], "left")
                    .where(F.coalesce("held", F.lit(0)) < k)
                    .select(F.col("sku").alias("p1"), F.array_sort("tag_set").alias("tag_set"),
                            F.coalesce("held", F.lit(0)).alias("held")))
    # A list can hold k - 1 of the nearest records already, and its own record is one more.
    near = nearest_by_tags(records, short, 2 * k)
    offered = spread_join(short, near, "tag_set", "p1").where("p1 <> sku").select(
        "p1", F.col("sku").alias("p2"), "held", "similarity").join(own, ["p1", "p2"], "left_anti")
    place = F.row_number().over(Window.partitionBy("p1").orderBy(F.col("similarity").desc(), "p2"))
    filled = offered.withColumn("rank", (F.col("held") + place).cast("int")).where(F.col("rank") <= k)
    return own.select("p1", "p2", F.col("rank").cast("int"), F.lit("views").alias("source")).unionByName(
        filled.select("p1", "p2", "rank", F.lit("tags").alias("source")))
