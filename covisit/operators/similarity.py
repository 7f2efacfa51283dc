"""Item support, co-occurrence and Jaccard / cosine similarity.

Input is a table of ``(item, session_id)`` interactions (already validated).
The plan is built so that the expensive part - pairing the items of each
session - happens once, on narrow rows, and is spread over many tasks even
when one session holds thousands of items:

1. distinct ``(item, session_id)`` rows (partial aggregation before the
   shuffle removes repeat views early);
2. ``support`` = distinct sessions per item, joined back onto those rows so
   every later pair carries both supports and never needs a join on the
   (much larger) pair table;
3. the items of long sessions are cut into blocks of at most about
   ``block_size``; each unit of work pairs one block with one other block of
   the same session, so a crawler session's quadratic work spreads over many
   tasks instead of one;
4. pairs travel as one list of partners per item and session, and are counted per
   ``(p1, p2)`` where all lists of ``p1`` meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.operators.skew import spread_join
from covisit.session import scratch_dir

DEFAULT_BLOCK_SIZE = 500
# The lists of an item with more sessions than this are spread over several tasks.
LISTS_PER_TASK = 1_000_000


def item_sessions(views: DataFrame, item: str = "item",
                  session: str = "session_id") -> DataFrame:
    """Distinct ``(item, session_id)`` rows; repeat views collapse."""
    return views.select(F.col(item).alias("item"),
                        F.col(session).alias("session_id")).distinct()


def support_counts(interactions: DataFrame) -> DataFrame:
    """Number of distinct sessions per item: ``item, support``."""
    return (item_sessions(interactions)
            .groupBy("item").agg(F.count(F.lit(1)).alias("support")))


def item_support(interactions: DataFrame) -> DataFrame:
    """Distinct item-session rows, each tagged with the item's support."""
    pairs = item_sessions(interactions)
    support = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    return spread_join(pairs, support, "item", "session_id").select("item", "session_id", "support")


def _block_items(tagged: DataFrame, block_size: int, carry: list[str]) -> DataFrame:
    """``session_id, item, carry..., _blk, _last`` with each session's items cut into blocks.

    A session of up to ``block_size`` items is one block.  Of others, a hash of the item
    picks the block, so that only the session's size must be known; blocks then hold half
    of ``block_size`` on average.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    blocks = F.when(size <= block_size, 1).otherwise(F.ceil(size * 2 / block_size)).cast("int")
    return tagged.withColumn("_last", blocks - 1).select(
        "session_id", "item", *carry, F.pmod(F.xxhash64("item"), F.col("_last") + 1).cast("int").alias("_blk"), "_last")


def _session_blocks(tagged: DataFrame, block_size: int, carry: list[str]) -> tuple[DataFrame, DataFrame]:
    """Left and right sides of the blocked per-session self-join."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    ranked = _block_items(tagged, block_size, carry)
    # Items of block i pair with blocks 0..i (left) and items of block j are
    # offered to blocks j..last (right); the join key (session, i, j) is one
    # unit of work of hardly more than block_size x block_size item pairs.
    left = ranked.select(
        "session_id", F.col("_blk").alias("_bi"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bj"),
        F.col("item").alias("item_1"), *[F.col(c).alias(f"{c}_1") for c in carry])
    right = ranked.select(
        "session_id", F.col("_blk").alias("_bj"),
        F.explode(F.sequence(F.col("_blk"), F.col("_last"))).alias("_bi"),
        F.col("item").alias("item_2"), *[F.col(c).alias(f"{c}_2") for c in carry])
    return left, right


def blocked_group_pairs(tagged: DataFrame, block_size: int, carry: list[str]) -> DataFrame:
    """Every pair of different items of a group, once, as ``p1 > p2``.

    ``tagged`` holds distinct ``item, session_id`` rows (``session_id`` is
    the group) plus ``carry`` columns, returned as ``<c>_1`` for ``p1`` and
    ``<c>_2`` for ``p2``.  Work units are ``(group, block_i, block_j)``.
    """
    left, right = _session_blocks(tagged, block_size, carry)
    a, b = left["item_1"], right["item_2"]
    # Two blocks give every pair of their items, a block with itself each pair once.
    cond = [left["session_id"] == right["session_id"], left["_bi"] == right["_bi"],
            left["_bj"] == right["_bj"], (left["_bi"] > left["_bj"]) | (a > b)]
    ours = {c: (left[f"{c}_1"], right[f"{c}_2"]) for c in carry}
    return left.join(right, cond).select(
        F.greatest(a, b).alias("p1"), F.least(a, b).alias("p2"),
        *[F.when(a > b, x).otherwise(y).alias(f"{c}_1") for c, (x, y) in ours.items()],
        *[F.when(a > b, y).otherwise(x).alias(f"{c}_2") for c, (x, y) in ours.items()])


def partner_lists(tagged: DataFrame, block_size: int) -> DataFrame:
    """``p1, n1, partners``: for each item of each session, the session's items sorting below it.

    ``tagged`` holds distinct ``item, session_id, support`` rows; ``partners`` is an array of
    ``item, support``.  In a session of several blocks an item has one list per block, and
    each two blocks are a unit of work of their own.  Items without partners have no row.
    """
    blocks = (_block_items(tagged.where(F.col("session_id").isNotNull()), block_size, ["support"])
              .groupBy("session_id", "_blk", "_last").agg(F.collect_list(F.struct("item", "support")).alias("items")))
    whole = blocks.where("_last = 0").select(F.col("items").alias("own"), F.col("items").alias("others"))
    cut, every = blocks.where("_last > 0"), F.explode(F.sequence(F.lit(0), F.col("_last")))
    own = cut.select("session_id", F.col("_blk").alias("_bi"), every.alias("_bj"), F.col("items").alias("own"))
    others = cut.select("session_id", every.alias("_bi"), F.col("_blk").alias("_bj"), F.col("items").alias("others"))
    units = whole.unionByName(own.join(others, ["session_id", "_bi", "_bj"]).select("own", "others"))
    below = F.filter("others", lambda other: other["item"] < F.col("one.item"))
    return (units.select(F.explode("own").alias("one"), "others")
            .select(F.col("one.item").alias("p1"), F.col("one.support").alias("n1"), below.alias("partners"))
            .where(F.size("partners") > 0))


def _counted_pairs(lists: DataFrame) -> DataFrame:
    """``p1, p2, n1, n2, n_both`` from the rows of ``partner_lists``."""
    # Of an item with very many lists, a hash of the partner picks the task.
    tasks = F.ceil(F.col("n1") / LISTS_PER_TASK)
    single = F.transform("partners", lambda p: F.struct(F.pmod(F.xxhash64(p["item"]), tasks).alias("part"),
                                                        F.array(p).alias("partners")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.col("partners")))
    # Two plain arrays take fewer bytes than one of structs.
    sent = lists.select("p1", "n1", F.inline(F.when(tasks > 1, single).otherwise(whole))).select(
        "p1", "n1", "part", F.col("partners.item").alias("p2"), F.col("partners.support").alias("n2"))
    return (sent.repartition("p1", "part").select("p1", "n1", "part", F.inline(F.arrays_zip("p2", "n2")))
            .groupBy("p1", "part", "p2", "n1", "n2").agg(F.count(F.lit(1)).alias("n_both")))


def cooccurrence(interactions: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Distinct sessions holding both items, per unordered pair.

    One row per pair of different items seen together, ``p1 > p2`` in binary
    UTF-8 order.  ``block_size`` only changes how the work is spread, never
    the answer; no session is truncated.
    """
    pairs = blocked_group_pairs(item_sessions(interactions), block_size, [])
    return pairs.groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n_both"))


def jaccard_expr(n_both: Column, n1: Column, n2: Column) -> Column:
    """``n_both / (n1 + n2 - n_both)``."""
    return n_both / (n1 + n2 - n_both)


def cosine_expr(n_both: Column, n1: Column, n2: Column) -> Column:
    """Cosine of binary session vectors: ``n_both / sqrt(n1 * n2)``."""
    return n_both / F.sqrt(n1.cast("double") * n2)


SCORES = {"jaccard": jaccard_expr, "cosine": cosine_expr}


def pair_scores(interactions: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Both supports, the common-session count and both scores per pair.

    Columns ``p1, p2, n_both, n1, n2, jaccard, cosine`` with ``p1 > p2``.
    Support counts every session of an item, single-item sessions included.
    The tagged rows are stored once, as pairing reads them several times.
    """
    spark = interactions.sparkSession
    folder = scratch_dir(spark, "item_support")
    tagged = item_support(interactions)
    tagged.write.parquet(folder, compression="zstd")
    return pair_scores_from_support(spark.read.schema(tagged.schema).parquet(folder), block_size)


def pair_scores_from_support(tagged: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pair scores from ``item, session_id, support`` rows (stage two).

    Taking the stored first stage lets a stopped job restart here.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    counted = _counted_pairs(partner_lists(tagged, block_size))
    n_both, n1, n2 = F.col("n_both"), F.col("n1"), F.col("n2")
    return counted.select(
        "p1", "p2", "n_both", "n1", "n2",
        jaccard_expr(n_both, n1, n2).alias("jaccard"),
        cosine_expr(n_both, n1, n2).alias("cosine"))


def mirror_pairs(scores: DataFrame) -> DataFrame:
    """Each pair in both directions, with the supports swapped along."""
    swap = {"p1": "p2", "p2": "p1", "n1": "n2", "n2": "n1"}
    ways = [F.struct(*[F.col(swap[c] if turned and c in swap and swap[c] in scores.columns else c).alias(c)
                       for c in scores.columns]) for turned in (False, True)]
    # One pass over the pairs: a union would count them twice.
    return scores.select(F.inline(F.array(*ways)))


def _exact_ratio(part: Column, whole: Column) -> Column:
    """Sort key of ``part / whole`` to 36 decimals, by long division.

    Doubles can make different ratios equal.  Two ratios of numbers below 10^18
    are equal exactly if these keys are, and numbers may have 20 digits.
    """
    scale = F.lit(10 ** 18).cast("decimal(19,0)")
    part, whole = part.cast("decimal(20,0)"), whole.cast("decimal(20,0)")
    first = (part * scale).cast("decimal(38,0)")
    rest = (first % whole).cast("decimal(20,0)")
    digits = lambda top: F.call_function("div", top, whole)
    return F.struct(digits(first), digits((rest * scale).cast("decimal(38,0)")))


def _first_digits(part: Column, whole: Column) -> Column:
    """The first 18 decimals of ``part / whole``, for numbers below 9 * 10^9."""
    scale, digits = F.lit(10 ** 9), lambda top: F.call_function("div", top, whole)
    return digits(part * scale) * scale + digits((part * scale % whole) * scale)


def _ratio(metric: str, kind: str) -> tuple[Column, Column]:
    """The whole numbers whose ratio orders pairs like ``metric``: for cosine, those of its square."""
    n_both, n1, n2 = (F.col(n).cast(kind) for n in ("n_both", "n1", "n2"))
    if metric == "jaccard":
        return n_both, n1 + n2 - n_both
    if metric == "cosine":
        return n_both * n_both, n1 * n2
    raise ValueError(f"unknown metric {metric!r}")


def rank_key(metric: str) -> Column:
    """Sort key whose ties are the exact ties of the score."""
    return _exact_ratio(*_ratio(metric, "decimal(19,0)"))


def coarse_key(metric: str) -> Column:
    """The first part of ``rank_key``, quick to compute unless an item has very many sessions."""
    small = F.greatest("n_both", "n1", "n2") <= 90_000
    return F.when(small, _first_digits(*_ratio(metric, "long"))).otherwise(rank_key(metric)["col1"].cast("long"))


def top_similar(scores: DataFrame, metric: str = "jaccard", k: int = 20,
                symmetric: bool = False, key: Column | None = None) -> DataFrame:
    """The ``k`` best neighbours of each ``p1`` by ``metric``.

    By default a pair is ranked only under its greater id, so an item gets
    neighbours that sort below it.  ``symmetric=True`` mirrors pairs first,
    which is what a recommender usually wants.  Ties go to the smaller
    ``p2``.  Rows with a null ``p1`` or score are ignored.  Spark applies the
    ``rank <= k`` limit inside each map task before the shuffle.  Where scores come
    with their counts, a short key first leaves the ``k`` best and their ties, so that the
    long exact one is neither computed for all pairs nor shuffled.
    """
    src = mirror_pairs(scores) if symmetric else scores
    src = src.where(F.col("p1").isNotNull() & F.col(metric).isNotNull())
    order_key = F.col(metric) if key is None else key
    columns = src.columns
    if key is None and {"n_both", "n1", "n2"} <= set(columns):
        # Scores are made anew from the counts of the few pairs that stay, so no shuffle carries them.
        src = src.drop(*SCORES)
        near = F.rank().over(Window.partitionBy("p1").orderBy(coarse_key(metric).desc()))
        src = src.withColumn("_near", near).where(F.col("_near") <= k).drop("_near")
        order_key = rank_key(metric)
    w = Window.partitionBy("p1").orderBy(order_key.desc(), F.col("p2").asc())
    best = src.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    counts = [F.col(n) for n in ("n_both", "n1", "n2") if n in columns]
    return best.select(*[F.col(c) if c in src.columns else SCORES[c](*counts).alias(c) for c in columns], "rank")
