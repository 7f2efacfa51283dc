"""Per-session views: inverted index, bags, ordered lists and transitions.

Transition counts never build a per-session list: ordinary sessions take
successors from a window on the session, and sessions too large for one
task are range-sorted into balanced partitions where each view meets its
successor inside its sorted partition or across the boundary (see
``ordering.with_neighbours``), so one enormous session is spread over many
tasks.  Pairs are counted with map-side partial aggregation.  Only the
outputs that *are* one row per group (``session_sequences`` and the text
export built on it, ``session_item_bags``, ``item_sessions_index``) gather a
group into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.text import has_visible, strip_quotes
from covisit.operators.ordering import with_group_rank, with_neighbours
from covisit.session import scratch_dir


def _nonnull(views: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return views.where(cond)


def item_sessions_index(views: DataFrame, session: str = "session_id",
                        item: str = "sku") -> DataFrame:
    """For each item, the sessions that viewed it as one ``", "``-joined text.

    Rows need a non-null session and item (time is not required).  Blank
    session ids are left out of the text but the item keeps its row; repeats
    are kept and the ids are sorted in binary order.
    """
    base = _nonnull(views, (session, item))
    kept = F.when(has_visible(session), F.col(session))
    return base.groupBy(F.col(item).alias("item")).agg(
        F.array_join(F.sort_array(F.collect_list(kept)), ", ").alias("sessions"))


def session_item_bags(views: DataFrame, session: str = "session_id",
                      item: str = "sku", time: str = "time") -> DataFrame:
    """Unordered bag of items per session, repeats and blanks kept.

    ``items`` is sorted in binary order; ``items_text`` writes every element
    followed by a comma and a space.
    """
    base = _nonnull(views, (session, item, time))
    bags = base.groupBy(F.col(session).alias("session_id")).agg(
        F.sort_array(F.collect_list(item)).alias("items"))
    return bags.select(
        "session_id", "items",
        F.array_join(F.transform("items", lambda x: F.concat(x, F.lit(", "))), "")
        .alias("items_text"))


def session_sequences(views: DataFrame, session: str = "session_id",
                      item: str = "sku", time: str | Column = "time",
                      tiebreak: str | None = None) -> DataFrame:
    """Each session's items in viewing order.

    Rows need a non-null session, item and time (blank session ids form
    sessions too).  Items are ordered by ``time`` - compared by the column's
    own type, so text compares in binary order - then by ``tiebreak``
    (default: the item itself).  Blank items are dropped after ordering; an
    all-blank session has an empty list.
    """
    time_col = F.col(time) if isinstance(time, str) else time
    base = views.where(F.col(session).isNotNull() & F.col(item).isNotNull()
                       & time_col.isNotNull())
    tie = F.col(tiebreak) if tiebreak else F.col(item)
    entry = F.when(has_visible(item), F.struct(time_col.alias("t"), tie.alias("k"),
                                               F.col(item).alias("v")))
    return base.groupBy(F.col(session).alias("session_id")).agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"]).alias("items"))


def view_transitions(views: DataFrame, session: str = "session_id", item: str = "sku",
                     time: str | Column = "time", skip_first: bool = True,
                     unquote: bool = True, order: list[Column] | None = None,
                     drop_blank_items: bool = True, weight: str | None = None) -> DataFrame:
    """Directed counts of consecutive different items in time-ordered sessions.

    Rows need a non-null session, item and time.  Views are ordered per
    session by ``order`` (default: time, then item); blank items are dropped
    first, so their neighbours become adjacent.  A transition counts when
    the two items differ as exact text.  ``skip_first`` leaves out each
    session's first transition; ``unquote`` strips double quotes from the
    reported ids after the comparison.  ``drop_blank_items=False`` keeps
    blank items as ordinary items.  With ``weight``, a column of whole numbers, rows of
    different weight are lists of their own, and each transition counts by its list's weight.
    """
    lists = ["_s"] if weight is None else ["_w", "_s"]
    time_col = F.col(time) if isinstance(time, str) else time
    base = views.where(F.col(session).isNotNull() & F.col(item).isNotNull()
                       & time_col.isNotNull())
    if drop_blank_items:
        base = base.where(has_visible(item))
    order = order if order is not None else [time_col, F.col(item)]
    steps = with_neighbours(base.select(F.col(session).alias("_s"), F.col(item).alias("a"),
                                        *([] if weight is None else [F.col(weight).alias("_w")]),
                                        *[o.alias(f"_o{i}") for i, o in enumerate(order)]),
                            lists, [F.col(f"_o{i}").asc() for i in range(len(order))], ["a"])
    steps = steps.withColumnRenamed("next_a", "b")
    steps = steps.where(F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    if skip_first:
        steps = steps.where(~F.col("is_first"))
    p1 = strip_quotes("a") if unquote else F.col("a")
    p2 = strip_quotes("b") if unquote else F.col("b")
    n = F.count(F.lit(1)) if weight is None else F.sum("_w")
    return steps.groupBy(p1.alias("p1"), p2.alias("p2")).agg(n.alias("n"))


def adjacent_token_pairs(tokens: Column, start: int = 1) -> Column:
    """Array of ``struct(a, b)`` for neighbouring tokens from index ``start``.

    ``start`` is 0-based: with 1 the first pair is (tokens[1], tokens[2]).
    Built with higher-order functions, so no row is exploded per token.
    """
    n = F.greatest(F.size(tokens) - start - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, start + 1, n), F.slice(tokens, start + 2, n),
                      lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def sequence_line_transitions(lines: DataFrame, line: str = "line") -> DataFrame:
    """Transitions counted from stored ``session<TAB>a,b,c`` lines.

    Each line is split on every comma; the first token (session id glued to
    the first item) is never paired.  Neighbouring tokens from the second
    on count when both are non-blank and differ as exact text; quotes are
    stripped from the reported ids.
    """
    tokens = F.split(F.col(line), ",", -1)
    pairs = F.filter(adjacent_token_pairs(tokens, 1),
                     lambda p: has_visible(p["a"]) & has_visible(p["b"]) & (p["a"] != p["b"]))
    steps = lines.select(F.explode(pairs).alias("p"))
    return steps.groupBy(strip_quotes(F.col("p.a")).alias("p1"),
                         strip_quotes(F.col("p.b")).alias("p2")).agg(
        F.count(F.lit(1)).alias("n"))


def sequence_lines(sequences: DataFrame) -> DataFrame:
    """``session<TAB>a,b,c`` text of each session's ordered list."""
    return sequences.select(
        F.concat(F.col("session_id"), F.lit("\t"), F.array_join("items", ",")).alias("line"),
        "session_id")


def _pairs_of_halves(places: DataFrame) -> DataFrame:
    """``p1, p2, n`` over the places of different blocks of each session.

    ``places`` holds ``session_id, item, _blk, _last``.  Blocks are halved again and again:
    two blocks part at exactly one step, the earlier one into the left half.  There, an
    item's count on the left times one's count on the right gives all their pairs at
    once, so repeats in a long session cost nothing.
    """
    steps = F.ceil(F.log2(F.col("_last") + 1)).cast("int") - 1
    right = F.expr("shiftright(_blk, _step) & 1")
    halves = (places.where(F.col("_last") > 0)
              .groupBy("session_id", "_blk", "_last", "item").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_step", F.explode(F.sequence(F.lit(0), steps)))
              .groupBy("session_id", "_step", F.expr("shiftright(_blk, _step + 1)").alias("_node"), "item")
              .agg(F.sum(F.when(right == 0, F.col("_n"))).alias("_left"),
                   F.sum(F.when(right == 1, F.col("_n"))).alias("_right")))
    # The left items of a half of many blocks are dealt over as many tasks.
    share = F.expr("shiftleft(1, _step)")
    key = ["session_id", "_step", "_node", "_share"]
    earlier = halves.where("_left > 0").withColumn("_share", F.pmod(F.xxhash64("item"), share).cast("int")).select(
        *key, F.col("item").alias("p1"), "_left")
    later = halves.where("_right > 0").withColumn("_share", F.explode(F.sequence(F.lit(0), share - 1))).select(
        *key, F.col("item").alias("p2"), "_right")
    # Few rows make many pairs here, so the number of tasks must not follow the size of the rows.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return earlier.repartition(tasks, *key).join(later.repartition(tasks, *key), key).groupBy("p1", "p2").agg(F.sum(F.col("_left") * F.col("_right")).alias("n"))


def ordered_pair_counts(views: DataFrame, session: str = "session_id", item: str = "sku",
                        time: str = "time", block_size: int = 500) -> DataFrame:
    """Counts of ``(items[x], items[y])`` over all positions ``x < y``.

    The lists are those of ``session_sequences`` (views with non-null
    session, item and time; blank items dropped; ordered by time, then
    item).  Pairs are directed and self-pairs count.  No list is built:
    every view gets its place within its session (``with_group_rank``), and
    places are cut into blocks of ``block_size``.  Places of one block are
    paired one by one, those of different blocks by their items' counts, so
    the work on a very long session grows with its pairs of different items.
    """
    base = views.where(F.col(session).isNotNull() & F.col(item).isNotNull()
                       & F.col(time).isNotNull() & has_visible(item))
    base = base.select(F.col(session).alias("session_id"), F.col(item).alias("item"),
                       F.col(time).alias("_t"))
    ranked = with_group_rank(base, ["session_id"], [F.col("_t").asc(), F.col("item").asc()])
    block = lambda place: F.floor(place / block_size).cast("int")
    folder = scratch_dir(views.sparkSession, "session_places")
    placed = ranked.select("session_id", "item", F.col("rank0").alias("pos"), block(F.col("rank0")).alias("_blk"),
                           block(F.col("group_size") - 1).alias("_last"))
    placed.write.parquet(folder)
    places = views.sparkSession.read.schema(placed.schema).parquet(folder)
    x = places.select("session_id", "_blk", F.col("pos").alias("x"), F.col("item").alias("p1"))
    y = places.select("session_id", "_blk", F.col("pos").alias("y"), F.col("item").alias("p2"))
    near = (x.join(y, ["session_id", "_blk"]).where(F.col("x") < F.col("y"))
            .groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n")))
    return near.unionByName(_pairs_of_halves(places)).groupBy("p1", "p2").agg(F.sum("n").alias("n"))
