"""Global order without single-task windows: positions and neighbours.

Positions come from a range sort into balanced partitions (a unique last
key splits even runs of identical rows), checkpointed once, plus a small
table with one row per partition.  Places and neighbours within groups are
found the same way, so no task ever holds an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.session import checkpoint_root

_ROW_BITS = 33


def _sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-sorted by ``order``, with ``_mid`` (row id) and ``_part``.

    ``_mid`` grows along the global order; ``_part`` is the index of the
    sorted partition a row sits in.  A unique last sort key lets the range
    partitioner split even a run of identical rows, so no partition gets a
    whole hot group.  The result is checkpointed (eagerly) into the
    cluster's checkpoint folder: later passes read the same sorted rows
    instead of sorting again, the row ids cannot differ between passes, and
    the lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = (tied.orderBy(*order, F.col("_tie").asc()).drop("_tie")
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    return ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the global ``order``.

    A window with no partition would pull every row into one task.  Instead
    the table is range-sorted, each row gets its partition index and its
    index within the partition, and the start of each partition is the sum
    of the sizes of the partitions before it - a table with one row per
    partition, small by construction.  The broadcast join keeps the sorted
    layout, so the result is already in ``order`` partition by partition.
    """
    ordered = _sorted_checkpoint(df, order)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (ordered.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + local + 1)
            .drop("_mid", "_part", "_start"))


def rank_in_parts(df: DataFrame, group: list[str], part: str, order: list[Column]) -> DataFrame:
    """Add ``rank0`` (0-based place within the group) and ``group_size``.

    Each group is cut into parts by the column ``part``; places run part by
    part and by ``order`` inside a part.  Rows are numbered within a part and
    shifted by the sizes of the group's earlier parts, from a table with one
    row per group and part, so a hot group is never brought together.  Group
    columns must not be null.
    """
    key = [*group, part]
    of_group = Window.partitionBy(*group)
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        *key, (F.sum("_n").over(of_group.orderBy(part)) - F.col("_n")).alias("_before"),
        F.sum("_n").over(of_group).alias("group_size"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return (df.withColumn("_place", place).join(before, key)
            .withColumn("rank0", F.col("_before") + F.col("_place"))
            .drop("_place", "_before"))


def with_group_rank(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add ``rank0`` (0-based place within the group by ``order``) and ``group_size``.

    The parts of a group are the range-sorted partitions that it spans.
    """
    ordered = _sorted_checkpoint(df, [F.col(g).asc() for g in group] + list(order))
    return rank_in_parts(ordered, group, "_part", [F.col("_mid")]).drop("_mid", "_part")


def with_neighbours(df: DataFrame, group: list[str], order: list[Column],
                    carry: list[str]) -> DataFrame:
    """Each row with the ``carry`` columns of the next row of its group.

    Adds ``next_<c>`` for every carried column (null on the group's last row)
    and ``is_first`` (true on the group's first row).  Rows are range-sorted
    into balanced partitions and take their neighbours there; the first and
    last row of each partition find theirs in a table with one row per
    partition.  A group holding a third of all rows, or a run of identical rows
    that large, is thus spread evenly over tasks.
    """
    sort = [F.col(g).asc() for g in group] + list(order)
    ordered = _sorted_checkpoint(df, sort)
    key = F.struct(*[F.col(g) for g in group])
    succ = F.struct(key.alias("k"), *[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy("_part").orderBy("_mid")
    rows = ordered.select(
        *df.columns, "_part",
        key.alias("_key"),
        F.lead(succ).over(w).alias("_next"),
        F.lag(key).over(w).alias("_prev"))
    edges = ordered.groupBy("_part").agg(
        F.min_by(succ, F.col("_mid")).alias("_first"),
        F.max_by(key, F.col("_mid")).alias("_last"))
    parts = Window.orderBy("_part")
    edges = edges.select(
        "_part",
        F.lead("_first").over(parts).alias("_next_edge"),
        F.lag("_last").over(parts).alias("_prev_edge"))
    joined = rows.join(F.broadcast(edges), "_part")
    nxt = F.coalesce(F.col("_next"), F.col("_next_edge"))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_edge"))
    same_next = nxt["k"].eqNullSafe(F.col("_key"))
    return joined.select(
        *df.columns,
        *[F.when(same_next, nxt[c]).alias(f"next_{c}") for c in carry],
        (~F.coalesce(prev.eqNullSafe(F.col("_key")), F.lit(False))).alias("is_first"))
