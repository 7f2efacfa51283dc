"""Contiguous shards of nearly equal size in bytes, from global prefix sums."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOCKS = 100_000


def _id_blocks(rows: DataFrame, id_col: str, blocks: int) -> DataFrame:
    """Add ``block``: the range of ids a row lies in; blocks hold about as many rows."""
    cuts = rows.select(F.percentile_approx(
        F.col(id_col).cast("double"), [k / blocks for k in range(1, blocks)],
        4 * blocks)).first()[0] if blocks > 1 else None
    splits = [float("-inf"), *sorted(set(cuts or [])), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    placed = Bucketizer(splits=splits, inputCol="_position", outputCol="block",
                        handleInvalid="keep").transform(
        rows.withColumn("_position", F.col(id_col).cast("double"))).drop("_position")
    return placed.withColumn("block", F.coalesce("block", F.lit(float(len(splits)))))


def balanced_shards(docs: DataFrame, shards: int, size: Column, id_col: str = "doc_id",
                    block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with columns ``size, shard, slot`` added (replacing any of those names).

    Rows in order of id fill shards 0 to ``shards - 1``; each shard takes an
    equal share of the summed ``size``, to within one row.  ``slot`` counts a
    shard's rows from 0.  Rows without an id come last.  One row larger than a
    share can leave a neighbouring shard empty; an empty table gives no rows.

    The ids are cut into blocks of about ``block_bytes``.  A first pass sums the
    blocks, whose running totals place every block in the whole; a second adds
    the running sum inside each block.  Texts are shuffled once, by block.
    """
    rows = docs.withColumn("size", size.cast("long"))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = int(max(1, min(MAX_BLOCKS, max(shards, total // block_bytes), count)))
    rows = _id_blocks(rows, id_col, blocks)

    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows"))

    inside = Window.partitionBy("block").orderBy(F.col(id_col).asc_nulls_last(), "size")
    middle = (F.col("_bytes") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
              - F.expr("size div 2"))
    share = max(1, -(-total // shards))
    placed = rows.join(F.broadcast(starts), "block").withColumns({
        "shard": F.least(F.floor(middle / F.lit(share)), F.lit(shards - 1)).cast("int"),
        "_row": F.col("_rows") + F.row_number().over(inside) - 1})
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").withColumn(
        "slot", F.col("_row") - F.col("_first")).select(
        *(c for c in docs.columns if c not in ("size", "shard", "slot")), "size", "shard", "slot")
