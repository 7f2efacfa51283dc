"""Exact duplicates, merged in steps so that no group of copies meets in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.common import join_lookup, stored

# The characters deleted before texts are compared: space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"


def _number(digits: str) -> Column:
    return F.lit(digits).cast("decimal(20,0)")


# A row's rank is its length times this, less its id: longer texts first, then
# smaller ids.  Any 64-bit id is below half of it.
_SCALE = "20000000000000000000"
_HALF = "10000000000000000000"
_NO_ID = "9999999999999999999"


def _rank(text: Column, row_id: Column) -> Column:
    return (F.length(text).cast("decimal(10,0)") * _number(_SCALE)
            - F.coalesce(row_id.cast("decimal(20,0)"), _number(_NO_ID))).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    rest = F.pmod(-rank, _number(_SCALE).cast("decimal(38,0)"))
    signed = F.when(rest > _number(_HALF), rest - _number(_SCALE)).otherwise(rest)
    return F.when(rest != _number(_NO_ID), signed.cast("long"))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 64, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """Rows ``<id>, keep_id, group_size, kept, digest``: one for each input row.

    Texts are equal when they are identical without white space; null counts as
    empty.  Of equal texts, the one with the most characters as written stays,
    then the smallest id; a null id comes last, and is never marked as kept
    beside other ids.  Rows that repeat an id and a text share one decision.
    Ids are whole numbers.  Other input columns are not carried over.

    Copies are merged inside each input task, then per digest and salt, then per
    digest.  Every step groups by the whole text beside its digest, so texts
    that merely share a digest stay apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.translate(text, BLANKS, "").alias("bare"),
                       _rank(text, F.col(id_col)).alias("rank"))
    rows = rows.withColumn("digest", digest(F.col("bare")))

    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
              .groupBy("digest", "bare", "salt")
              .agg(F.max("rank").alias("rank"), F.count("*").alias("size")))
    merged = salted.groupBy("digest", "bare").agg(F.max("rank").alias("rank"),
                                                  F.sum("size").alias("size"))
    groups = stored(merged.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("rank").alias("rank"), F.sum("size").alias("size")))

    labels = stored(rows.select("id", "digest"))
    found = join_lookup(labels, groups.where("texts = 1").drop("texts"), "digest", "size",
                        labels.count())
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():
        # Different texts under one digest: their rows look up the text itself.
        found = found.unionByName(
            rows.drop("rank").join(shared, "digest", "left_semi")
            .join(merged, ["digest", "bare"]).drop("bare"))
    keep = _ranked_id(F.col("rank"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "digest")
