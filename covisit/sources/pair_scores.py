"""Stored pair scores, shared by the rankings so they never recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

PAIR_SCORE_SCHEMA = StructType([
    StructField("p1", StringType()),
    StructField("p2", StringType()),
    StructField("n_both", LongType()),
    StructField("n1", LongType()),
    StructField("n2", LongType()),
    StructField("jaccard", DoubleType()),
    StructField("cosine", DoubleType()),
])

# Characters that would corrupt the text layout if they appeared in an id.
_DELIMITERS = r"[\t,|\r\n]"


def write_pair_scores(scores: DataFrame, path: str) -> None:
    """Store pair scores as Parquet, replacing the folder's contents."""
    scores.select(*PAIR_SCORE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path, compression="zstd")


def read_pair_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read stored pair scores with their fixed schema."""
    return spark.read.schema(PAIR_SCORE_SCHEMA).parquet(path)


def write_pair_scores_text(scores: DataFrame, path: str) -> None:
    """Store scores as lines ``p1|p2<TAB>,jaccard,cosine,p1,p2`` in compressed files.

    Pairs whose ids hold a tab, comma, pipe or line break are left out
    rather than written as corrupt lines.  Doubles are written in a form
    that reads back to the identical value.
    """
    clean = scores.where(~F.col("p1").rlike(_DELIMITERS) & ~F.col("p2").rlike(_DELIMITERS))
    line = F.concat(
        F.col("p1"), F.lit("|"), F.col("p2"), F.lit("\t,"),
        F.col("jaccard").cast("string"), F.lit(","),
        F.col("cosine").cast("string"), F.lit(","),
        F.col("p1"), F.lit(","), F.col("p2"))
    clean.select(line.alias("value")).write.mode("overwrite").text(path, compression="gzip")


def read_pair_scores_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text layout of ``write_pair_scores_text`` back into columns."""
    value = F.col("value")
    rest = F.substring(value, F.instr(value, "\t") + 1, F.lit(1 << 30))
    fields = F.split(rest, ",", -1)
    return spark.read.text(path).select(
        F.get(fields, 3).alias("p1"),
        F.get(fields, 4).alias("p2"),
        F.get(fields, 1).cast("double").alias("jaccard"),
        F.get(fields, 2).cast("double").alias("cosine"),
    )
