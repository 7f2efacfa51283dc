"""A text corpus made ready for training, in stages that each store their result.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES``: toxic
documents go, then exact copies, near copies and documents that contain benchmark
passages; the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.decontaminate import benchmark_overlaps
from covisit.llm.exact_dedup import exact_duplicates
from covisit.llm.jobs import fitted_toxicity, vocabulary
from covisit.llm.packing import pack
from covisit.llm.simhash import near_duplicates
from covisit.session import scratch_dir
from covisit.sources.tables import read_table

TOXIC_FROM = 0.3


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: a number for each row, ordered like ``doc_id``, nulls last.

    Ids may be missing or repeated, so the stages decide by this number.  It is
    fixed once a stage has stored its result.  The second sort key spreads a run
    of equal ids over tasks.
    """
    tied = docs.withColumn("row_id", F.monotonically_increasing_id())
    return (tied.orderBy(F.col("doc_id").asc_nulls_last(), "row_id")
            .withColumn("row_id", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored as not toxic, numbered for the next stages; a null text counts as empty."""
    model = fitted_toxicity(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "labels"))
    return numbered(docs).where(model.score("text") < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    dropped = exact_duplicates(docs, id_col="row_id").where("not kept").select("row_id")
    return docs.join(dropped, "row_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first row of each group of near copies."""
    dropped = near_duplicates(docs, id_col="row_id").where("row_id <> component_id").select("row_id")
    return docs.join(dropped, "row_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows that share no passage with a benchmark item."""
    found = benchmark_overlaps(docs.select(F.col("row_id").alias("doc_id"), "text"),
                               read_table(spark, tables_dir, "benchmark"))
    dropped = found.select(F.col("doc_id").alias("row_id")).distinct()
    return docs.join(dropped, "row_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that fill training sequences of 2,048 tokens."""
    return pack(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result; every stage is stored below the shared checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
