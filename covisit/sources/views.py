"""Page-view inputs: the view table, view documents and interaction CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from covisit.sources.tables import read_table

# Fixed schema of the view table; ids and time are kept as text.
VIEW_TABLE_SCHEMA = StructType([
    StructField("view_id", LongType()),
    StructField("session_id", StringType()),
    StructField("sku", StringType()),
    StructField("time", StringType()),
])

# Fixed schema of view documents as the tracker writes them.
VIEW_DOCUMENT_SCHEMA = StructType([
    StructField("view_id", LongType()),
    StructField("sessionId", StringType()),
    StructField("sku", StringType()),
    StructField("time", StringType()),
])

# Headerless interaction files: item, session.
INTERACTION_SCHEMA = StructType([
    StructField("item", StringType()),
    StructField("session_id", StringType()),
])


def read_view_table(spark: SparkSession, root: str, name: str = "pview") -> DataFrame:
    """Read the view table with its fixed schema (no inference)."""
    return read_table(spark, root, name, VIEW_TABLE_SCHEMA)


def read_view_documents(spark: SparkSession, path: str, fmt: str = "json",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Read view documents with a fixed schema; absent fields become null.

    ``fmt`` is any Spark source that yields documents (``json``, ``parquet``,
    or a document-store connector installed on the cluster).  The
    ``sessionId`` field is renamed to ``session_id``.
    """
    reader = spark.read.schema(VIEW_DOCUMENT_SCHEMA).format(fmt)
    if fmt == "json":
        # Keep strings exactly as stored and fail on nothing: a malformed
        # document yields nulls rather than stopping the scan.
        reader = reader.option("mode", "PERMISSIVE")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path).select(
        "view_id", F.col("sessionId").alias("session_id"), "sku", "time")


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``item,session`` CSV files with a fixed schema.

    Fields are taken exactly as written (no trimming); repeated lines give
    repeated rows.
    """
    return (spark.read.schema(INTERACTION_SCHEMA)
            .option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
