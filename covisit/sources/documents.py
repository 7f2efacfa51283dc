"""Keyed document output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_documents(df: DataFrame, path: str, key_cols: tuple[str, ...] = ("p1", "p2"),
                    fmt: str = "json", id_col: str = "_id",
                    options: dict[str, str] | None = None) -> None:
    """Write one document per row with ``_id`` = the key columns joined by '|'.

    The target is replaced as a whole, so a rerun after a stop leaves exactly
    one document per ``_id``.  ``fmt`` may be ``json``, ``parquet`` or a
    document-store connector available on the cluster.  JSON files are compressed
    unless ``options`` name another ``compression``; Spark reads either kind.
    """
    doc = df.select(F.concat_ws("|", *key_cols).alias(id_col),
                    *[c for c in df.columns if c != id_col])
    writer = doc.write.mode("overwrite").format(fmt)
    for key, value in (({"compression": "gzip"} if fmt == "json" else {}) | (options or {})).items():
        writer = writer.option(key, value)
    writer.save(path)


def read_documents(spark: SparkSession, path: str, schema: StructType,
                   fmt: str = "json") -> DataFrame:
    """Read documents with a fixed schema; absent fields are null."""
    return spark.read.schema(schema).format(fmt).load(path)
