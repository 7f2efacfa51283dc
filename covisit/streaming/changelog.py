"""Changelog sink: one folder per micro-batch, replaced when a batch replays."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    """Store one micro-batch's rows; a replayed batch replaces its own folder."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(schema.fields).add("batch_id", "long")
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest(spark: SparkSession, path: str, schema: StructType,
           keys: Sequence[str]) -> DataFrame:
    """Current rows of an update-mode changelog: each key's newest version."""
    values = [c for c in schema.fieldNames() if c not in keys]
    log = _read(spark, path, schema)
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
           value: str) -> DataFrame:
    """Current totals of a delta changelog: the sum of each key's deltas.

    Keys whose total is zero are gone.
    """
    log = _read(spark, path, schema)
    totals = log.groupBy(*keys).agg(F.sum(value).alias(value))
    return totals.where(F.col(value) != 0)
