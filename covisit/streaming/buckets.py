"""Tables cut into hash buckets, of which an update replaces only those that changed.

A batch writes new versions of buckets beside the old ones, and then one small commit
that names the current version of every bucket of every table.  Readers follow the
last commit, so they see all of an update or nothing.  A batch that runs again after
a stop starts from the commit before it and replaces its own files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Versions = dict[tuple[str, int], int]


class BucketTables:
    """Tables below ``path``, given by ``{name: (schema, key column)}``."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, tuple[str, str]], buckets: int = 64):
        self.spark, self.path, self.tables, self.buckets = spark, path, tables, buckets

    def bucket(self, key: str) -> Column:
        """The bucket of a row by its key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> set[int]:
        """The buckets that hold the keys of ``rows``."""
        return {r[0] for r in rows.select(self.bucket(key)).distinct().collect()}

    def versions(self, before: int | None = None) -> Versions:
        """The version of each bucket after the last commit, or the last one before a batch."""
        if before == 0:
            return {}
        commits = self.spark.read.schema("table string, bucket int, version long, batch_id long").option(
            "basePath", f"{self.path}/commits").parquet(f"{self.path}/commits")
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        last = commits.agg(F.max("batch_id")).first()[0]
        rows = commits.where(F.col("batch_id") == last).collect()
        return {(r["table"], r["bucket"]): r["version"] for r in rows}

    def read(self, table: str, versions: Versions, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets."""
        schema = StructType.fromDDL(self.tables[table][0])
        wanted = range(self.buckets) if buckets is None else buckets
        paths = [f"{self.path}/{table}/version={versions[table, b]}/bucket={b}"
                 for b in wanted if (table, b) in versions]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, version: int) -> Versions:
        """Store whole buckets as a new version; returns the versions of those written."""
        target = f"{self.path}/{table}/version={version}"
        schema, key = self.tables[table]
        (rows.select(*StructType.fromDDL(schema).names, self.bucket(key).alias("bucket"))
         .hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target))
        held = self.spark.read.schema(f"{schema}, bucket int").parquet(target).select("bucket").distinct()
        return {(table, r[0]): version for r in held.collect()}

    def commit(self, versions: Versions, batch_id: int) -> None:
        """Make ``versions`` current."""
        rows = [(table, bucket, version) for (table, bucket), version in versions.items()]
        (self.spark.createDataFrame(rows, "table string, bucket int, version long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/commits/batch_id={batch_id}"))
