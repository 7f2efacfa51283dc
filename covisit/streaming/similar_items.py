"""Similar items kept up to date while views arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covisit.functions.text import pair_id
from covisit.operators.similarity import cosine_expr, item_sessions, top_similar
from covisit.operators.skew import spread_join
from covisit.operators.views import valid_views
from covisit.streaming.buckets import BucketTables
from covisit.streaming.changelog import write_batch
from covisit.streaming.jobs import _run, _source

TABLES = {
    "support": ("item string, support long", "item"),
    "pairs": ("p1 string, p2 string, n_both long, n1 long, n2 long, cosine double", "p1"),
    "documents": ("_id string, p1 string, p2 string, cosine double, rank int", "p1"),
}
SESSION_SCHEMA = "session_id string, item string"


def similar_item_tables(spark: SparkSession, work_dir: str) -> BucketTables:
    """The stored supports, pair scores (both directions) and documents of a stream."""
    return BucketTables(spark, f"{work_dir}/tables", TABLES)


class _Update:
    """One batch: what its new item-session rows change, and nothing else."""

    def __init__(self, spark: SparkSession, work_dir: str, batch_id: int):
        self.spark, self.batch_id, self.work_dir = spark, batch_id, work_dir
        self.tables = similar_item_tables(spark, work_dir)
        self.before = self.tables.versions(batch_id)

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written once; a batch that runs again replaces them."""
        target = f"{self.work_dir}/steps/{name}/batch_id={self.batch_id}"
        rows.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(rows.schema).parquet(target)

    def _new_sessions(self, views: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Item-session rows seen for the first time, and the earlier ones of the same sessions."""
        found = self._stored(item_sessions(valid_views(views)).select("session_id", "item"), "found")
        store, bucket = f"{self.work_dir}/sessions", self.tables.bucket("session_id")
        if self.batch_id:
            touched = list(self.tables.buckets_of(found, "session_id"))
            earlier = (self.spark.read.schema(f"{SESSION_SCHEMA}, batch_id long, bucket int")
                       .option("basePath", store).parquet(store)
                       .where((F.col("batch_id") < self.batch_id) & F.col("bucket").isin(touched))
                       .join(found.select("session_id").distinct(), "session_id", "left_semi")
                       .select("session_id", "item"))
        else:
            earlier = self.spark.createDataFrame([], SESSION_SCHEMA)
        earlier = self._stored(earlier, "earlier")
        new = self._stored(found.join(earlier, ["session_id", "item"], "left_anti"), "new")
        write_batch(new.withColumn("bucket", bucket).hint("rebalance", "bucket"), self.batch_id, store, "bucket")
        return new, earlier

    def _gained(self, new: DataFrame, earlier: DataFrame) -> DataFrame:
        """``p1, p2, n_both``: common sessions gained by each pair, in both directions."""
        others = earlier.withColumn("known", F.lit(True)).unionByName(new.withColumn("known", F.lit(False)))
        met = spread_join(new.withColumnRenamed("item", "p1"), others.withColumnRenamed("item", "p2"),
                          "session_id", "p1").where("p1 <> p2")
        # A pair of two new rows is met from both sides, one with an earlier row only once.
        sides = F.when(F.col("known"), F.array(F.struct("p1", "p2"), F.struct(
            F.col("p2").alias("p1"), F.col("p1").alias("p2")))).otherwise(F.array(F.struct("p1", "p2")))
        return met.select(F.inline(sides)).groupBy("p1", "p2").agg(F.count("*").alias("n_both"))

    def _changes(self, documents: DataFrame, before: DataFrame) -> DataFrame:
        """New and changed documents, and those that left a list, marked ``removed``."""
        values = F.struct("_id", "cosine", "rank")
        both = documents.select("p1", "p2", values.alias("now")).join(
            before.select("p1", "p2", values.alias("then")), ["p1", "p2"], "full")
        return both.where(~F.col("now").eqNullSafe(F.col("then"))).select(
            F.coalesce("now._id", "then._id").alias("_id"), "p1", "p2", "now.cosine", "now.rank",
            F.col("now").isNull().alias("removed"))

    def apply(self, views: DataFrame) -> None:
        tables, before, after = self.tables, self.before, dict(self.before)
        new, earlier = self._new_sessions(views)
        gained = self._stored(self._gained(new, earlier), "gained")

        items = self._stored(new.groupBy("item").agg(F.count("*").alias("support")), "items")
        known = tables.read("support", before, tables.buckets_of(items, "item"))
        after |= tables.write("support", known.unionByName(items).groupBy("item").agg(
            F.sum("support").alias("support")), self.batch_id)

        # A changed support changes the scores of all pairs of the item, in both directions.
        partners = tables.read("pairs", before, tables.buckets_of(items, "item")).join(
            items, F.col("p1") == F.col("item"), "left_semi").select(F.col("p2").alias("item"))
        touched = tables.buckets_of(items.select("item").unionByName(partners).unionByName(
            gained.select(F.col("p1").alias("item"))), "item")
        support = tables.read("support", after)
        counts = (tables.read("pairs", before, touched).select("p1", "p2", "n_both").unionByName(gained)
                  .groupBy("p1", "p2").agg(F.sum("n_both").alias("n_both")))
        scored = (counts.join(support.select(F.col("item").alias("p1"), F.col("support").alias("n1")), "p1")
                  .join(support.select(F.col("item").alias("p2"), F.col("support").alias("n2")), "p2")
                  .withColumn("cosine", cosine_expr(F.col("n_both"), F.col("n1"), F.col("n2"))))
        after |= tables.write("pairs", scored, self.batch_id)

        best = top_similar(tables.read("pairs", after, touched), "cosine")
        documents = self._stored(best.select(pair_id("p1", "p2").alias("_id"), "p1", "p2", "cosine", "rank"), "best")
        changes = f"{self.work_dir}/changes"
        write_batch(self._changes(documents, tables.read("documents", before, touched)), self.batch_id, changes)
        changed = tables.buckets_of(self.spark.read.schema("p1 string").parquet(
            f"{changes}/batch_id={self.batch_id}"), "p1")
        after |= tables.write("documents", documents.where(tables.bucket("p1").isin(list(changed))), self.batch_id)
        tables.commit(after, self.batch_id)


def run_streaming_similar_items(spark: SparkSession, source: str, schema: StructType, work_dir: str,
                                files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Each item's 20 most similar items by cosine, maintained over a view stream.

    A batch pairs only item-session rows not seen before, with each other and with the
    earlier rows of their sessions, so repeated and late views count as in a full run.
    Scores are computed anew in the buckets that hold an item whose support changed or a
    partner of one; other buckets are not read.  All scores are stored, see
    ``similar_item_tables``.

    ``changes/batch_id=N`` below ``work_dir`` lists the documents to write to or remove
    from (``removed``) the store a shop reads; unchanged documents are not in it.
    The stored tables move on together when the batch is complete, and a restarted stream
    runs an unfinished batch again from the state before it.  Earlier versions of buckets
    stay on disk and may be deleted once no reader uses them.  Returns the current documents.
    """
    _run(_source(spark, source, schema, files_per_batch, fmt), "append", f"{work_dir}/checkpoint",
         lambda batch, batch_id: _Update(spark, work_dir, batch_id).apply(batch))
    tables = similar_item_tables(spark, work_dir)
    return tables.read("documents", tables.versions())
