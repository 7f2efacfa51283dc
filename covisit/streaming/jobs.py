"""Streaming jobs: item support, word counts, bought-together and viewed-next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from covisit.functions.text import has_visible
from covisit.operators.baskets import purchase_pairs
from covisit.operators.sessions import view_transitions
from covisit.operators.text import word_count
from covisit.operators.views import valid_views
from covisit.streaming.changelog import latest, summed, write_batch

VIEW_BUCKETS = 256

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SUPPORT_SCHEMA = StructType([StructField("item", StringType()), StructField("support", LongType())])
WORD_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])
PAIR_SCHEMA = StructType([StructField("p1", StringType()), StructField("p2", StringType()),
                          StructField("n", LongType())])


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


def _source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int,
            fmt: str) -> DataFrame:
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(path))


def _run(query_df: DataFrame, mode: str, checkpoint: str, handler) -> None:
    q = (query_df.writeStream.outputMode(mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(handler)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def run_streaming_item_support(spark: SparkSession, source: str, schema: StructType,
                               work_dir: str, files_per_batch: int = 1,
                               fmt: str = "parquet") -> DataFrame:
    """Distinct viewing sessions per item, kept up to date over a view stream.

    Valid views are deduplicated on ``(item, session)`` in the state store,
    so a repeated or re-delivered view never raises a count; the counts are
    then maintained per item.  Returns the current table.
    """
    _use_rocksdb(spark)
    views = valid_views(_source(spark, source, schema, files_per_batch, fmt))
    pairs = views.select("item", "session_id").dropDuplicates(["item", "session_id"])
    counts = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    log = f"{work_dir}/changelog"
    _run(counts, "update", f"{work_dir}/checkpoint",
         lambda df, batch_id: write_batch(df, batch_id, log))
    return latest(spark, log, SUPPORT_SCHEMA, ["item"])


def run_streaming_word_count(spark: SparkSession, source: str, schema: StructType,
                             work_dir: str, text: str = "line", files_per_batch: int = 1,
                             fmt: str = "parquet") -> DataFrame:
    """Word counts (whitespace tokens, case kept) maintained over a line stream."""
    _use_rocksdb(spark)
    counts = word_count(_source(spark, source, schema, files_per_batch, fmt), text)
    log = f"{work_dir}/changelog"
    _run(counts, "update", f"{work_dir}/checkpoint",
         lambda df, batch_id: write_batch(df, batch_id, log))
    return latest(spark, log, WORD_SCHEMA, ["word"])


def run_streaming_bought_together(spark: SparkSession, source: str, schema: StructType,
                                  work_dir: str, line: str = "line", files_per_batch: int = 1,
                                  fmt: str = "parquet") -> DataFrame:
    """Bought-together pair counts maintained over a stream of purchase lines."""
    _use_rocksdb(spark)
    lines = _source(spark, source, schema, files_per_batch, fmt)
    counts = purchase_pairs(lines, line)
    log = f"{work_dir}/changelog"
    _run(counts, "update", f"{work_dir}/checkpoint",
         lambda df, batch_id: write_batch(df, batch_id, log))
    return latest(spark, log, PAIR_SCHEMA, ["p1", "p2"])


def run_streaming_viewed_next(spark: SparkSession, source: str, schema: StructType,
                              work_dir: str, files_per_batch: int = 1,
                              fmt: str = "parquet") -> DataFrame:
    """Viewed-next counts over a view stream where views may arrive late.

    Each micro-batch stores its usable views (non-null session, item and
    time; item not blank) and writes signed deltas of the counts.  For every
    session it touches, only the slice of earlier views that the new views
    can affect is recounted: from the nearest earlier view before the
    batch's first new view of that session to the nearest one after its
    last.  Transitions outside the slice cannot change, so the delta is the
    slice's count with the new views minus its count without them.  A late
    view thus removes the transition it splits and adds the two it creates,
    and a long session's whole history is scanned by an aggregate but never
    re-sorted.  Views are stored in ``VIEW_BUCKETS`` partitions by a hash of the
    session, and a batch reads only the partitions of its sessions.  The current counts are the sums of the deltas.  A replayed
    batch reads only earlier batches' views and replaces its own output.
    """
    store = f"{work_dir}/views"
    deltas = f"{work_dir}/deltas"
    view_schema = StructType([StructField("session_id", StringType()),
                              StructField("sku", StringType()),
                              StructField("time", StringType())])
    spark_ = spark
    key = F.struct("time", "sku")
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(VIEW_BUCKETS)).cast("int")

    def slice_before(new: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark_.createDataFrame([], view_schema)
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        stored = (spark_.read.schema(StructType(view_schema.fields).add("batch_id", "long")
                                     .add("bucket", "integer"))
                  .option("basePath", store).parquet(store)
                  .where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched))
                  .drop("batch_id", "bucket"))
        bounds = new.groupBy("session_id").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
        old = stored.join(bounds, "session_id")
        edges = old.groupBy("session_id").agg(
            F.max(F.when(key < F.col("_lo"), key)).alias("_prev"),
            F.min(F.when(key > F.col("_hi"), key)).alias("_next"))
        return (old.join(edges, "session_id")
                .where((key >= F.coalesce("_prev", "_lo")) & (key <= F.coalesce("_next", "_hi")))
                .select("session_id", "sku", "time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("session_id").isNotNull() & F.col("sku").isNotNull()
                          & F.col("time").isNotNull() & has_visible("sku")
                          ).select("session_id", "sku", "time")
        new = new.persist()
        before = slice_before(new, batch_id).persist()
        try:
            # The slices without and with the new views are sorted together, as two sets of lists.
            both = before.withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))).unionByName(
                new.withColumn("sign", F.lit(1)))
            delta = view_transitions(both, skip_first=False, weight="sign").where(F.col("n") != 0)
            write_batch(delta, batch_id, deltas)
            write_batch(new.withColumn("bucket", bucket).hint("rebalance", "bucket"), batch_id,
                        store, "bucket")
        finally:
            before.unpersist()
            new.unpersist()

    _run(_source(spark, source, schema, files_per_batch, fmt), "append",
         f"{work_dir}/checkpoint", handle)
    return summed(spark, deltas, PAIR_SCHEMA, ["p1", "p2"], "n")
