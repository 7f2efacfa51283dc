"""One clean table of views for later jobs, and the views set aside with a reason."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.text import strip_quotes, trim_control
from covisit.functions.times import parse_iso_utc
from covisit.operators.skew import spread_join
from covisit.plans.viewed_next import PARSED_TIME_SQL
from covisit.session import scratch_dir
from covisit.sources import read_table, read_view_table

COLUMNS = ["view_id", "session_id", "sku", "viewed_at"]


def checked_views(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each ``view_id`` once, with clean values and the ``reason`` to refuse it, or null.

    Only the letters A to Z change their case.  The reason is ``session`` (none left
    after trimming), ``time`` (not a UTC instant) or ``sku`` (not in ``catalog``),
    whichever comes first.
    """
    clean = views.dropDuplicates(["view_id"]).select(
        "view_id",
        F.translate(trim_control("session_id"), string.ascii_uppercase,
                    string.ascii_lowercase).alias("session_id"),
        F.translate(trim_control(strip_quotes("sku")), string.ascii_lowercase,
                    string.ascii_uppercase).alias("sku"),
        parse_iso_utc("time").alias("viewed_at"))
    known = catalog.select("sku").distinct().withColumn("_known", F.lit(True))
    reason = (F.when(F.coalesce("session_id", F.lit("")) == "", "session")
              .when(F.col("viewed_at").isNull(), "time")
              .when(F.col("_known").isNull(), "sku"))
    return spread_join(clean, known, "sku", "view_id", "left").select(*COLUMNS, reason.alias("reason"))


def run_clean_views(spark: SparkSession, views: DataFrame, catalog: DataFrame,
                    out_dir: str) -> dict[str, str]:
    """Write ``accepted`` and ``set_aside`` views below ``out_dir``; a rerun replaces both.

    Of the views that agree in session, product and instant, the one with the smallest
    ``view_id`` is accepted and the others are set aside as ``repeat``.  The accepted
    table is a plain aggregate, so a view fired any number of times meets in no task.
    """
    targets = {name: f"{out_dir}/{name}" for name in ("accepted", "set_aside")}
    stage = scratch_dir(spark, "checked_views")
    checked_views(views, catalog).write.parquet(stage)
    checked = spark.read.parquet(stage)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    (good.groupBy("session_id", "sku", "viewed_at").agg(F.min("view_id").alias("view_id"))
     .select(*COLUMNS).write.mode("overwrite").parquet(targets["accepted"]))
    repeats = good.join(spark.read.parquet(targets["accepted"]).select("view_id"), "view_id", "left_anti")
    (checked.where(F.col("reason").isNotNull())
     .unionByName(repeats.withColumn("reason", F.lit("repeat")))
     .write.mode("overwrite").parquet(targets["set_aside"]))
    return targets


def clean_views(spark: SparkSession, root: str) -> DataFrame:
    """All views of the tracker, cleaned; ``reason`` is null for the accepted ones."""
    targets = run_clean_views(spark, read_view_table(spark, root), read_table(spark, root, "sku_tags"),
                              scratch_dir(spark, "clean_views"))
    accepted = spark.read.parquet(targets["accepted"]).withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(targets["set_aside"]))


# Expected result (DuckDB dialect, tables registered under their own names).
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'"
CLEAN_VIEWS_SQL = f"""
WITH clean AS (
  SELECT DISTINCT view_id,
         translate(regexp_replace(session_id, {_TRIM}),
                   '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS session_id,
         translate(regexp_replace(replace(sku, '"', ''), {_TRIM}),
                   '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS sku,
         {PARSED_TIME_SQL} AS viewed_at
  FROM pview)
SELECT *, CASE WHEN session_id IS NULL OR session_id = '' THEN 'session'
               WHEN viewed_at IS NULL THEN 'time'
               WHEN sku IS NULL OR sku NOT IN (SELECT sku FROM sku_tags) THEN 'sku'
               WHEN view_id > min(view_id) OVER (PARTITION BY session_id, sku, viewed_at) THEN 'repeat'
          END AS reason
FROM clean
"""
