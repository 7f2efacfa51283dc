"""Rebuild every recommendation output and report their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from covisit.plans.bought_together import run_bought_together
from covisit.plans.similar_items import run_similar_items
from covisit.plans.viewed_next import run_viewed_next
from covisit.session import scratch_dir
from covisit.sources import read_table, read_view_table

REPORT_SCHEMA = StructType([StructField("output", StringType()), StructField("rows", LongType())])


def run_refresh(spark: SparkSession, views: DataFrame, basket_lines: DataFrame,
                out_dir: str, fmt: str = "json") -> DataFrame:
    """Rebuild all outputs under ``out_dir``, each in its own target folder.

    Pair scores are stored once (``stages/``) and both rankings read them.
    Viewed-next counts are taken straight from the views (no per-session
    lists), so a crawler session cannot turn into one oversized record.
    Every target is replaced as a whole, so a rerun after a stop yields the
    same outputs without duplicated documents.  Returns one row per output
    with its document count, counted from what was written.
    """
    similar = run_similar_items(spark, views, f"{out_dir}/similar_items", fmt=fmt)
    viewed = run_viewed_next(spark, views, f"{out_dir}/viewed_next", fmt=fmt, via_lists=False)
    bought = run_bought_together(spark, basket_lines.select("line"),
                                 f"{out_dir}/bought_together", fmt=fmt)
    targets = {
        "similar_items_jaccard_top20": similar["jaccard"],
        "similar_items_cosine_top20": similar["cosine"],
        "viewed_next_counts": viewed,
        "bought_together_counts": bought,
    }
    report = [(name, spark.read.format(fmt).load(path).count()) for name, path in targets.items()]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def recommendation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all recommendation outputs from the view and purchase tables."""
    return run_refresh(spark, read_view_table(spark, root),
                       read_table(spark, root, "basket_lines"),
                       scratch_dir(spark, "recommendation_refresh"))


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS output, count(*) AS rows FROM ({sql})"


def _refresh_sql() -> str:
    from covisit.plans import bought_together, similar_items, viewed_next
    parts = [
        _count_sql("similar_items_jaccard_top20", similar_items.SIMILAR_ITEMS_JACCARD_TOP20_SQL),
        _count_sql("similar_items_cosine_top20", similar_items.SIMILAR_ITEMS_COSINE_TOP20_SQL),
        _count_sql("viewed_next_counts", viewed_next.VIEWED_NEXT_COUNTS_SQL),
        _count_sql("bought_together_counts", bought_together.BOUGHT_TOGETHER_COUNTS_SQL),
    ]
    return "\nUNION ALL\n".join(parts)


# Expected-result SQL (DuckDB dialect): the size of each output.
RECOMMENDATION_REFRESH_SQL = _refresh_sql()
