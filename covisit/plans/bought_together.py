"""Bought together: purchase-line parsing and adjacent-product counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from covisit.operators import baskets as bsk
from covisit.session import scratch_dir
from covisit.sources import read_lines, read_table
from covisit.sources.documents import read_documents, write_documents

K = 20

PAIR_COUNT_DOC_SCHEMA = StructType([
    StructField("_id", StringType()), StructField("p1", StringType()),
    StructField("p2", StringType()), StructField("n", LongType()),
])
COUNT_VALUE_SCHEMA = StructType([StructField("_id", StringType()), StructField("value", LongType())])


def run_bought_together(spark: SparkSession, lines: DataFrame | str, out_dir: str,
                        fmt: str = "json") -> str:
    """Whole bought-together job: purchase lines in, pair-count documents out.

    ``lines`` is a folder of text files or a DataFrame with a ``line``
    column.  Returns the documents folder.
    """
    df = read_lines(spark, lines) if isinstance(lines, str) else lines
    target = f"{out_dir}/bought_together"
    write_documents(bsk.purchase_pairs(df), target, fmt=fmt)
    return target


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_lines")


def read_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Raw purchase lines parsed into a basket id and its variant tokens."""
    return bsk.parse_basket_lines(_lines(spark, root))


def normalize_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Baskets with each variant token rolled up to its product."""
    return bsk.normalize_baskets(bsk.parse_basket_lines(_lines(spark, root)))


def bought_together_top20(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the 20 products most often listed right after it."""
    return bsk.top_by_count(bsk.purchase_pairs(_lines(spark, root)), K)


def bought_together_symmetric_top20(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the 20 products most often listed next to it, before or after."""
    counts = bsk.purchase_pairs(_lines(spark, root))
    both = counts.unionByName(counts.select(F.col("p2").alias("p1"), F.col("p1").alias("p2"), "n"))
    return bsk.top_by_count(both.groupBy("p1", "p2").agg(F.sum("n").alias("n")), K)


def bought_together_from_lineitem(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent-part counts over order lines ordered by line number."""
    lineitem = read_table(spark, root, "lineitem")
    return bsk.neighbour_pair_counts(
        lineitem, "l_orderkey", ["l_linenumber", "l_partkey", "l_suppkey"],
        F.col("l_partkey").cast("string"))


def split_pair_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored ``{_id, value}`` pair counts reshaped into ``_id, p1, p2, count``."""
    work = scratch_dir(spark, "split_pair_keys")
    counts = bsk.purchase_pairs(_lines(spark, root))
    stored = f"{work}/pair_counts"
    write_documents(counts.select("p1", "p2", F.col("n").alias("value")), stored)
    docs = read_documents(spark, stored, COUNT_VALUE_SCHEMA)
    reshaped = bsk.split_pair_key(docs)
    target = f"{work}/split"
    reshaped.write.mode("overwrite").json(target)
    return read_documents(spark, target, StructType([
        StructField("_id", StringType()), StructField("p1", StringType()),
        StructField("p2", StringType()), StructField("count", StringType())]))


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered under their own names).
# --------------------------------------------------------------------------

_VISIBLE = r"'[^\x00-\x20]'"


def split_commas_sql(text: str) -> str:
    """Comma split that drops trailing empty tokens ('' gives one empty token)."""
    return (f"CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ',') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({text}, ','), ',') END")


READ_BASKETS_SQL = f"""
WITH t AS (
  SELECT line_id, {split_commas_sql("replace(line, '\"', '')")} AS toks
  FROM basket_lines WHERE regexp_matches(line, {_VISIBLE}))
SELECT line_id, toks[1] AS basket_id, list_slice(toks, 2, len(toks)) AS items FROM t
"""

NORMALIZE_BASKETS_SQL = f"""
SELECT line_id, basket_id, list_transform(items, lambda x: split_part(x, '-', 1)) AS products
FROM ({READ_BASKETS_SQL})
"""

_PRODUCT_A = "replace(split_part(a, '-', 1), '\"', '')"
_PRODUCT_B = "replace(split_part(b, '-', 1), '\"', '')"

BOUGHT_TOGETHER_PAIRS_SQL = f"""
WITH t AS (SELECT {split_commas_sql("line")} AS toks FROM basket_lines),
p AS (SELECT toks[i] AS a, toks[i + 1] AS b FROM t, range(2, len(toks)) r(i))
SELECT {_PRODUCT_A} AS p1, {_PRODUCT_B} AS p2, count(*) AS n
FROM p
WHERE regexp_matches(a, {_VISIBLE}) AND regexp_matches(b, {_VISIBLE}) AND {_PRODUCT_A} <> {_PRODUCT_B}
GROUP BY 1, 2
"""

BOUGHT_TOGETHER_COUNTS_SQL = f"""
SELECT p1 || '|' || p2 AS _id, p1, p2, n FROM ({BOUGHT_TOGETHER_PAIRS_SQL})
"""

BOUGHT_TOGETHER_TOP20_SQL = f"""
SELECT p1, p2, n, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY p1 ORDER BY n DESC, p2) AS INTEGER) AS rank
  FROM ({BOUGHT_TOGETHER_PAIRS_SQL}))
WHERE rank <= 20
"""

BOUGHT_TOGETHER_SYMMETRIC_TOP20_SQL = f"""
WITH c AS ({BOUGHT_TOGETHER_PAIRS_SQL}),
b AS (SELECT p1, p2, CAST(sum(n) AS BIGINT) AS n
      FROM (SELECT p1, p2, n FROM c UNION ALL SELECT p2, p1, n FROM c) GROUP BY ALL)
SELECT p1, p2, n, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY p1 ORDER BY n DESC, p2) AS INTEGER) AS rank FROM b)
WHERE rank <= 20
"""

BOUGHT_TOGETHER_FROM_LINEITEM_SQL = """
WITH s AS (
  SELECT l_partkey AS a,
         lead(l_partkey) OVER (PARTITION BY l_orderkey
                               ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST,
                                        l_suppkey NULLS FIRST) AS b
  FROM lineitem)
SELECT CAST(a AS VARCHAR) AS p1, CAST(b AS VARCHAR) AS p2, count(*) AS n
FROM s WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b GROUP BY 1, 2
"""

SPLIT_PAIR_KEYS_SQL = f"""
SELECT _id, split_part(_id, '|', 1) AS p1, split_part(_id, '|', 2) AS p2,
       CAST(n AS VARCHAR) AS count
FROM ({BOUGHT_TOGETHER_COUNTS_SQL})
"""
