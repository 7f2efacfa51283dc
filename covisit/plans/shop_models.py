"""Models that a shop learns from all views and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.text import before_hyphen, has_visible, strip_quotes
from covisit.operators.attention import link_attention
from covisit.operators.factors import view_factors
from covisit.operators.rules import association_rules
from covisit.operators.views import valid_views
from covisit.plans.viewed_next import viewed_next_counts_all
from covisit.session import scratch_dir
from covisit.sources import read_table, read_view_table


def product_sets(lines: DataFrame) -> DataFrame:
    """``items``: the distinct products of each purchase line that lists any."""
    tokens = F.split(strip_quotes("line"), ",")
    products = F.transform(F.slice(tokens, 2, F.size(tokens)), before_hyphen)
    items = F.array_distinct(F.filter(products, has_visible))
    return lines.select(items.alias("items")).where(F.size("items") > 0)


def basket_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which products in a purchase make a further one likely, with confidence and lift."""
    return association_rules(product_sets(read_table(spark, root, "basket_lines")))


def product_attention(spark: SparkSession, root: str) -> DataFrame:
    """Products by the attention of shoppers who keep following viewed-next transitions."""
    return link_attention(viewed_next_counts_all(spark, root))


def view_counts(views: DataFrame) -> DataFrame:
    """``session_id, item, r``: the number of different views of each item in each session."""
    return valid_views(views).groupBy("session_id", "item").agg(F.count_distinct("view_id").alias("r"))


def run_view_factor_model(spark: SparkSession, views: DataFrame, out_dir: str) -> DataFrame:
    """Learn the vectors of sessions and products and store them; a rerun replaces them."""
    view_factors(view_counts(views)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def view_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """A vector for every session and product; dot products score any product for any visitor."""
    return run_view_factor_model(spark, read_view_table(spark, root), scratch_dir(spark, "view_factor_model"))


# Expected result (DuckDB dialect, tables registered under their own names): frequent
# sets grow by one later item at a time, each with the list of its baskets.
BASKET_ASSOCIATION_RULES_SQL = r"""
WITH RECURSIVE tokens AS (
  SELECT line_id, unnest(string_split(replace(line, '"', ''), ',')[2:]) AS token FROM basket_lines),
held AS (
  SELECT DISTINCT line_id, string_split(token, '-')[1] AS item FROM tokens
  WHERE regexp_matches(string_split(token, '-')[1], '[^\x00-\x20]')),
total AS (SELECT count(DISTINCT line_id) AS n FROM held),
single AS (
  SELECT item, list(line_id) AS baskets FROM held GROUP BY item
  HAVING count(*) >= 10 AND count(*) * 1000 >= (SELECT n FROM total)),
frequent AS (
  SELECT [item] AS items, baskets FROM single
  UNION ALL
  SELECT items, baskets FROM (
    SELECT list_append(f.items, s.item) AS items, list_intersect(f.baskets, s.baskets) AS baskets
    FROM frequent f JOIN single s ON s.item > f.items[-1])
  WHERE len(baskets) >= 10 AND len(baskets) * 1000 >= (SELECT n FROM total)),
counts AS (SELECT items, len(baskets) AS n FROM frequent),
rules AS (SELECT items, n, unnest(items) AS consequent FROM counts WHERE len(items) > 1)
SELECT array_to_string(a.items, ',') AS antecedent, r.consequent, r.n,
       r.n / a.n AS confidence, r.n / a.n * total.n / c.n AS lift
FROM rules r JOIN counts a ON a.items = list_filter(r.items, lambda i: i <> r.consequent)
JOIN counts c ON c.items = [r.consequent], total
"""
