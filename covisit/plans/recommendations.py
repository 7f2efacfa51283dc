"""Recommendation lists: what to show a session, what changed, and how well lists do."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from covisit.functions.text import before_hyphen, has_visible, strip_quotes
from covisit.operators import similarity as sim
from covisit.operators.baskets import purchase_pairs, top_by_count
from covisit.operators.sessions import view_transitions
from covisit.operators.session_index import read_session_index, score_pairs, write_session_index
from covisit.operators.skew import spread_join
from covisit.operators.tables import tag_set
from covisit.operators.tags import complete_lists
from covisit.operators.views import valid_views
from covisit.plans import similar_items as si
from covisit.plans.bought_together import BOUGHT_TOGETHER_TOP20_SQL
from covisit.plans.table_jobs import TAG_SET_EXPRESSION
from covisit.session import scratch_dir
from covisit.sources import read_pair_scores, read_table, read_view_table
from covisit.sources.documents import read_documents, write_documents

K = 20
NEWEST_DAY = "2026-03-29"
# Sessions with more items than this are joined with their purchases in several tasks.
LONG_SESSION = 500
# Recommending deals sessions to groups of about so many views, each the work of one task.
GROUP_VIEWS = 100_000
MIN_GROUPS = 32

_PAIR_FIELDS = [StructField(c, StringType()) for c in ("_id", "p1", "p2")]
VIEW_TO_BUY_SCHEMA = StructType([*_PAIR_FIELDS, StructField("n", LongType()),
                                 StructField("rank", IntegerType())])
CHANGES_SCHEMA = StructType([*_PAIR_FIELDS, StructField("old_rank", IntegerType()),
                             StructField("new_rank", IntegerType())])


def bought_items(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct ``session_id, bought``: the products of the purchase lines of each session."""
    tokens = F.split(strip_quotes("line"), ",")
    products = F.transform(F.slice(tokens, 2, F.size(tokens)), before_hyphen)
    bought = lines.select("line_id", F.explode(products).alias("bought")).where(has_visible("bought"))
    return bought.join(purchases, "line_id").select("session_id", "bought").distinct()


def view_to_buy(views: DataFrame, lines: DataFrame, purchases: DataFrame, k: int = K) -> DataFrame:
    """For each viewed item, the ``k`` other items bought in most of the sessions that viewed it.

    A viewed item takes all purchases of a session along as one list, and only the lists of
    long sessions are copied to several tasks.
    """
    viewed = sim.item_sessions(valid_views(views).repartition("session_id"))
    sized = viewed.withColumn("_long", F.count(F.lit(1)).over(Window.partitionBy("session_id")) > LONG_SESSION)
    long = sized.where("_long")
    bought = bought_items(lines, purchases).groupBy("session_id").agg(F.collect_list("bought").alias("bought"))
    cut = spread_join(long, bought.join(long.select("session_id").distinct(), "session_id", "left_semi"),
                      "session_id", "item")
    both = sized.where("NOT _long").join(bought, "session_id").unionByName(cut)
    counts = (both.select(F.col("item").alias("p1"), "bought").repartition("p1")
              .select("p1", F.explode("bought").alias("p2")).where("p1 <> p2").groupBy("p1", "p2")
              .agg(F.count(F.lit(1)).alias("n")))
    return top_by_count(counts, k)


def recommend(interactions: DataFrame, neighbours: DataFrame, k: int = K) -> DataFrame:
    """For each session, the ``k`` items it has not viewed that are most similar to its own.

    An item's score is the sum of ``cosine`` over the rows of ``neighbours`` that
    lead to it from a viewed item.  Sums are taken in decimals, so they do not
    depend on the order of the rows.  Sessions are dealt to groups, and a group gets the
    short list of each item once, however many of its sessions viewed it.  A viewed item
    comes with its list, which rules it out there.
    """
    groups = max(MIN_GROUPS, -(-interactions.count() // GROUP_VIEWS))
    viewed = sim.item_sessions(interactions.dropna(subset=["item", "session_id"])).select(
        F.pmod(F.xxhash64("session_id"), F.lit(groups)).cast("int").alias("group"), "item", "session_id")
    lists = neighbours.dropna(subset=["p2", "cosine"]).groupBy(F.col("p1").alias("item")).agg(
        F.collect_list("p2").alias("items"), F.collect_list(F.col("cosine").cast("decimal(18,17)")).alias("parts"))
    sent = viewed.select("group", "item").distinct().join(lists, "item")
    # Side by side in one table, lists and views need no second shuffle to meet.
    both = viewed.unionByName(sent, allowMissingColumns=True).repartitionById(groups, F.col("group"))
    list_first = Window.partitionBy("group", "item").orderBy(F.col("session_id").isNotNull())
    led = both.select("group", "session_id", "item", F.first("items").over(list_first).alias("items"),
                      F.first("parts").over(list_first).alias("parts")).where(F.col("session_id").isNotNull())
    none = lambda kind: F.array().cast(f"array<{kind}>")
    # The viewed item stands last, where no part is left for it.
    pairs = F.arrays_zip(F.concat(F.coalesce("items", none("string")), F.array("item")).alias("items"),
                         F.coalesce("parts", none("decimal(18,17)")).alias("parts"))
    scored = (led.select("group", "session_id", F.inline(pairs).alias("item", "part"))
              .groupBy("group", "session_id", "item")
              .agg(F.round(F.sum("part"), 6).cast("double").alias("score"),
                   F.bool_or(F.col("part").isNull()).alias("_viewed"))
              .where(~F.col("_viewed")).drop("_viewed"))
    best = Window.partitionBy("group", "session_id").orderBy(F.col("score").desc(), F.col("item"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("group")


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs whose ``rank`` differs between two runs; null where a run lacks the pair."""
    ranks = lambda run, name: run.select("p1", "p2", F.col("rank").alias(name))
    return (ranks(old, "old_rank").join(ranks(new, "new_rank"), ["p1", "p2"], "full")
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))))


def run_similar_lists(spark: SparkSession, views: DataFrame, out_dir: str, k: int = K) -> DataFrame:
    """Store the supports, pair scores and both-direction cosine lists of some views.

    A stopped run goes on from its last stage if input and parameters are the same.
    """
    interactions = si.interactions_from_views(views)
    scores, lists = f"{out_dir}/pair_scores", f"{out_dir}/similar_cosine"

    def rank() -> None:
        best = sim.top_similar(read_pair_scores(spark, scores), "cosine", k, symmetric=True)
        best.select("p1", "p2", "cosine", "rank").write.mode("overwrite").parquet(lists)

    stages = si.score_stages(spark, interactions, f"{out_dir}/item_support", scores,
                             sim.DEFAULT_BLOCK_SIZE)
    si.run_stages(spark, [*stages, ("similar_cosine", rank)], f"{out_dir}/completed",
                  si.input_identity(interactions, k))
    return spark.read.parquet(lists)


def last_steps(views: DataFrame) -> DataFrame:
    """``session_id, context, target``: the last two new items of sessions with at least two.

    Items of a session are ordered by their first view, ties by item.
    """
    first = valid_views(views).groupBy("session_id", "item").agg(F.min("time").alias("_t"))
    latest = Window.partitionBy("session_id").orderBy(F.col("_t").desc(), F.col("item").desc())
    last_two = first.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= 2)
    item = lambda place: F.max(F.when(F.col("_r") == place, F.col("item")))
    return (last_two.groupBy("session_id").agg(item(2).alias("context"), item(1).alias("target"))
            .where(F.col("context").isNotNull()))


def hit_rates(tests: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """How often each list (``p1, p2, rank``) leads from ``context`` to ``target``, and how high."""
    steps = tests.groupBy(F.col("context").alias("p1"), F.col("target").alias("p2")).agg(
        F.count(F.lit(1)).alias("_n"))
    total = tests.agg(F.count(F.lit(1)).alias("sessions"))

    def rate(name: str, ranked: DataFrame) -> DataFrame:
        hits = steps.join(ranked, ["p1", "p2"]).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("hits"),
            F.coalesce(F.sum(F.col("_n") / F.col("rank")), F.lit(0.0)).alias("_reciprocal"))
        return total.join(hits, F.lit(True)).select(     # one row each
            F.lit(name).alias("list"), "sessions", "hits",
            F.try_divide("hits", "sessions").alias("hit_rate"),
            F.try_divide("_reciprocal", "sessions").alias("mrr"))

    return reduce(DataFrame.unionByName, [rate(*entry) for entry in lists.items()])


# --------------------------------------------------------------------------
# Jobs over a tables folder.
# --------------------------------------------------------------------------

def complete_recommendation_lists(spark: SparkSession, root: str) -> DataFrame:
    """20 products for every catalog product: the most similar by views, then by tags."""
    catalog = read_table(spark, root, "sku_tags").select("sku", tag_set("tags").alias("tag_set"))
    target = f"{scratch_dir(spark, 'complete_lists')}/by_views"
    si.top_similar_symmetric_jaccard(spark, root).select("p1", "p2", "rank").write.parquet(target)
    return complete_lists(spark.read.parquet(target), catalog, K)


def score_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Common viewing sessions and scores of a list of product pairs, from a stored index."""
    index = f"{scratch_dir(spark, 'score_product_pairs')}/sessions"
    write_session_index(si.interactions_from_views(read_view_table(spark, root)), index)
    pairs = read_table(spark, root, "candidate_pairs").select("pair_id", "sku_a", "sku_b")
    return score_pairs(pairs, read_session_index(spark, index), "sku_a", "sku_b")


def view_to_buy_top20(spark: SparkSession, root: str) -> DataFrame:
    """For each viewed product, the 20 others most often bought in the same session, as documents."""
    target = f"{scratch_dir(spark, 'view_to_buy')}/documents"
    write_documents(view_to_buy(read_view_table(spark, root), read_table(spark, root, "basket_lines"),
                                read_table(spark, root, "purchase_sessions")), target)
    return read_documents(spark, target, VIEW_TO_BUY_SCHEMA)


def session_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each session, 20 products that it has not viewed, by similarity to those it has."""
    return recommend(si.interactions_from_views(read_view_table(spark, root)),
                     si.top_similar_symmetric_cosine(spark, root)).select(
        "session_id", "item", "score", "rank")


def recommendation_changes(spark: SparkSession, root: str, since: str = NEWEST_DAY) -> DataFrame:
    """What the views since a day changed in the similar-item lists, as documents."""
    out = scratch_dir(spark, "recommendation_changes")
    views = read_view_table(spark, root)
    old = run_similar_lists(spark, views.where(F.col("time") < since), f"{out}/old")
    new = run_similar_lists(spark, views, f"{out}/new")
    write_documents(rank_changes(old, new), f"{out}/changes")
    return read_documents(spark, f"{out}/changes", CHANGES_SCHEMA)


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often four kinds of lists, made without it, hold a session's last new product."""
    views = read_view_table(spark, root)
    out = scratch_dir(spark, "recommendation_hit_rate")
    last_steps(views).write.parquet(f"{out}/tests", compression="zstd")
    tests = spark.read.parquet(f"{out}/tests")
    training = views.join(tests.select("session_id", F.col("target").alias("sku")),
                          ["session_id", "sku"], "left_anti")
    sim.pair_scores(si.interactions_from_views(training)).write.parquet(f"{out}/scores", compression="zstd")
    scores = spark.read.parquet(f"{out}/scores")
    return hit_rates(tests, {
        "top_similar_symmetric_jaccard": sim.top_similar(scores, "jaccard", K, symmetric=True),
        "top_similar_symmetric_cosine": sim.top_similar(scores, "cosine", K, symmetric=True),
        "view_transitions_top20": top_by_count(view_transitions(training), K),
        "bought_together_top20": top_by_count(
            purchase_pairs(read_table(spark, root, "basket_lines")), K),
    })


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered under their own names).
# --------------------------------------------------------------------------

_VIEWED_SQL = f"SELECT DISTINCT session_id, sku AS item FROM pview WHERE {si.VALID_VIEW_FILTER}"

VIEW_TO_BUY_TOP20_SQL = rf"""
WITH viewed AS ({_VIEWED_SQL}),
tokens AS (SELECT line_id, unnest(string_split(replace(line, '"', ''), ',')[2:]) AS token FROM basket_lines),
bought AS (
  SELECT DISTINCT session_id, string_split(token, '-')[1] AS item
  FROM tokens JOIN purchase_sessions USING (line_id)
  WHERE regexp_matches(string_split(token, '-')[1], '[^\x00-\x20]')),
counts AS (
  SELECT v.item AS p1, b.item AS p2, count(*) AS n
  FROM viewed v JOIN bought b ON v.session_id = b.session_id AND v.item <> b.item GROUP BY 1, 2)
SELECT p1 || '|' || p2 AS _id, p1, p2, n,
       CAST(row_number() OVER (PARTITION BY p1 ORDER BY n DESC, p2) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 20
"""

SESSION_RECOMMENDATIONS_SQL = f"""
WITH viewed AS ({_VIEWED_SQL}),
scored AS (
  SELECT session_id, p2 AS item,
         CAST(round(sum(CAST(cosine AS DECIMAL(20, 18))), 6) AS DOUBLE) AS score
  FROM viewed JOIN ({si.TOP_SIMILAR_SYMMETRIC_COSINE_SQL}) ON p1 = item GROUP BY ALL)
SELECT session_id, item, score,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY score DESC, item) AS INTEGER) AS rank
FROM scored ANTI JOIN viewed USING (session_id, item) QUALIFY rank <= 20
"""

RECOMMENDATION_CHANGES_SQL = f"""
WITH early AS (
  WITH pview AS (SELECT * FROM main.pview WHERE time < '{NEWEST_DAY}')
  {si.TOP_SIMILAR_SYMMETRIC_COSINE_SQL}),
late AS ({si.TOP_SIMILAR_SYMMETRIC_COSINE_SQL})
SELECT p1 || '|' || p2 AS _id, p1, p2, early.rank AS old_rank, late.rank AS new_rank
FROM early FULL JOIN late USING (p1, p2) WHERE early.rank IS DISTINCT FROM late.rank
"""


def _rate_sql(name: str, ranked: str) -> str:
    sessions = "(SELECT count(*) FROM tests)"
    return f"""
SELECT '{name}' AS list, {sessions} AS sessions, count(*) AS hits,
       count(*) / nullif({sessions}, 0) AS hit_rate,
       coalesce(sum(1 / rank), 0) / nullif({sessions}, 0) AS mrr
FROM tests JOIN ({ranked}) ON p1 = context AND p2 = target
"""


RECOMMENDATION_HIT_RATE_SQL = f"""
WITH firsts AS (
  SELECT session_id, sku AS item, min(time) AS t FROM main.pview WHERE {si.VALID_VIEW_FILTER} GROUP BY ALL),
tests AS (
  SELECT session_id, item AS target, lag(item) OVER s AS context
  FROM firsts WINDOW s AS (PARTITION BY session_id ORDER BY t, item)
  QUALIFY context IS NOT NULL AND row_number() OVER s = count(*) OVER (PARTITION BY session_id)),
pview AS (
  SELECT * FROM main.pview v
  WHERE NOT EXISTS (FROM tests WHERE tests.session_id = v.session_id AND target = v.sku))
{" UNION ALL ".join(_rate_sql(name, ranked) for name, ranked in {
    "top_similar_symmetric_jaccard": si.TOP_SIMILAR_SYMMETRIC_JACCARD_SQL,
    "top_similar_symmetric_cosine": si.TOP_SIMILAR_SYMMETRIC_COSINE_SQL,
    "bought_together_top20": BOUGHT_TOGETHER_TOP20_SQL}.items())}
"""

COMPLETE_RECOMMENDATION_LISTS_SQL = f"""
WITH s AS MATERIALIZED (SELECT sku, {TAG_SET_EXPRESSION} AS tag_set FROM sku_tags),
v AS MATERIALIZED (SELECT p1, p2, rank FROM ({si.TOP_SIMILAR_SYMMETRIC_JACCARD_SQL}) WHERE p1 IN (SELECT sku FROM s)),
n AS (SELECT s.sku, s.tag_set, count(p1) AS held FROM s LEFT JOIN v ON p1 = sku GROUP BY ALL HAVING held < 20),
c AS (
  SELECT n.sku AS p1, s.sku AS p2, held, len(list_intersect(n.tag_set, s.tag_set)) AS common,
         len(n.tag_set) + len(s.tag_set) - common AS total
  FROM n JOIN s ON n.sku <> s.sku AND list_has_any(n.tag_set, s.tag_set)
  ANTI JOIN v ON v.p1 = n.sku AND v.p2 = s.sku)
SELECT p1, p2, rank, 'views' AS source FROM v
UNION ALL
SELECT p1, p2, CAST(held + place AS INTEGER), 'tags' FROM (
  SELECT *, row_number() OVER (PARTITION BY p1 ORDER BY common / total DESC, p2) AS place FROM c)
WHERE held + place <= 20
"""

SCORE_PRODUCT_PAIRS_SQL = f"""
WITH v AS (SELECT DISTINCT item, session_id FROM ({si.VIEW_INTERACTIONS_SQL})),
n AS (SELECT item, count(*) AS n FROM v GROUP BY item),
both_viewed AS (
  SELECT pair_id, count(*) AS n FROM candidate_pairs
  JOIN v a ON a.item = sku_a JOIN v b ON b.item = sku_b AND a.session_id = b.session_id GROUP BY pair_id),
r AS (
  SELECT pair_id, sku_a, sku_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, coalesce(c.n, 0) AS n_both
  FROM candidate_pairs LEFT JOIN n a ON a.item = sku_a LEFT JOIN n b ON b.item = sku_b
  LEFT JOIN both_viewed c USING (pair_id))
SELECT *, CASE WHEN n_a + n_b > 0 THEN n_both / (n_a + n_b - n_both) END AS jaccard,
       CASE WHEN n_a * n_b > 0 THEN n_both / sqrt(n_a * n_b) END AS cosine
FROM r
"""
