"""Similar items: supports, pair scores, rankings and their stored stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from covisit.operators import similarity as sim
from covisit.operators.bounded import top_similar_bounded
from covisit.operators.sketches import approx_similar_items, approx_support
from covisit.operators.views import valid_views as _valid_views
from covisit.session import scratch_dir
from covisit.sources import (
    read_pair_scores,
    read_pair_scores_text,
    read_table,
    read_view_table,
    write_documents,
    write_pair_scores,
    write_pair_scores_text,
)
from covisit.sources.documents import read_documents

K = 20

TOP_JACCARD_SCHEMA = StructType([
    StructField("_id", StringType()), StructField("p1", StringType()),
    StructField("p2", StringType()), StructField("n_both", LongType()),
    StructField("n1", LongType()), StructField("n2", LongType()),
    StructField("jaccard", DoubleType()), StructField("cosine", DoubleType()),
    StructField("rank", IntegerType()),
])
TOP_COSINE_SCHEMA = StructType([f for f in TOP_JACCARD_SCHEMA.fields if f.name != "jaccard"])

SUPPORT_SCHEMA = StructType([
    StructField("item", StringType()), StructField("session_id", StringType()),
    StructField("support", LongType()),
])


def interactions_from_views(views: DataFrame) -> DataFrame:
    """``item, session_id`` of the valid views (validity rule of the similarity jobs)."""
    return _valid_views(views).select("item", "session_id")


def interactions_from_lineitem(lineitem: DataFrame) -> DataFrame:
    """Order lines as interactions: session = order key, item = part key, as text."""
    return (lineitem.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull())
            .select(F.col("l_partkey").cast("string").alias("item"),
                    F.col("l_orderkey").cast("string").alias("session_id")))


# --------------------------------------------------------------------------
# Staged job: support -> pair scores -> rankings, each stage stored.
# --------------------------------------------------------------------------

def input_identity(interactions: DataFrame, *params: object) -> str:
    """A short text that differs when the interactions or the parameters do."""
    row = F.xxhash64("item", "session_id")
    return "|".join(map(str, [*interactions.agg(
        F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first(), *params]))


def _mark(spark: SparkSession, folder: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(folder)


def _marked(spark: SparkSession, folder: str, text: str) -> bool:
    try:
        return [r[0] for r in spark.read.text(folder).collect()] == [text]
    except AnalysisException:
        return False


def run_stages(spark: SparkSession, stages: list[tuple[str, Callable[[], None]]], log_dir: str,
               identity: str, resume: bool = True) -> None:
    """Run stored stages in order, restarting a stopped run where it stopped.

    Each stage is ``(name, write)``.  When one completes, ``identity``, which
    stands for the run's input and parameters, is noted under ``log_dir``.  With
    ``resume``, the first stages noted with the same identity are kept and the
    rest are recomputed; other input recomputes everything, and so does a call
    after a finished run.
    """
    notes = [f"{log_dir}/{name}" for name, _ in stages]
    first = 0
    while resume and first < len(stages) and _marked(spark, notes[first], identity):
        first += 1
    if first == len(stages):
        first = 0
    for note in notes[first:]:
        _mark(spark, note, "incomplete")
    for note, (_, write) in zip(notes[first:], stages[first:]):
        write()
        _mark(spark, note, identity)


def run_pair_scores(spark: SparkSession, interactions: DataFrame, work_dir: str,
                    block_size: int = sim.DEFAULT_BLOCK_SIZE, resume: bool = True) -> str:
    """Compute and store the first two similarity stages; return the scores folder.

    Stage 1 stores ``item, session_id, support``; stage 2 reads it and
    stores all pair scores.  Restart rules are those of ``run_stages``.
    """
    support_dir = f"{work_dir}/item_support"
    scores_dir = f"{work_dir}/pair_scores"
    run_stages(spark, score_stages(spark, interactions, support_dir, scores_dir, block_size),
               f"{work_dir}/completed", input_identity(interactions), resume)
    return scores_dir


def score_stages(spark: SparkSession, interactions: DataFrame, support_dir: str,
                  scores_dir: str, block_size: int) -> list[tuple[str, Callable[[], None]]]:
    def support() -> None:
        sim.item_support(interactions).write.mode("overwrite").parquet(support_dir, compression="zstd")

    def scores() -> None:
        tagged = spark.read.schema(SUPPORT_SCHEMA).parquet(support_dir)
        write_pair_scores(sim.pair_scores_from_support(tagged, block_size), scores_dir)

    return [("item_support", support), ("pair_scores", scores)]


METRICS = ("jaccard", "cosine")


def _ranking_stages(spark: SparkSession, scores_dir: str, out_dir: str, k: int, fmt: str,
                    metrics: tuple[str, ...] = METRICS) -> tuple[dict[str, str], list[tuple[str, Callable[[], None]]]]:
    targets = {metric: f"{out_dir}/similar_{metric}" for metric in metrics}

    def rank(metric: str) -> Callable[[], None]:
        def write() -> None:
            scores = read_pair_scores(spark, scores_dir)
            if metric == "cosine":
                scores = scores.drop("jaccard")
            write_documents(sim.top_similar(scores, metric, k), targets[metric], fmt=fmt)
        return write

    return targets, [(f"similar_{metric}", rank(metric)) for metric in metrics]


def run_rankings(spark: SparkSession, scores_dir: str, out_dir: str, k: int = K,
                 fmt: str = "json") -> dict[str, str]:
    """Rank stored scores by Jaccard and by cosine; write one document per pair.

    Both rankings read the same stored scores; neither recomputes them.
    """
    targets, stages = _ranking_stages(spark, scores_dir, out_dir, k, fmt)
    for _, write in stages:
        write()
    return targets


def run_similar_items(spark: SparkSession, views: DataFrame, out_dir: str, k: int = K,
                      block_size: int = sim.DEFAULT_BLOCK_SIZE, resume: bool = True,
                      fmt: str = "json", metrics: tuple[str, ...] = METRICS) -> dict[str, str]:
    """Whole similar-items job: validate views, store scores, write the rankings asked for.

    Stages: item support, pair scores, and one ranking for each of ``metrics``, each
    stored under ``out_dir``.  A stopped run restarts from its last completed
    stage (the rankings then read the stored scores); a rerun of a finished
    job recomputes and replaces every output.
    """
    support_dir = f"{out_dir}/stages/item_support"
    scores_dir = f"{out_dir}/stages/pair_scores"
    interactions = interactions_from_views(views)
    stages = score_stages(spark, interactions, support_dir, scores_dir, block_size)
    targets, ranking = _ranking_stages(spark, scores_dir, out_dir, k, fmt, metrics)
    run_stages(spark, stages + ranking, f"{out_dir}/stages/completed",
               input_identity(interactions, k, fmt, *metrics), resume)
    targets["pair_scores"] = scores_dir
    return targets


# --------------------------------------------------------------------------
# Jobs over a tables folder.
# --------------------------------------------------------------------------

def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_view_table(spark, root)


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    return interactions_from_views(_views(spark, root))


def valid_views(spark: SparkSession, root: str) -> DataFrame:
    """Views with a session, item and time whose ids are not blank."""
    return _valid_views(_views(spark, root)).select("view_id", "session_id", "item", "time")


def item_support(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1, stored: distinct item-session rows tagged with the item's support."""
    path = f"{scratch_dir(spark, 'item_support')}/item_support"
    sim.item_support(_interactions(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.schema(SUPPORT_SCHEMA).parquet(path)


def item_support_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewing sessions per item."""
    return sim.support_counts(_interactions(spark, root))


def cooccurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions holding both items, per unordered item pair."""
    return sim.cooccurrence(_interactions(spark, root))


def cooccurrence_blocked(spark: SparkSession, root: str, block_size: int = 500) -> DataFrame:
    """Co-occurrence with crawler-sized sessions split into blocks of ``block_size``."""
    return sim.cooccurrence(_interactions(spark, root), block_size=block_size)


def item_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    """All pair scores, stored in a folder that later rankings read."""
    scores_dir = run_pair_scores(spark, _interactions(spark, root),
                                 scratch_dir(spark, "item_pair_scores"))
    return read_pair_scores(spark, scores_dir)


def _score_documents(spark: SparkSession, root: str, name: str, cols: list[str]) -> DataFrame:
    scores = sim.pair_scores(_interactions(spark, root)).select("p1", "p2", *cols)
    path = f"{scratch_dir(spark, name)}/documents"
    write_documents(scores, path)
    schema = StructType([StructField("_id", StringType()), StructField("p1", StringType()),
                         StructField("p2", StringType())]
                        + [StructField(c, DoubleType()) for c in cols])
    return read_documents(spark, path, schema)


def jaccard_scores(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard of every co-viewed pair, written as documents keyed ``p1|p2``."""
    return _score_documents(spark, root, "jaccard_scores", ["jaccard"])


def cosine_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cosine of every co-viewed pair, written as documents keyed ``p1|p2``."""
    return _score_documents(spark, root, "cosine_scores", ["cosine"])


def item_pair_score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Both scores of every co-viewed pair as documents, for document-reading rankings."""
    return _score_documents(spark, root, "item_pair_score_documents", ["jaccard", "cosine"])


def _top_job(spark: SparkSession, root: str, metric: str) -> DataFrame:
    out = scratch_dir(spark, f"similar_items_{metric}_top20")
    targets = run_similar_items(spark, _views(spark, root), out, metrics=(metric,))
    schema = TOP_JACCARD_SCHEMA if metric == "jaccard" else TOP_COSINE_SCHEMA
    return read_documents(spark, targets[metric], schema).drop("_id")


def similar_items_jaccard_top20(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: the 20 lower-sorting items most similar by Jaccard, as documents."""
    return _top_job(spark, root, "jaccard")


def similar_items_cosine_top20(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: the 20 lower-sorting items most similar by cosine, as documents."""
    return _top_job(spark, root, "cosine")


def _rank_stored(spark: SparkSession, root: str, metric: str) -> DataFrame:
    work = scratch_dir(spark, f"rank_stored_scores_{metric}")
    scores_dir = run_pair_scores(spark, _interactions(spark, root), work)
    # The ranking stage on its own: it reads only the stored folder.
    stored = read_pair_scores(spark, scores_dir)
    ranked = sim.top_similar(stored, metric, K).select("p1", "p2", metric, "rank")
    target = f"{work}/ranked_{metric}"
    write_documents(ranked, target)
    schema = StructType([StructField("_id", StringType()), StructField("p1", StringType()),
                         StructField("p2", StringType()), StructField(metric, DoubleType()),
                         StructField("rank", IntegerType())])
    return read_documents(spark, target, schema).drop("_id")


def rank_stored_scores_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """Ranking stage alone: read stored scores, keep the 20 best by Jaccard."""
    return _rank_stored(spark, root, "jaccard")


def rank_stored_scores_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Ranking stage alone: read stored scores, keep the 20 best by cosine."""
    return _rank_stored(spark, root, "cosine")


def top_similar_symmetric_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """20 most similar items by Jaccard, looking above and below in id order."""
    scores = sim.pair_scores(_interactions(spark, root))
    return sim.top_similar(scores, "jaccard", K, symmetric=True)


def top_similar_symmetric_cosine(spark: SparkSession, root: str) -> DataFrame:
    """20 most similar items by cosine, looking above and below in id order."""
    scores = sim.pair_scores(_interactions(spark, root)).drop("jaccard")
    return sim.top_similar(scores, "cosine", K, symmetric=True)


def similar_items_cosine_symmetric_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: the 20 items most similar by cosine, above or below in id order, as documents."""
    target = f"{scratch_dir(spark, 'similar_items_cosine_symmetric')}/documents"
    best = top_similar_symmetric_cosine(spark, root).select("p1", "p2", "cosine", "rank")
    write_documents(best, target)
    return read_documents(spark, target, StructType(
        [StructField("_id", StringType())]
        + [f for f in TOP_COSINE_SCHEMA.fields if f.name in ("p1", "p2", "cosine", "rank")]))


def pair_scores_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Pair scores stored as delimited text lines and read back unchanged."""
    path = f"{scratch_dir(spark, 'pair_scores_round_trip')}/scores_text"
    write_pair_scores_text(sim.pair_scores(_interactions(spark, root)), path)
    return read_pair_scores_text(spark, path)


def similar_parts_jaccard_top20(spark: SparkSession, root: str) -> DataFrame:
    """Parts ordered together: the 20 lower-sorting parts most similar by Jaccard."""
    scores = sim.pair_scores(interactions_from_lineitem(read_table(spark, root, "lineitem")))
    return sim.top_similar(scores, "jaccard", K)


def similar_parts_cosine_top20(spark: SparkSession, root: str) -> DataFrame:
    """Parts ordered together: the 20 lower-sorting parts most similar by cosine."""
    scores = sim.pair_scores(interactions_from_lineitem(read_table(spark, root, "lineitem")))
    return sim.top_similar(scores.drop("jaccard"), "cosine", K)


def approx_item_support(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct viewing sessions per item (HLL sketches)."""
    return approx_support(_interactions(spark, root))


def similar_items_bounded(spark: SparkSession, root: str) -> DataFrame:
    """The exact top-20 Jaccard neighbours, counting only pairs that can enter a list."""
    best = top_similar_bounded(_interactions(spark, root), "jaccard", K)
    return best.select("p1", "p2", "jaccard", "rank")


def approx_similar_items_minhash(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top-20 Jaccard neighbours per item from MinHash sketches."""
    return approx_similar_items(_interactions(spark, root), K)


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered under their own names),
# stating what each job returns.  Tests compare the jobs with these.
# --------------------------------------------------------------------------

VALID_VIEW_FILTER = r"""session_id IS NOT NULL AND sku IS NOT NULL AND time IS NOT NULL
  AND regexp_matches(session_id, '[^\x00-\x20]') AND regexp_matches(sku, '[^\x00-\x20]')"""

VALID_VIEWS_SQL = f"""
SELECT view_id, session_id, sku AS item, time FROM pview WHERE {VALID_VIEW_FILTER}
"""

ITEM_SUPPORT_SQL = f"""
WITH v AS (SELECT DISTINCT sku AS item, session_id FROM pview WHERE {VALID_VIEW_FILTER})
SELECT item, session_id, count(*) OVER (PARTITION BY item) AS support FROM v
"""

ITEM_SUPPORT_COUNTS_SQL = f"""
SELECT sku AS item, count(DISTINCT session_id) AS support
FROM pview WHERE {VALID_VIEW_FILTER} GROUP BY sku
"""


def pair_scores_sql(interactions: str) -> str:
    """All pair scores over an ``item, session_id`` relation."""
    return f"""
WITH v AS (SELECT DISTINCT item, session_id FROM ({interactions})),
sup AS (SELECT item, count(*) AS n FROM v GROUP BY item),
pairs AS (
  SELECT a.item AS p1, b.item AS p2, count(*) AS n_both
  FROM v a JOIN v b ON a.session_id = b.session_id AND a.item > b.item
  GROUP BY 1, 2)
SELECT p1, p2, n_both, s1.n AS n1, s2.n AS n2,
       n_both / (s1.n + s2.n - n_both) AS jaccard,
       n_both / sqrt(s1.n * s2.n) AS cosine
FROM pairs JOIN sup s1 ON s1.item = p1 JOIN sup s2 ON s2.item = p2
"""


VIEW_INTERACTIONS_SQL = f"SELECT sku AS item, session_id FROM pview WHERE {VALID_VIEW_FILTER}"
LINEITEM_INTERACTIONS_SQL = """
SELECT CAST(l_partkey AS VARCHAR) AS item, CAST(l_orderkey AS VARCHAR) AS session_id
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
"""

ITEM_PAIR_SCORES_SQL = pair_scores_sql(VIEW_INTERACTIONS_SQL)

COOCCURRENCE_COUNTS_SQL = f"SELECT p1, p2, n_both FROM ({ITEM_PAIR_SCORES_SQL})"

JACCARD_SCORES_SQL = f"SELECT p1 || '|' || p2 AS _id, p1, p2, jaccard FROM ({ITEM_PAIR_SCORES_SQL})"
COSINE_SCORES_SQL = f"SELECT p1 || '|' || p2 AS _id, p1, p2, cosine FROM ({ITEM_PAIR_SCORES_SQL})"
ITEM_PAIR_SCORE_DOCUMENTS_SQL = f"""
SELECT p1 || '|' || p2 AS _id, p1, p2, jaccard, cosine FROM ({ITEM_PAIR_SCORES_SQL})
"""

_RANK_KEYS = {
    "jaccard": "n_both / (n1 + n2 - n_both) DESC",
    "cosine": "(n_both * n_both) / (n1 * n2) DESC",
}


def top_sql(scores: str, metric: str, cols: str) -> str:
    """Top 20 per p1 by ``metric`` over a scores relation."""
    return f"""
SELECT {cols}, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY p1 ORDER BY {_RANK_KEYS[metric]}, p2) AS INTEGER) AS rank
  FROM ({scores}) WHERE p1 IS NOT NULL AND {metric} IS NOT NULL)
WHERE rank <= 20
"""


def mirrored_sql(scores: str) -> str:
    return f"""
SELECT p1, p2, n_both, n1, n2, jaccard, cosine FROM ({scores})
UNION ALL
SELECT p2 AS p1, p1 AS p2, n_both, n2 AS n1, n1 AS n2, jaccard, cosine FROM ({scores})
"""


SIMILAR_ITEMS_JACCARD_TOP20_SQL = top_sql(
    ITEM_PAIR_SCORES_SQL, "jaccard", "p1, p2, n_both, n1, n2, jaccard, cosine")
SIMILAR_ITEMS_COSINE_TOP20_SQL = top_sql(
    ITEM_PAIR_SCORES_SQL, "cosine", "p1, p2, n_both, n1, n2, cosine")
RANK_STORED_SCORES_JACCARD_SQL = top_sql(ITEM_PAIR_SCORES_SQL, "jaccard", "p1, p2, jaccard")
RANK_STORED_SCORES_COSINE_SQL = top_sql(ITEM_PAIR_SCORES_SQL, "cosine", "p1, p2, cosine")
TOP_SIMILAR_SYMMETRIC_JACCARD_SQL = top_sql(
    mirrored_sql(ITEM_PAIR_SCORES_SQL), "jaccard", "p1, p2, n_both, n1, n2, jaccard, cosine")
TOP_SIMILAR_SYMMETRIC_COSINE_SQL = top_sql(
    mirrored_sql(ITEM_PAIR_SCORES_SQL), "cosine", "p1, p2, n_both, n1, n2, cosine")
SIMILAR_ITEMS_COSINE_SYMMETRIC_DOCUMENTS_SQL = f"""
SELECT p1 || '|' || p2 AS _id, p1, p2, cosine, rank FROM ({TOP_SIMILAR_SYMMETRIC_COSINE_SQL})
"""
PAIR_SCORES_ROUND_TRIP_SQL = f"""
SELECT p1, p2, jaccard, cosine FROM ({ITEM_PAIR_SCORES_SQL})
WHERE NOT regexp_matches(p1, '[\\t,|\\r\\n]') AND NOT regexp_matches(p2, '[\\t,|\\r\\n]')
"""
_PART_SCORES_SQL = pair_scores_sql(LINEITEM_INTERACTIONS_SQL)
SIMILAR_PARTS_JACCARD_TOP20_SQL = top_sql(
    _PART_SCORES_SQL, "jaccard", "p1, p2, n_both, n1, n2, jaccard, cosine")
SIMILAR_PARTS_COSINE_TOP20_SQL = top_sql(
    _PART_SCORES_SQL, "cosine", "p1, p2, n_both, n1, n2, cosine")
