"""Small-table jobs: numbers, keyed layouts, tags, correlation and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.functions.numbers import shortest_double_text
from covisit.operators import tables as tbl
from covisit.operators import text as txt
from covisit.operators.correlation import vector_correlation
from covisit.operators.times import label_event_times as _label_event_times
from covisit.operators.times import normalize_event_times as _normalize_event_times
from covisit.operators.views import scan
from covisit.session import scratch_dir
from covisit.sources import read_key_value_lines, read_lines, read_table, read_view_table


def sort_numbers(spark: SparkSession, root: str) -> DataFrame:
    """All comma-separated numbers of the number lines, ascending, with positions."""
    return tbl.sort_numbers(read_table(spark, root, "number_lines"))


def run_sort_then_search(spark: SparkSession, lines: DataFrame, work_dir: str,
                         keyword: str = ".0") -> DataFrame:
    """Two dependent jobs: sort numbers into ``v<TAB>v`` text files, then search them.

    The first job's write completes (or raises) before the second reads its
    files; rows come back sorted by line.
    """
    sorted_dir = f"{work_dir}/sorted_numbers"
    values = tbl.sort_numbers(lines)
    text = shortest_double_text(F.col("value"))
    (values.select(F.concat_ws("\t", text, text).alias("value"))
        .write.mode("overwrite").text(sorted_dir))
    found = txt.keyword_search(read_lines(spark, sorted_dir), "line", keyword)
    return found.orderBy("line")


def sort_then_search(spark: SparkSession, root: str, keyword: str = ".0") -> DataFrame:
    """Sorted numbers written as text lines, then searched for ``keyword``."""
    return run_sort_then_search(spark, read_table(spark, root, "number_lines"),
                                scratch_dir(spark, "sort_then_search"), keyword)


def tagged_union(spark: SparkSession, root: str) -> DataFrame:
    """Two tab-separated layouts combined into one key-ordered, source-tagged list."""
    first = read_key_value_lines(read_table(spark, root, "kv_first"))
    second = read_key_value_lines(read_table(spark, root, "kv_second"), with_int=True)
    return tbl.tagged_union({"first": first, "second": second})


def square_keys(spark: SparkSession, root: str) -> DataFrame:
    """Integer keys of tab-separated lines replaced by their squares, by key."""
    return tbl.square_keys(read_table(spark, root, "kv_first"))


def pairwise_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Uncentred and Pearson correlation of every pair of metric columns."""
    return tbl.pairwise_correlation(read_table(spark, root, "metric_rows"),
                                    ["c0", "c1", "c2", "c3"])


def embedding_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two positions of the embedding vectors, to find redundant ones."""
    return vector_correlation(read_table(spark, root, "embeddings"), "embedding")


def record_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard of the raw tag sets of candidate product pairs."""
    return tbl.record_similarity(read_table(spark, root, "sku_tags"),
                                 read_table(spark, root, "candidate_pairs"), "sku", "tags")


def normalize_event_times(spark: SparkSession, root: str) -> DataFrame:
    """View times parsed into a UTC timestamp and epoch milliseconds."""
    return _normalize_event_times(read_view_table(spark, root).select("view_id", "time"))


def label_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Five UTC report labels for each view with a parsable time."""
    labelled = _label_event_times(read_view_table(spark, root).select("view_id", "time"))
    return labelled.drop("time")


def scan_paged(spark: SparkSession, root: str, skip: int = 1000, limit: int = 5000) -> DataFrame:
    """Views with a non-empty item, by view id, one page of ``limit`` after ``skip``."""
    views = read_view_table(spark, root)
    return scan(views, where=F.col("sku").isNotNull() & (F.col("sku") != ""),
                fields=["view_id", "session_id", "sku"], sort=[F.col("view_id").asc()],
                skip=skip, limit=limit)


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered under their own names).
# --------------------------------------------------------------------------

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

SORT_NUMBERS_SQL = """
WITH t AS (SELECT string_split(rtrim(line, ','), ',') AS toks FROM number_lines)
SELECT row_number() OVER (ORDER BY v) AS position, v AS value
FROM (SELECT CAST(trim(unnest(toks)) AS DOUBLE) AS v FROM t)
"""


def _kv_sql(table: str, with_int: bool) -> str:
    f = "string_split(line, chr(9))"
    key = _TRIM.format(x=f"{f}[1]")
    value = _TRIM.format(x=f"{f}[2]")
    extra = f"CAST({f}[3] AS INTEGER)" if with_int else "CAST(NULL AS INTEGER)"
    source = "'second'" if with_int else "'first'"
    return f"SELECT {key} AS key, {source} AS source, {value} AS value, {extra} AS additional FROM {table}"


TAGGED_UNION_SQL = f"""
{_kv_sql("kv_first", False)}
UNION ALL
{_kv_sql("kv_second", True)}
"""

SQUARE_KEYS_SQL = """
SELECT CAST(split_part(line, chr(9), 1) AS BIGINT) * CAST(split_part(line, chr(9), 1) AS BIGINT) AS key,
       coalesce(string_split(line, chr(9))[2], '') AS value
FROM kv_first
"""


def _corr_sql(i: int, j: int) -> str:
    x, y = f"c{i}", f"c{j}"
    return f"""
SELECT {i} AS i, {j} AS j, n,
       CASE WHEN n > 0 AND sqrt(sxx * syy) <> 0 THEN (sxy - sx * sy / n) / sqrt(sxx * syy) END AS uncentered,
       CASE WHEN n > 0 AND sqrt((sxx - sx * sx / n) * (syy - sy * sy / n)) <> 0
            THEN (sxy - sx * sy / n) / sqrt((sxx - sx * sx / n) * (syy - sy * sy / n)) END AS pearson
FROM (SELECT count(*) AS n, sum({x}) AS sx, sum({y}) AS sy, sum({x} * {x}) AS sxx,
             sum({y} * {y}) AS syy, sum({x} * {y}) AS sxy
      FROM metric_rows WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
"""


PAIRWISE_CORRELATION_SQL = "\nUNION ALL\n".join(
    _corr_sql(i, j) for i in range(4) for j in range(i + 1, 4))

EMBEDDING_CORRELATION_SQL = """
WITH v AS (SELECT row_number() OVER () AS row_id, embedding FROM embeddings),
p AS (SELECT row_id, CAST(unnest(range(len(embedding))) AS INTEGER) AS i, CAST(unnest(embedding) AS DOUBLE) AS x FROM v),
d AS (SELECT unnest(range((SELECT max(len(embedding)) FROM v))) AS i),
s AS (SELECT a.i, b.i AS j, count(*) AS n, sum(a.x) AS sx, sum(b.x) AS sy, sum(a.x * a.x) AS sxx,
             sum(b.x * b.x) AS syy, sum(a.x * b.x) AS sxy, corr(a.x, b.x) AS r,
             min(a.x) = max(a.x) OR min(b.x) = max(b.x) AS constant
      FROM p a JOIN p b ON a.row_id = b.row_id AND a.i < b.i WHERE isfinite(a.x) AND isfinite(b.x) GROUP BY ALL)
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j, coalesce(n, 0) AS n,
       CASE WHEN sxx > 0 AND syy > 0 THEN (sxy - sx * sy / n) / sqrt(sxx * syy) END AS uncentered,
       CASE WHEN NOT constant THEN r END AS pearson
FROM d a JOIN d b ON a.i < b.i LEFT JOIN s ON s.i = a.i AND s.j = b.i
"""

TAG_SET_EXPRESSION = ("list_distinct(CASE WHEN tags IS NULL THEN []::VARCHAR[] WHEN tags = '' THEN [''] "
                      "WHEN rtrim(tags, ',') = '' THEN []::VARCHAR[] "
                      "ELSE string_split(rtrim(tags, ','), ',') END)")

RECORD_SIMILARITY_SQL = f"""
WITH s AS (SELECT sku, {TAG_SET_EXPRESSION} AS tag_set FROM sku_tags),
j AS (
  SELECT c.pair_id, c.sku_a, c.sku_b,
         CAST(len(list_intersect(a.tag_set, b.tag_set)) AS INTEGER) AS n_common,
         CAST(len(list_distinct(list_concat(a.tag_set, b.tag_set))) AS INTEGER) AS n_union
  FROM candidate_pairs c JOIN s a ON a.sku = c.sku_a JOIN s b ON b.sku = c.sku_b)
SELECT pair_id, sku_a, sku_b, n_common, n_union,
       CASE WHEN n_union = 0 THEN NULL ELSE n_common / n_union END AS jaccard
FROM j
"""

_PARSED = r"""CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z')
     THEN try_strptime(time, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END"""

NORMALIZE_EVENT_TIMES_SQL = f"""
SELECT view_id, time, ts AS time_ts, epoch_ms(ts) AS epoch_ms
FROM (SELECT view_id, time, {_PARSED} AS ts FROM pview)
"""

LABEL_EVENT_TIMES_SQL = f"""
SELECT view_id, strftime(ts, '%d-%m-%Y') AS day_label,
       strftime(ts, '%a, %d %b %Y %H:%M:%S +0000') AS smtp_label,
       strftime(ts, '%Y-%m-%d') AS iso_date, strftime(ts, '%b %d %y %H:%M') AS short_label,
       strftime(ts, '%m/%d/%y %H:%M') AS us_label
FROM (SELECT view_id, {_PARSED} AS ts FROM pview) WHERE ts IS NOT NULL
"""

SCAN_PAGED_SQL = """
SELECT view_id, session_id, sku FROM pview WHERE sku IS NOT NULL AND sku <> ''
ORDER BY view_id LIMIT 5000 OFFSET 1000
"""
