"""Text jobs: word counts, search, sorted outputs and corpus summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from covisit.functions.text import trim_control
from covisit.operators import text as txt
from covisit.operators.keywords import find_keywords
from covisit.operators.sketches import frequent_words
from covisit.session import scratch_dir
from covisit.sources import lines_with_offsets as _lines_with_offsets
from covisit.sources import read_table

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])

# Skip patterns of the filtered word count, applied in this order.
DEFAULT_SKIP_PATTERNS = ("[,.]", "the")


def _prose(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prose_lines")


def word_count_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document's text field, split on whitespace, case kept."""
    return txt.word_count(_prose(spark, root), "line")


def word_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Words of text lines split on whitespace runs, empty tokens included."""
    return txt.word_count(_prose(spark, root), "line", tokenizer="split")


def word_count_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word count with skip patterns deleted before counting."""
    return txt.word_count(_prose(spark, root), "line", lower=True,
                          skip_patterns=DEFAULT_SKIP_PATTERNS)


def approx_frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that make up a thousandth of the documents' text, counted in bounded memory."""
    return frequent_words(read_table(spark, root, "documents"), "text")


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the long multilingual text of the documents table."""
    return txt.word_count(read_table(spark, root, "documents"), "text")


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records read, words counted and distinct words of the prose corpus."""
    return txt.corpus_stats(_prose(spark, root), "line")


def keyword_search(spark: SparkSession, root: str, keyword: str = "the") -> DataFrame:
    """Lines containing ``keyword`` with the byte offset of its first occurrence."""
    return txt.keyword_search(_prose(spark, root), "line", keyword, keep=("line_id",))


def keyword_table_search(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the key/value lines that occurs in a text line, with its byte offset."""
    fields = F.split("line", "\t", 3)
    keywords = read_table(spark, root, "kv_first").select(trim_control(F.get(fields, F.lit(1))).alias("keyword"))
    return find_keywords(_prose(spark, root), keywords)


def words_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Two jobs: store word counts, then list them from rarest to most frequent."""
    path = f"{scratch_dir(spark, 'words_by_frequency')}/counts"
    txt.word_count(_prose(spark, root), "line", tokenizer="split").write.mode(
        "overwrite").parquet(path)
    return txt.words_by_frequency(spark.read.schema(WORD_COUNT_SCHEMA).parquet(path))


def run_sorted_word_count(df: DataFrame, text: str, path: str, partitions: int = 4) -> None:
    """Write word counts as ``partitions`` files forming one global word order."""
    counts = txt.word_count(df, text)
    (txt.range_sorted(counts, "word", partitions)
        .select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
        .write.mode("overwrite").text(path))


def sorted_word_count_partitioned(spark: SparkSession, root: str,
                                  partitions: int = 4) -> DataFrame:
    """Word counts written as range-sorted files, read back as rows."""
    path = f"{scratch_dir(spark, 'sorted_word_count_partitioned')}/counts"
    run_sorted_word_count(_prose(spark, root), "line", path, partitions)
    value = F.col("value")
    cut = F.length(value) - F.locate("\t", F.reverse(value))
    return spark.read.text(path).select(
        F.substring(value, F.lit(1), cut).alias("word"),
        F.substring_index(value, "\t", -1).cast("bigint").alias("n"))


def run_lines_with_offsets(spark: SparkSession, src: str, target: str) -> DataFrame:
    """Copy text files as records keyed by file and byte offset, sorted by offset."""
    records = _lines_with_offsets(spark, src).orderBy("offset", "file")
    records.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).orderBy("offset", "file")


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, tables registered under their own names).
# --------------------------------------------------------------------------

_WORD = r"'[^ \t\n\r\f]+'"
_SPLIT_WS = r"'[ \t\n\x0B\f\r]+'"


def word_count_sql(table: str, col: str, text: str | None = None) -> str:
    text = text or col
    return f"""
SELECT w AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all({text}, {_WORD})) AS w FROM {table})
GROUP BY 1
"""


WORD_COUNT_DOCUMENTS_SQL = word_count_sql("prose_lines", "line")
DOCUMENT_WORD_COUNT_SQL = word_count_sql("documents", "text")
SORTED_WORD_COUNT_PARTITIONED_SQL = WORD_COUNT_DOCUMENTS_SQL
WORD_COUNT_FILTERED_SQL = word_count_sql(
    "prose_lines", "line",
    "regexp_replace(regexp_replace(lower(line), '[,.]', '', 'g'), 'the', '', 'g')")

WORD_COUNT_LINES_SQL = f"""
WITH t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, {_SPLIT_WS[:-1]}$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, {_SPLIT_WS[:-1]}$', ''), {_SPLIT_WS})
         END AS toks
  FROM prose_lines WHERE line IS NOT NULL)
SELECT w AS word, count(*) AS n FROM (SELECT unnest(toks) AS w FROM t) GROUP BY 1
"""

CORPUS_STATS_SQL = f"""
SELECT (SELECT count(*) FROM prose_lines) AS records,
       coalesce(sum(n), 0) AS words, count(*) AS distinct_words
FROM ({WORD_COUNT_DOCUMENTS_SQL})
"""

KEYWORD_SEARCH_SQL = """
SELECT line_id, line, CAST(strlen(split_part(line, 'the', 1)) AS INTEGER) AS pos
FROM prose_lines WHERE contains(line, 'the')
"""

# Values are cut at both ends of characters up to U+0020.
KEYWORD_TABLE_SEARCH_SQL = r"""
WITH k AS (SELECT DISTINCT regexp_replace(split_part(line, chr(9), 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS keyword
           FROM kv_first)
SELECT keyword, line_id, CAST(strlen(split_part(line, keyword, 1)) AS INTEGER) AS pos
FROM k JOIN prose_lines ON contains(line, keyword) WHERE keyword <> ''
"""

WORDS_BY_FREQUENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY n, word) AS position, n, word FROM ({WORD_COUNT_LINES_SQL})
"""
