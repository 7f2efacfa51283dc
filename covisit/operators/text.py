"""Word counts, keyword search and corpus summaries."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.text import (
    utf8_byte_position,
    whitespace_split_tokens,
    whitespace_tokens,
)
from covisit.operators.ordering import with_position


def tokens(text: Column | str, tokenizer: str = "whitespace", lower: bool = False,
           skip_patterns: Sequence[str] = ()) -> Column:
    """Token array of a text column.

    ``whitespace``: maximal runs of characters other than space, tab, LF, CR
    and FF (no empty tokens).  ``split``: a split on runs of whitespace,
    where an empty line gives one empty token and an indented line a
    leading one.  ``lower`` applies the Unicode lower-case mapping first;
    each skip pattern (a regular expression) then deletes its matches
    anywhere in the text, in the given order.
    """
    col = F.col(text) if isinstance(text, str) else text
    if lower:
        col = F.lower(col)
    for pattern in skip_patterns:
        col = F.regexp_replace(col, pattern, "")
    if tokenizer == "whitespace":
        return whitespace_tokens(col)
    if tokenizer == "split":
        return whitespace_split_tokens(col)
    raise ValueError(f"unknown tokenizer {tokenizer!r}")


def word_count(df: DataFrame, text: Column | str, tokenizer: str = "whitespace",
               lower: bool = False, skip_patterns: Sequence[str] = ()) -> DataFrame:
    """``word, n``: occurrences of each distinct token over all rows.

    Null text gives no tokens.  Counting uses map-side partial aggregation,
    so a very frequent word never reaches one task as raw rows.
    """
    words = df.select(F.explode(tokens(text, tokenizer, lower, skip_patterns)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def corpus_stats(df: DataFrame, text: Column | str) -> DataFrame:
    """One row: ``records`` read, ``words`` counted and ``distinct_words``.

    Two single-row aggregates are combined by a union and a final
    aggregate rather than a join.
    """
    counts = word_count(df, text)
    a = df.agg(F.count(F.lit(1)).alias("records"),
               F.lit(None).cast("bigint").alias("words"),
               F.lit(None).cast("bigint").alias("distinct_words"))
    b = counts.agg(F.lit(None).cast("bigint").alias("records"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("words"),
                   F.count(F.lit(1)).alias("distinct_words"))
    return a.unionByName(b).agg(
        F.max("records").alias("records"), F.max("words").alias("words"),
        F.max("distinct_words").alias("distinct_words"))


def keyword_search(df: DataFrame, text: str, keyword: str,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose text contains the literal ``keyword`` (case-sensitive).

    ``pos`` is the 0-based UTF-8 byte offset of its first occurrence.
    """
    return df.where(F.col(text).contains(keyword)).select(
        *keep, F.col(text), utf8_byte_position(text, keyword).alias("pos"))


def words_by_frequency(counts: DataFrame) -> DataFrame:
    """Words from the rarest to the most frequent, ties by word."""
    return with_position(counts, [F.col("n").asc(), F.col("word").asc()]).select(
        "position", "n", "word")


def range_sorted(counts: DataFrame, key: str, partitions: int) -> DataFrame:
    """Range-partition into ``partitions`` parts, each sorted by ``key``.

    Every key in part i sorts before every key in part i + 1, so the parts
    written in order form one global order.
    """
    return counts.repartitionByRange(partitions, key).sortWithinPartitions(key)
