"""Search for a whole table of keywords in one pass over the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "keyword string, line_id long, pos int"
# Matches that a task holds before it passes them on.
MATCHES = 100_000


def _blocks(keywords: DataFrame, block_chars: int) -> Iterator[list[str]]:
    """The keywords in lists of about ``block_chars`` characters, one held at a time."""
    block, size = [], 0
    for (keyword,) in keywords.toLocalIterator():
        block.append(keyword)
        size += len(keyword)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _byte_offsets(text: str) -> np.ndarray | range:
    """The UTF-8 offset of every character."""
    if text.isascii():
        return range(len(text))
    code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
    return np.cumsum(width) - width


def find_keywords(lines: DataFrame, keywords: DataFrame, text: str = "line", line_id: str = "line_id",
                  block_chars: int = 8 << 20) -> DataFrame:
    """Rows ``keyword, line_id, pos``: each keyword of each line that contains it.

    ``keywords`` has one column of literal, case-sensitive texts; null and empty ones
    are skipped and equal ones count once.  ``pos`` is the 0-based UTF-8 offset of the
    first occurrence.  Keywords may overlap and contain each other.  Null lines hold
    none, and repeated lines count each.

    All keywords are matched at once by one automaton that every task reads, so the
    text is read once and never shuffled.  A table of more than ``block_chars``
    characters is taken in several blocks, with one pass over the text for each.
    """
    # Only this search needs the package.
    from ahocorasick import Automaton

    spark = lines.sparkSession
    wanted = keywords.toDF("keyword").where("keyword <> ''").distinct()
    texts = lines.where(F.col(text).isNotNull()).select(F.col(line_id).cast("long"), text)
    result = spark.createDataFrame([], SCHEMA)
    for block in _blocks(wanted, block_chars):
        automaton = Automaton()
        for keyword in block:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        shared = spark.sparkContext.broadcast(automaton)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found: list[tuple[str, int | None, int]] = []

            def taken() -> pa.RecordBatch:
                columns = zip(*found) if found else ([], [], [])
                batch = pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32()))],
                    ["keyword", "line_id", "pos"])
                found.clear()
                return batch

            for batch in batches:
                for number, line in zip(batch[0].to_pylist(), batch[1]):
                    line, first = line.as_py(), {}
                    for end, keyword in shared.value.iter(line):
                        first.setdefault(keyword, end + 1 - len(keyword))
                    if first:
                        offsets = _byte_offsets(line)
                        found += [(keyword, number, int(offsets[at])) for keyword, at in first.items()]
                    if len(found) >= MATCHES:
                        yield taken()
            yield taken()

        result = result.unionByName(texts.mapInArrow(search, SCHEMA))
    return result
