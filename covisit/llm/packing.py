"""Fixed-length training sequences: documents laid end to end and cut at equal steps."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.common import stored

# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# A run of white space this long is encoded outside the pattern, which would
# look ahead from each of its characters.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}")
PIECE_SCHEMA = ("doc_id long, start long, doc_tokens long, sequence_id long, offset long, "
                "length long, ids binary")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                             special_tokens={})


def token_ids(text: str | None, ranks: bytes, end_id: int) -> np.ndarray:
    """Ids of ``text`` under a vocabulary given as rank lines, then ``end_id``."""
    text, encoding, ids, start = text or "", _encoding(ranks), [], 0
    for run in LONG_BLANK.finditer(text):
        # The last blank before a word is split off, as the pattern does.
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[start:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        start = end
    return np.array([*ids, *encoding.encode_ordinary(text[start:]), end_id], dtype="<u4")


def _tokenized(docs: DataFrame, ranks: bytes, end_id: int) -> DataFrame:
    """Each document's ids, its task, and the tokens before it in that task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    narrow = np.dtype("<u2" if max(ranks.count(b"\n"), end_id) < 65_000 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [token_ids(t, shared.value, end_id) for t in part["text"].to_pylist()]
                starts = list(accumulate(map(len, ids), initial=before))
                before = starts.pop()
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([task] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i.astype(narrow).tobytes() for i in ids], pa.binary()),
                ], ["doc_id", "task", "before", "tokens", "packed"])

    return docs.mapInArrow(encode, "doc_id long, task int, before long, tokens long, packed binary")


def pack(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens without a gap.

    Rows ``doc_id, start, doc_tokens, sequence_id, offset, length, ids``: the
    piece begins ``start`` tokens into its document of ``doc_tokens`` (with the
    closing ``end_id``) and lies at ``offset`` of its sequence.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  Every token lies in one piece; only
    the last sequence is shorter.  A null text counts as empty and gives
    ``end_id`` alone; an empty table gives no rows.  Names of special tokens in a
    text are ordinary text.  ``ranks`` is the content of
    a vocabulary file with a base64 token and its id per line.

    Texts are tokenized once and stored.  A running total over the tasks' token
    counts places each task in the whole, and each task then cuts its own
    documents.  A sequence on the border of two tasks gets pieces from both.
    """
    tokens = stored(_tokenized(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                           F.col(text_col).alias("text")), ranks, end_id))
    # One row for each task.
    totals = sorted(tuple(r) for r in tokens.groupBy("task").agg(F.sum("tokens")).collect())
    offsets = dict(zip((task for task, _ in totals), accumulate((n for _, n in totals), initial=0)))
    starts = docs.sparkSession.sparkContext.broadcast(offsets)
    narrow = np.dtype("<u2" if max(ranks.count(b"\n"), end_id) < 65_000 else "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                for doc, task, before, count, packed in zip(
                        *(c.to_pylist() for c in batch.slice(first, 500).columns)):
                    ids = np.frombuffer(packed, dtype=narrow).astype("<u4")
                    position, start = starts.value[task] + before, 0
                    while start < count:
                        sequence, offset = divmod(position + start, length)
                        end = min(count, start + length - offset)
                        rows.append((doc, start, count, sequence, offset, end - start,
                                     ids[start:end].tobytes()))
                        start = end
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in [next(columns) for _ in range(6)]]
                    + [pa.array(next(columns), pa.binary())],
                    ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "length", "ids"])

    return tokens.mapInArrow(cut, PIECE_SCHEMA)


def assemble(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id, length, ids`` from the pieces of ``pack``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id",
                    F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
                    F.aggregate("parts", F.lit(b"").cast("binary"), lambda b, p: F.concat(b, p["ids"])).alias("ids")))
