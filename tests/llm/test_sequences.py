"""Shards, packed sequences, preference examples."""

import base64

import numpy as np
from pyspark.sql import functions as F

from covisit.llm.packing import assemble, pack, token_ids
from covisit.llm.preference import conversations, preference_examples
from covisit.llm.sharding import balanced_shards

# A vocabulary of single bytes, made up for the tests, and one merged pair.
RANKS = b"\n".join(base64.b64encode(t) + b" %d" % n for n, t in enumerate([*map(lambda b: bytes([b]), range(256)), b"al"]))


def test_shards_are_contiguous_and_even(spark):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), (F.col("id") * 7919 % 100 + 1).alias("n"))
    rows = sorted(balanced_shards(docs, 7, F.col("n"), block_bytes=5_000).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.n for r in own) - sum(r.n for r in rows) / 7) <= 101


def test_shards_of_odd_rows(odd_docs, no_docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    rows = balanced_shards(odd_docs, 3, size).collect()
    assert len(rows) == odd_docs.count() and {r.shard for r in rows} <= {0, 1, 2}
    assert max(rows, key=lambda r: (r.shard, r.slot)).doc_id is None
    assert balanced_shards(no_docs, 3, size).count() == 0


def test_packed_texts_come_back_whole(odd_docs, no_docs):
    pieces = pack(odd_docs.repartition(3), RANKS, length=1_000, end_id=1).cache()
    sequences = sorted(assemble(pieces).collect())
    assert [r.length for r in sequences[:-1]] == [1_000] * (len(sequences) - 1)
    assert [r.sequence_id for r in sequences] == list(range(len(sequences)))
    texts = {}
    for r in sorted(pieces.where("doc_id <> 9").collect(), key=lambda r: r.start):
        texts[r.doc_id] = texts.get(r.doc_id, b"") + bytes(r.ids)
    for r in odd_docs.where("doc_id <> 9").collect():
        assert texts[r.doc_id] == token_ids(r.text, RANKS, 1).tobytes()
    assert np.frombuffer(texts[1], dtype="<u4")[:2].tolist() == [256, ord("p")]
    assert pack(no_docs, RANKS).count() == 0


def test_preference_examples(spark):
    # Conversations made up for the test.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None), (1, 3, "assistant", "A"),
             (1, 3, "assistant", "A"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello"), (2, 2, None, "B")]
    lists = conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    one, two = (lists.where(f"conv_id = {n}").select(F.col("turns").alias(c)) for n, c in ((1, "chosen"), (2, "rejected")))
    pairs = one.join(two).withColumn("pair_id", F.lit(5)).withColumn("prompt", F.lit("clash"))
    row = preference_examples(pairs).first()
    assert (row.pair_id, row.shared_turns, row.prompt) == (5, 2, "<|user|>\nHi\n<|assistant|>\nHello\n")
    assert [tuple(p) for p in row.chosen] == [("<|user|>\n", False), ("\n", False), ("<|assistant|>\n", False), ("A\n", True)]
    assert [tuple(p) for p in row.rejected] == [("<|unknown|>\n", False), ("B\n", False)]
    same = preference_examples(pairs.withColumn("rejected", F.col("chosen"))).first()
    assert (same.shared_turns, same.chosen, same.rejected) == (4, [], [])
    none = preference_examples(pairs.withColumn("chosen", F.lit(None).cast(pairs.schema["rejected"].dataType))).first()
    assert (none.shared_turns, none.prompt, none.chosen, len(none.rejected)) == (0, "", [], 6)
    assert preference_examples(pairs.limit(0)).count() == 0
