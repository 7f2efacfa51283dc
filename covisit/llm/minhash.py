"""Near duplicates by MinHash, with candidates judged step by step on their signatures.

A document is the set of its word shingles.  Bands of minima propose pairs; bits
of further minima are compared in batches, and a pair is dropped as soon as the
posterior chance that it reaches the wanted similarity falls below a chosen miss
probability.  Pairs that survive are compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from covisit.llm.common import join_lookup, written
from covisit.llm.components import connected_components
from covisit.llm.shingles import shingle_hashes
from covisit.operators.skew import spread_join

# 25 bands of 5 minima miss a pair of similarity 0.85 once in two million.
BANDS, BAND_ROWS = 25, 5
BATCH_BITS, BATCHES = 64, 8
HASHES = BATCH_BITS * BATCHES
# Bins of 64 whose parities bound how far two sets differ; sharp for sets of up to some hundred shingles.
PARITIES = 4
PIVOT_ROUNDS = 2
# At most this many rows of 24 bytes are sent to all tasks.
BROADCAST_ROWS = 500_000

_RANDOM = np.random.default_rng(20_260_101)
_FLIPS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of ``HASHES`` hash functions over a set of shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(short), 512):
        block = (short[start:start + 512, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, (block ^ (block >> np.uint32(15))).min(axis=0), out=least)
    return least


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``64 * PARITIES`` bins holds an odd number of a set's shingles, as 64-bit numbers.

    A bin whose parity differs between two sets holds a shingle that only one of them
    has, so sets never differ in fewer shingles than bins.
    """
    bins = (shingles & np.uint64(64 * PARITIES - 1)).astype(np.int64)
    return np.packbits((np.bincount(bins, minlength=64 * PARITIES) & 1).astype(np.uint8)).view("<i8")


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id, text_hash, n_shingles, set_id, bits, odd, bands`` of every row; no set, no ``set_id``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bits, odd, bands = [], [], [], [], []
            for text in batch[2]:
                shingles = shingle_hashes(text.as_py(), words)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                least = minima(shingles)
                mixed = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
                bits.append(np.packbits(mixed.astype(np.uint8)).view("<i8"))
                odd.append(parities(shingles))
                rows = least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                keys = (rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                bands.append((keys ^ (keys >> np.uint64(31))).view(np.int64))
            lists = lambda parts, size: pa.FixedSizeListArray.from_arrays(
                pa.array(np.concatenate(parts) if parts else [], pa.int64()), size).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 lists(bits, BATCHES), lists(odd, PARITIES), lists(bands, BANDS)],
                ["id", "text_hash", "n_shingles", "set_id", "bits", "odd", "bands"])

    return docs.mapInArrow(sign, "id long, text_hash long, n_shingles long, set_id binary, "
                                 "bits array<long>, odd array<long>, bands array<long>")


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch, the least equal bits so far that keep a pair in play.

    A bit agrees with chance ``(1 + s) / 2`` at similarity ``s``, of which every
    value is equally likely beforehand.  With fewer equal bits, the chance that
    ``s`` reaches ``similarity`` is below ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    chance, found = (1 + s) / 2, []
    for seen in range(BATCH_BITS, HASHES + 1, BATCH_BITS):
        for equal in range(seen + 1):
            log = equal * np.log(chance) + (seen - equal) * np.log1p(-chance)
            posterior = np.exp(log - log.max())
            if posterior[s >= similarity].sum() >= miss * posterior.sum():
                found.append(equal)
                break
    return found


def _unequal(a: str, b: str, field: str, numbers: range) -> Column:
    """Bits that differ between two signatures in some of their numbers ``<field>_0, <field>_1, ...``."""
    return reduce(Column.__add__, [
        F.bit_count(F.col(f"{a}.{field}_{k}").bitwiseXOR(F.col(f"{b}.{field}_{k}"))) for k in numbers])


def _equal_bits(a: str, b: str, batches: range) -> Column:
    """Equal bits of two signatures (structs ``n, bits_0, ..., odd_0, ...``) in some batches."""
    return F.lit(BATCH_BITS * len(batches)) - _unequal(a, b, "bits", batches)


def _may_be_similar(a: str, b: str, percent: int, miss: float) -> Column:
    """Whether two signatures pass the bounds by size and parities, and their bits after 1, 2, 4, ... batches.

    The first two bounds are certain; only the bits can drop a similar pair.
    """
    passed = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent
    passed &= (_unequal(a, b, "odd", range(PARITIES)) * (100 + percent)
               <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent))
    least = least_matches(percent / 100, miss)
    for seen in (1 << k for k in range(BATCHES.bit_length())):
        passed &= _equal_bits(a, b, range(seen)) >= least[seen - 1]
    return passed


def _rooted(sets: DataFrame, links: DataFrame | None) -> DataFrame:
    """``no, root`` of every set: the component it belongs to so far."""
    if links is None:
        return sets.select("no", F.col("no").alias("root"))
    found = connected_components(links, "a", "b")
    return sets.select("no").join(found, F.col("no") == F.col("node"), "left").select(
        "no", F.coalesce("root", "no").alias("root"))


def _shared_bands(sets: DataFrame) -> DataFrame:
    """``key, no`` of every set and band key that it shares with another set.

    Most keys belong to one set only and can propose no pair in any round.
    """
    keyed = sets.select("no", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1").select("key")
    return spread_join(keyed, shared, "key", "no")


def _bucket_members(bands: DataFrame, rooted: DataFrame, order: Column) -> DataFrame:
    """``key, no, root, first, first_root`` of all sets whose band key spans components.

    ``rooted`` has ``no, root``; the first set of a key has the least ``order``.
    """
    keyed = bands.join(rooted, "no")
    firsts = keyed.groupBy("key").agg(
        F.min(F.struct(order.alias("order"), "root", "no")).alias("first"),
        F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return spread_join(keyed.select("key", "no", "root"), firsts.select(
        "key", F.col("first.no").alias("first"), F.col("first.root").alias("first_root")), "key", "no")


def _signed(sets: DataFrame, number: str, name: str) -> DataFrame:
    bits = [F.col(field)[k].alias(f"{field}_{k}") for field, size in (("bits", BATCHES), ("odd", PARITIES))
            for k in range(size)]
    return sets.select(F.col("no").alias(number), F.struct("n", *bits).alias(name))


def _pivot_pairs(sets: DataFrame, bands: DataFrame, rooted: DataFrame, seed: int, percent: int, miss: float) -> DataFrame:
    """One pair at most for each set: with the most similar of the first sets of its band keys.

    In the first round all keys have the same order, so that a group of copies gathers
    around one set; later each key has its own, so that a set meets several others.
    """
    order = F.xxhash64("key", "no", F.lit(seed)) if seed else F.xxhash64("no")
    pairs = _bucket_members(bands, rooted, order).where("root <> first_root").select("no", "first").distinct()
    return (pairs.join(_signed(sets, "no", "own"), "no").join(_signed(sets, "first", "other"), "first")
            .where(_may_be_similar("own", "other", percent, miss))
            .groupBy(F.col("no").alias("a")).agg(
                F.max_by("first", _equal_bits("own", "other", range(BATCHES))).alias("b")))


def _other_pairs(sets: DataFrame, bands: DataFrame, rooted: DataFrame, percent: int, miss: float) -> DataFrame:
    """Every pair of sets that share a band and lie in different components.

    One of the two lies outside the component of the key's first set, which is the
    largest, so the sets of one large component never meet each other.
    """
    sizes = rooted.groupBy("root").agg(F.count("*").alias("size"))
    members = written(_bucket_members(bands, rooted.join(sizes, "root"), -F.col("size")).join(_signed(sets, "no", "own"), "no"),
                      "minhash_buckets")
    outside = members.where("root <> first_root").select(
        "key", F.col("no").alias("b"), F.col("root").alias("other_root"), F.col("own").alias("other"))
    found = spread_join(members, outside, "key", "no").where(
        (F.col("root") != F.col("other_root")) & ((F.col("root") == F.col("first_root")) | (F.col("no") < F.col("b")))
        & _may_be_similar("own", "other", percent, miss))
    return found.select(F.least("no", "b").alias("a"), F.greatest("no", "b").alias("b")).distinct()


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``no, shingles``: the sorted shingle hashes of the wanted sets, from one text each."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                yield pa.RecordBatch.from_arrays([part[0], pa.array(
                    [shingle_hashes(t.as_py(), words).tobytes() for t in part[1]], pa.binary())],
                    ["no", "shingles"])

    # A short list of texts goes to the documents, so that those stay where they are.
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, (F.col("text_hash") == F.col("wanted_hash")) & F.col("id").eqNullSafe(F.col("least_id")))
    return texts.select("no", "text").mapInArrow(collect, "no long, shingles binary").groupBy("no").agg(
        F.first("shingles").alias("shingles"))


@F.pandas_udf(LongType())
def common_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shingles in both of two sorted sets."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"), assume_unique=True))
                      for x, y in zip(a, b)], dtype="int64")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("no")).distinct()
    wanted = written(sets.join(ends, "no").select("no", F.col("text_hash").alias("wanted_hash"), "least_id"),
                     "minhash_wanted")
    whole = written(_whole_sets(docs, wanted, words), "minhash_sets")
    side = lambda name: whole.select(F.col("no").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common_shingles("set_a", "set_b"))
    union = (F.octet_length("set_a") + F.octet_length("set_b")) / 8 - F.col("common")
    return both.where(F.col("common") * 100 >= union * percent).select("a", "b")


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                 percent: int = 85, miss: float = 1e-5) -> DataFrame:
    """Rows ``<id>, n_shingles, component_id, kept``: one for each input row.

    A document is the set of its runs of ``words`` words; ASCII letters are
    lower-cased and words split at ASCII white space, and a shorter text is one
    run.  Documents are linked when their common shingles are at least ``percent``
    hundredths of all shingles of the two.  ``component_id`` is the smallest id
    reachable through links, and ``kept`` marks the rows that have it.  Texts
    without words, null ones included, are linked with nothing.  A null id keeps
    its row, and is kept only in a component without ids.  Rows that repeat an id
    share its decision.  Other input columns are not carried over.

    Equal sets are merged first.  Then every set is compared with one set of
    another component it shares a band with, twice, which joins most groups of near copies
    by a few links a member.  Only sets that still lie in different components are
    compared pair by pair, so a group of copies never costs its square.
    ``miss`` bounds the chance that a linked pair is dropped on its signature.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    signed = written(_signatures(texts, words), "minhash_signatures")
    sets = written(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_hash")).alias("least"),
        F.count("*").alias("members"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits"),
        F.first("odd").alias("odd"), F.first("bands").alias("bands")).select(
        F.monotonically_increasing_id().alias("no"), "set_id", "n", "bits", "odd", "bands", "members",
        F.col("least.id").alias("least_id"), F.col("least.text_hash").alias("text_hash")), "minhash_sets")

    bands = written(_shared_bands(sets), "minhash_bands")
    links, joined = [], None
    for step in range(PIVOT_ROUNDS + 1):
        rooted = written(_rooted(sets, joined), "minhash_roots")
        pairs = written(_pivot_pairs(sets, bands, rooted, step, percent, miss) if step < PIVOT_ROUNDS
                        else _other_pairs(sets, bands, rooted, percent, miss), "minhash_pairs")
        if pairs.isEmpty():
            break
        links.append(written(_verified(pairs, texts, sets, words, percent), "minhash_links"))
        joined = reduce(DataFrame.unionByName, links)

    labelled = sets.select("no", "set_id", "members", "least_id").join(_rooted(sets, joined), "no")
    least = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    lookup = written(labelled.join(least, "root").select("set_id", "members", "component_id"), "minhash_components")
    total = lookup.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    rows = signed.select("id", "n_shingles", "set_id")
    found = join_lookup(rows.where("set_id is not null"), lookup, "set_id", "members", total).select(
        "id", "n_shingles", "component_id").unionByName(
        rows.where("set_id is null").select("id", "n_shingles", F.col("id").alias("component_id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
