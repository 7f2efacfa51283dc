"""Near duplicates by SimHash, with candidates pruned on a ring of bit segments.

Two fingerprints that differ in at most ``t`` bits, cut into a ring of
``t + 1`` segments, have a segment from which every chain of ``l`` consecutive
segments differs in at most ``l * t / (t + 1)`` bits.  So the first segment of
such a chain is equal and the first two differ in one bit at most: fingerprints
are joined on those two segments with one quarter of the second left out, and
longer chains are checked before the whole distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.common import join_lookup, stored
from covisit.llm.components import connected_components

BITS = 64
QUARTERS = 4


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number.

    ASCII letters are lower-cased and words split at ASCII white space.  Each
    shingle, repeats included, votes with the bits of its XXH64 (seed 42).  A
    text shorter than one shingle votes as a whole; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of ``text_fingerprint`` values."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ring(max_bits: int) -> list[int]:
    """Bit masks of ``max_bits + 1`` nearly equal segments."""
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _join_masks(max_bits: int) -> list[tuple[int, int]]:
    """``(first segment, mask)``: that segment and the next, less a quarter of the next."""
    ring, masks = _ring(max_bits), []
    for first, segment in enumerate(ring):
        following = ring[(first + 1) % len(ring)]
        bits = [1 << k for k in range(BITS) if following >> k & 1]
        for quarter in range(QUARTERS):
            left_out = sum(bits[len(bits) * quarter // QUARTERS:len(bits) * (quarter + 1) // QUARTERS])
            masks.append((first, segment | (following & ~left_out)))
    return masks


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one distinct value per row in column ``fingerprint``.
    A pair may appear a few times.  ``max_bits`` is 1 to 15.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must lie between 1 and 15")
    ring, masks = _ring(max_bits), _join_masks(max_bits)
    keys = F.explode(F.array(*(
        F.struct(F.lit(n).alias("mask"), F.lit(first).alias("first"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("part"))
        for n, (first, mask) in enumerate(masks))))
    sides = fingerprints.select("fingerprint", keys.alias("k")).select("fingerprint", "k.*")
    left = sides.select(F.col("fingerprint").alias("a"), "mask", "part", "first")
    right = sides.select(F.col("fingerprint").alias("b"), F.col("mask").alias("mask_b"),
                         F.col("part").alias("part_b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for length in range(2, len(ring)):
        chains = [sum(ring[(first + k) % len(ring)] for k in range(length))
                  for first in range(len(ring))]
        chain = F.element_at(F.array(*(F.lit(_signed(c)) for c in chains)), F.col("first") + 1)
        within &= F.bit_count(differ.bitwiseAND(chain)) <= length * max_bits // len(ring)
    within &= F.bit_count(differ) <= max_bits
    return left.join(right, (F.col("mask") == F.col("mask_b")) & (F.col("part") == F.col("part_b"))
                     & within).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Rows ``<id>, fingerprint, component_id``: one for each input row.

    ``component_id`` is the smallest id reachable through fingerprints that
    differ in at most ``max_bits`` bits.  Equal fingerprints are merged before
    the search, so a large group of copies is one node.  Null and empty texts
    have fingerprint 0 and link like others; a null id keeps its row but is a
    component's id only if the component has no other.  Other input columns are
    not carried over.
    """
    rows = stored(docs.select(F.col(id_col).alias(id_col),
                              fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    classes = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"),
                                                     F.count("*").alias("members")))
    components = connected_components(fingerprint_links(classes, max_bits), "a", "b")
    rooted = classes.join(components, classes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "least_id", "members", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    lookup = stored(rooted.join(least, "root").select("fingerprint", "members", "component_id"))
    total = classes.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    return join_lookup(rows, lookup, "fingerprint", "members", total).select(
        id_col, "fingerprint", "component_id")
