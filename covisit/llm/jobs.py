"""The corpus operators over a folder of tables, one function per job.

Each takes ``(spark, tables_dir)``, reads whole tables and returns a compact
result: ids, decisions, scores and checksums instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import labelled_sample
from covisit.llm.decontaminate import benchmark_overlaps
from covisit.llm.exact_dedup import exact_duplicates
from covisit.llm.lexical_search import best_documents
from covisit.llm.licenses import license_notices
from covisit.llm.merkle import folded_root, merkle_proofs, proof_digest, record_digest
from covisit.llm.minhash import similar_sets
from covisit.llm.packing import pack
from covisit.llm.personal_data import KINDS, fitted_finder, personal_data
from covisit.llm.quality import QualityModel
from covisit.llm.sharding import balanced_shards
from covisit.llm.simhash import near_duplicates
from covisit.llm.toxicity import ToxicityModel
from covisit.sources.tables import read_table

SHARDS = 40
# At most this many labelled texts of each class are learned from.
TOXICITY_SAMPLE, QUALITY_SAMPLE = 1_200, 2_000


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels.toxic``, learned without the documents of fold 2 of 4."""
    known = labels.where((fold(4) != 2) & F.col("toxic").isin(0, 1))
    share = known.agg(F.avg("toxic")).first()[0]
    return ToxicityModel().fit(*labelled_sample(docs, known, "toxic", TOXICITY_SAMPLE), share=share)


def fitted_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality``, learned without the documents of fold 1 of 3."""
    known = labels.where((fold(3) != 1) & F.col("quality").isin(0, 1))
    return QualityModel().fit(*labelled_sample(docs, known, "quality", QUALITY_SAMPLE))


def vocabulary(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed(
        "digest", "text_sha256")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of nearly equal size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    placed = balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS, size)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the item and the place of each."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _scored(docs: DataFrame, score: Column, held_out: Column, threshold: float) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of high quality."""
    docs = read_table(spark, tables_dir, "documents")
    model = fitted_quality(docs, read_table(spark, tables_dir, "labels"))
    return _scored(docs, model.score("text"), fold(3) == 1, 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = fitted_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _scored(docs, model.score("text"), fold(4) == 2, 0.3)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and checksum of the plain formats, all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data(docs, fitted_finder(docs))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    spans = F.array_sort(F.transform(F.concat("plain", "added"), lambda s: F.struct(
        rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("plain")), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the 50 documents that share most of its telling words."""
    return best_documents(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"), 50)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest and proof for every document, and whether a copy without line feeds would pass.

    The documents whose id has an even checksum are held against the manifest as
    if their line feeds had been lost.
    """
    docs = read_table(spark, tables_dir, "documents")
    record = lambda text: record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select("doc_id", "source", record(F.col("text")).alias("leaf"), F.when(
        changed, record(F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    found = merkle_proofs(leaves, "source", "doc_id")
    folded = folded_root(F.coalesce("changed", "leaf"), F.col("path"))
    return (found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, by the word runs that two texts have in common."""
    return similar_sets(read_table(spark, tables_dir, "documents"))
