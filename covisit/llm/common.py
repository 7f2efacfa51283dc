"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.session import checkpoint_root, scratch_dir

# At most this many keys can each hold more than 1/HEAVY_KEYS of all rows.
HEAVY_KEYS = 20_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later passes, and retries after a lost executor, read the stored rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table below the shared checkpoint folder.

    Unlike a checkpoint, it keeps nothing of the plan that made it, so long chains
    of steps stay cheap to plan.
    """
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, size: str,
                total: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup`` (one row per ``key``), safe for hot keys.

    ``size`` names the lookup column that counts the rows of each key and
    ``total`` is the number of rows.  Keys with more than ``total / HEAVY_KEYS``
    rows, of which there are fewer than ``HEAVY_KEYS``, are joined by broadcast,
    so their rows never meet in one task.  All other keys are shuffled.  Both
    inputs are read twice and should be stored.
    """
    heavy = F.col(size) > total // HEAVY_KEYS + 1_000
    hot = F.broadcast(lookup.where(heavy))
    return (rows.join(hot, key)
            .unionByName(rows.join(F.broadcast(lookup.where(heavy).select(key)), key, "left_anti")
                         .join(lookup.where(~heavy), key)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int = 20_000) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels to fit a model on, brought to the driver.

    At most ``per_class`` documents of each class, the first by a hash of their
    id, of those with at most ``max_chars`` characters; so the sample is bounded
    by ``2 * per_class * max_chars`` characters whatever the corpus holds.
    """
    ids = None
    for value in (0, 1):
        some = (labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
                .select("doc_id", F.col(label).alias("label"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        ids = some if ids is None else ids.unionByName(some)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label").collect())
    rows.sort()
    return [r["text"] for r in rows], [r["label"] for r in rows]


def text_runs(texts: Iterable[str | None], chars: int) -> Iterator[list[str | None]]:
    """The texts in lists of about ``chars`` characters; a longer text is a list of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or "")
    if run:
        yield run
