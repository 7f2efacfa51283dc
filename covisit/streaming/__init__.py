"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of files as a stream, keeps its running state in
Spark's state store under a checkpoint folder, and writes each micro-batch's
changed rows to a changelog folder keyed by batch id.  A restarted query
replays at most the batch that was in flight, which overwrites its own
changelog folder, so no row is lost or counted twice.  ``latest`` turns the
changelog into the current table.
"""

from covisit.streaming.changelog import latest, summed, write_batch
from covisit.streaming.jobs import (
    run_streaming_bought_together,
    run_streaming_item_support,
    run_streaming_viewed_next,
    run_streaming_word_count,
)
from covisit.streaming.similar_items import run_streaming_similar_items, similar_item_tables

__all__ = [
    "latest",
    "summed",
    "write_batch",
    "run_streaming_bought_together",
    "run_streaming_item_support",
    "run_streaming_viewed_next",
    "run_streaming_word_count",
    "run_streaming_similar_items",
    "similar_item_tables",
]
