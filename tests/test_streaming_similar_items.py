"""Similar items from a stream equal a full run after every batch."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covisit.operators.similarity import mirror_pairs, pair_scores, top_similar
from covisit.operators.views import valid_views
from covisit.streaming import run_streaming_similar_items, similar_item_tables
from covisit.streaming.buckets import BucketTables

SCHEMA = "view_id long, session_id string, sku string, time string"
COLUMNS = ["view_id", "session_id", "sku", "time"]


def _views(rng, first, count):
    rows = [(first + n, rng.choice("stuvwxyz") * 2, rng.choice("ABCDEFGHIJ"), "t") for n in range(count)]
    return rows + rows[:2] + [(first, None, "A", "t"), (first, " ", "A", "t"), (first, "ss", "Z", None)]


def _full_run(spark, rows):
    scores = mirror_pairs(pair_scores(valid_views(spark.createDataFrame(rows, SCHEMA)))).cache()
    return (sorted(map(tuple, scores.select("p1", "p2", "n_both", "n1", "n2", "cosine").collect())),
            sorted(map(tuple, top_similar(scores, "cosine").select("p1", "p2", "cosine", "rank").collect())))


@pytest.fixture()
def stream(spark, tmp_dir):
    """Adds a file of views to the stream and returns the stored scores and documents."""
    os.makedirs(f"{tmp_dir}/src")

    def add(name, rows):
        pq.write_table(pa.table({c: list(v) for c, v in zip(COLUMNS, zip(*rows))}), f"{tmp_dir}/src/{name}.parquet")
        schema = spark.createDataFrame([], SCHEMA).schema
        documents = run_streaming_similar_items(spark, f"{tmp_dir}/src", schema, f"{tmp_dir}/work")
        tables = similar_item_tables(spark, f"{tmp_dir}/work")
        scores = tables.read("pairs", tables.versions())
        return (sorted(map(tuple, scores.collect())),
                sorted(map(tuple, documents.select("p1", "p2", "cosine", "rank").collect())))

    return add


def test_every_batch_equals_a_full_run(spark, tmp_dir, stream):
    rng, rows = random.Random(5), []
    for name in "ab":
        more = _views(rng, len(rows), 12)
        rows += more
        assert stream(name, more) == _full_run(spark, rows)
    # Views that were delivered before change nothing.
    assert stream("c", rows[:9]) == _full_run(spark, rows)
    assert spark.read.parquet(f"{tmp_dir}/work/changes/batch_id=2").count() == 0


def test_stopped_batch_runs_again(spark, tmp_dir, stream, monkeypatch):
    rng = random.Random(6)
    first, second = _views(rng, 0, 12), _views(rng, 20, 12)
    stream("a", first)
    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("stopped for this test")
        patch.setattr(BucketTables, "commit", stop)
        with pytest.raises(Exception, match="stopped for this test"):
            stream("b", second)
    tables = similar_item_tables(spark, f"{tmp_dir}/work")
    assert sorted(map(tuple, tables.read("pairs", tables.versions()).collect())) == _full_run(spark, first)[0]
    third = _views(rng, 40, 5)
    assert stream("c", third) == _full_run(spark, first + second + third)
