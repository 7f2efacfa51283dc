"""Streaming jobs: final state equals the batch job, restarts are exact."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType, StructField, StructType

from covisit.operators.sessions import view_transitions
from covisit.streaming import (
    run_streaming_bought_together,
    run_streaming_item_support,
    run_streaming_viewed_next,
    run_streaming_word_count,
)

VIEW_SCHEMA = StructType([StructField("view_id", LongType()), StructField("session_id", StringType()),
                          StructField("sku", StringType()), StructField("time", StringType())])


def _write(path, name, rows, names):
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    pq.write_table(pa.table({n: list(c) for n, c in zip(names, cols)}), f"{path}/{name}.parquet")


def _pairs(df):
    return {(r.p1, r.p2): r.n for r in df.collect()}


def test_viewed_next_late_view_and_restart(spark, tmp_dir):
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"

    os.makedirs(src)
    names = ["view_id", "session_id", "sku", "time"]
    first = [(1, "s", "A", "t1"), (2, "s", "C", "t3"), (3, "u", "A", "t1"), (4, "u", "B", "t2")]
    _write(src, "a", first, names)
    got = run_streaming_viewed_next(spark, src, VIEW_SCHEMA, work)
    assert _pairs(got) == {("A", "C"): 1, ("A", "B"): 1}
    # A late view of B at t2 splits s's A->C into A->B and B->C; the
    # re-delivered copy of view 3 counts again, as in the batch job.
    late = [(5, "s", "B", "t2"), (3, "u", "A", "t1"), (6, "u", " ", "t0")]
    _write(src, "b", late, names)
    got = run_streaming_viewed_next(spark, src, VIEW_SCHEMA, work)
    all_rows = spark.createDataFrame(first + late, VIEW_SCHEMA)
    expected = _pairs(view_transitions(all_rows, skip_first=False))
    assert _pairs(got) == expected == {("A", "B"): 2, ("B", "C"): 1}


def test_item_support_ignores_redelivery(spark, tmp_dir):
    src = f"{tmp_dir}/src"

    os.makedirs(src)
    names = ["view_id", "session_id", "sku", "time"]
    _write(src, "a", [(1, "s", "A", "t"), (2, "u", "A", "t")], names)
    _write(src, "b", [(1, "s", "A", "t"), (3, "s", "B", None), (4, " ", "B", "t")], names)
    got = run_streaming_item_support(spark, src, VIEW_SCHEMA, f"{tmp_dir}/work")
    assert {r.item: r.support for r in got.collect()} == {"A": 2}


def test_word_count_restart(spark, tmp_dir):
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"

    os.makedirs(src)
    schema = StructType([StructField("line_id", LongType()), StructField("line", StringType())])
    _write(src, "a", [(1, "a b"), (2, None)], ["line_id", "line"])
    run_streaming_word_count(spark, src, schema, work)
    _write(src, "b", [(3, "b c")], ["line_id", "line"])
    got = run_streaming_word_count(spark, src, schema, work)
    assert {r.word: r.n for r in got.collect()} == {"a": 1, "b": 2, "c": 1}


def test_bought_together_stream(spark, tmp_dir):
    src = f"{tmp_dir}/src"

    os.makedirs(src)
    schema = StructType([StructField("line_id", LongType()), StructField("line", StringType())])
    _write(src, "a", [(1, '"b1","P-1,Q-1,R-1"')], ["line_id", "line"])
    _write(src, "b", [(2, '"b2","P-1,P-2,Q-1"'), (3, "")], ["line_id", "line"])
    got = run_streaming_bought_together(spark, src, schema, f"{tmp_dir}/work")
    assert _pairs(got) == {("P", "Q"): 2, ("Q", "R"): 1}


def test_viewed_next_slices_match_batch(spark, tmp_dir):
    # Several batches with late, early and tied views across two sessions.
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    names = ["view_id", "session_id", "sku", "time"]
    batches = [
        [(1, "s", "A", "05"), (2, "s", "B", "07"), (3, "t", "A", "01"), (4, "s", "C", "09")],
        [(5, "s", "D", "06"), (6, "s", "A", "10"), (7, "t", "B", "02")],
        [(8, "s", "E", "01"), (9, "s", "B", "07"), (10, "s", "\t", "08"), (11, "t", "A", "03")],
        [(12, "s", "C", "11"), (13, "t", "A", "00"), (14, "s", "A", "05")],
    ]
    for i, rows in enumerate(batches):
        _write(src, f"b{i}", rows, names)
    got = run_streaming_viewed_next(spark, src, VIEW_SCHEMA, f"{tmp_dir}/work")
    every = spark.createDataFrame([r for b in batches for r in b], VIEW_SCHEMA)
    assert _pairs(got) == _pairs(view_transitions(every, skip_first=False))
