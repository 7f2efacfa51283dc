"""Correlation of every two positions of a vector column, for hundreds of positions.

The sums behind all coefficients are products of matrices, so each task keeps one
set of sums for its rows, cut into blocks of positions.  The blocks of all tasks are
then added up, each kind in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 128
# Rows that are held as a matrix at once.
ROWS = 2_048
SCHEMA = "i int, j int, n long, uncentered double, pearson double"


def _matrices(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[np.ndarray]:
    """The vectors as rows of doubles; a number that is absent or not finite is NaN."""
    for whole in batches:
        for first in range(0, whole.num_rows, ROWS):
            lists = whole.slice(first, ROWS)[0]
            sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = np.full((len(sizes), width or sizes.max(initial=0)), np.nan)
            found[np.repeat(np.arange(len(sizes)), sizes), places] = np.where(np.isfinite(values), values, np.nan)
            yield found


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, n, total`` of every position below the longest vector's length."""
    count = total = np.zeros(0)
    for rows in _matrices(batches):
        more = max(0, rows.shape[1] - len(count))
        count, total = np.pad(count, (0, more)), np.pad(total, (0, more))
        count[:rows.shape[1]] += np.isfinite(rows).sum(axis=0)
        total[:rows.shape[1]] += np.nansum(rows, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count)), pa.int32()), pa.array(count),
                                      pa.array(total)], ["place", "n", "total"])


def _least(x: np.ndarray, present: np.ndarray) -> np.ndarray:
    """The least value of each column of ``x`` over the rows where each column of ``present`` holds.

    Columns that are absent in the same rows share one pass.
    """
    patterns, which = np.unique(present, axis=1, return_inverse=True)
    filled = np.where(np.isnan(x), np.inf, x)
    least = [np.min(filled[rows], axis=0, initial=np.inf) for rows in patterns.T]
    return np.stack(least, axis=1)[:, which.ravel()]


def _pair_sums(x: np.ndarray, y: np.ndarray, mean_x: np.ndarray, mean_y: np.ndarray) -> np.ndarray:
    """Eight sums and four minima for every column of ``x`` with every column of ``y``."""
    has_x, has_y = np.isfinite(x), np.isfinite(y)
    in_x, in_y = has_x.astype(np.float64), has_y.astype(np.float64)
    cx, cy = np.where(has_x, x - mean_x, 0), np.where(has_y, y - mean_y, 0)
    raw_x, raw_y = np.where(has_x, x, 0), np.where(has_y, y, 0)
    return np.stack([
        in_x.T @ in_y, cx.T @ cy, cx.T @ in_y, in_x.T @ cy, (cx * cx).T @ in_y, in_x.T @ (cy * cy),
        (raw_x * raw_x).T @ in_y, in_x.T @ (raw_y * raw_y),
        _least(x, has_y), _least(-x, has_y), _least(y, has_x).T, _least(-y, has_x).T])


def _merge(sums: dict, key: tuple[int, int], more: np.ndarray) -> None:
    if key in sums:
        sums[key][:8] += more[:8]
        np.minimum(sums[key][8:], more[8:], out=sums[key][8:])
    else:
        sums[key] = more


def _coefficients(s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``n, uncentered, pearson`` from the sums of a block; NaN where one is undefined."""
    n, xy, x, y, xx, yy, raw_xx, raw_yy, low_x, high_x, low_y, high_y = s
    with np.errstate(all="ignore"):
        common = xy - x * y / n
        uncentered = common / (np.sqrt(raw_xx) * np.sqrt(raw_yy))
        spread = np.sqrt(np.maximum(xx - x * x / n, 0)) * np.sqrt(np.maximum(yy - y * y / n, 0))
        pearson = np.clip(common / spread, -1, 1)
    zero = ((low_x == 0) & (high_x == 0)) | ((low_y == 0) & (high_y == 0))
    constant = (low_x == -high_x) | (low_y == -high_y)
    return n, np.where((n == 0) | zero, np.nan, uncentered), np.where((n == 0) | constant, np.nan, pearson)


def vector_correlation(vectors: DataFrame, column: str) -> DataFrame:
    """Rows ``i, j, n, uncentered, pearson`` for all positions ``i < j`` of an array column.

    ``n`` counts the rows with a number at both positions, and only those are used.
    Null, NaN and infinite numbers are absent, as are the places after the end of a
    shorter array; a null array has no numbers.  ``uncentered`` is
    ``(Sxy - Sx*Sy/n) / sqrt(Sxx*Syy)``, null if all x or all y are 0; ``pearson`` is
    null if x or y has only one value.  A table without numbers gives no rows.

    The table is read twice: for the means, which keep the sums exact, and for the sums.
    A task holds about 50 bytes for each pair of positions, whatever the number of rows,
    and there are four tasks a core, so that the sums of all tasks stay small as well.
    """
    lists = vectors.select(F.col(column).cast("array<double>"))
    means = {r["place"]: r["mean"] for r in lists.mapInArrow(_totals, "place int, n double, total double")
             .groupBy("place").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean")).collect()}
    width = len(means)
    mean = np.array([means[i] or 0.0 for i in range(width)])
    blocks = [slice(a, min(a + BLOCK, width)) for a in range(0, width, BLOCK)]

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for rows in _matrices(batches, width):
            for a, left in enumerate(blocks):
                for b, right in enumerate(blocks[a:], a):
                    _merge(sums, (a, b), _pair_sums(rows[:, left], rows[:, right], mean[left], mean[right]))
        for (a, b), found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([a], pa.int32()), pa.array([b], pa.int32()),
                                              pa.array([found.tobytes()], pa.binary())], ["a", "b", "sums"])

    def add_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for a, b, found in zip(*(c.to_pylist() for c in batch.columns)):
                shape = (12, blocks[a].stop - blocks[a].start, blocks[b].stop - blocks[b].start)
                _merge(sums, (a, b), np.frombuffer(found).reshape(shape).copy())
        for (a, b), found in sums.items():
            i, j = np.mgrid[blocks[a], blocks[b]]
            once = i < j
            n, uncentered, pearson = (c[once] for c in _coefficients(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i[once], pa.int32()), pa.array(j[once], pa.int32()), pa.array(n.astype(np.int64)),
                 pa.array(uncentered, from_pandas=True), pa.array(pearson, from_pandas=True)],
                ["i", "j", "n", "uncentered", "pearson"])

    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    return (lists.coalesce(tasks).mapInArrow(add_rows, "a int, b int, sums binary")
            .repartition("a", "b").mapInArrow(add_tasks, SCHEMA))
