"""Line-oriented text files: readers, writers and keyed layouts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.functions.text import trim_control


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files or folders line by line into a ``line`` column."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_skip_patterns(spark: SparkSession, files: list[str]) -> list[str]:
    """The regular expressions in small text files, one a line, in the order given.

    Empty lines are left out; spaces belong to a pattern.
    """
    texts = [spark.read.text(file, wholetext=True).collect() for file in files]
    return [line.rstrip("\r") for rows in texts for row in rows for line in row["value"].split("\n")
            if line.rstrip("\r")]


def write_lines(df: DataFrame, line: Column | str, path: str,
                partitions: int | None = None) -> None:
    """Write one text line per row, replacing the folder's contents."""
    out = df.select((F.col(line) if isinstance(line, str) else line).alias("value"))
    if partitions:
        out = out.repartition(partitions)
    out.write.mode("overwrite").text(path)


def write_key_values(df: DataFrame, path: str, key: str, value: Column | str,
                     partitions: int | None = None, sep: str = "\t") -> None:
    """Write ``key<sep>value`` lines, each part file sorted by key.

    With ``partitions`` the rows are hash-partitioned on the key into that
    many files; otherwise the current partitioning is kept.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    out = df.select(F.col(key).alias("_k"), value_col.alias("_v"))
    if partitions:
        out = out.repartition(partitions, "_k")
    (out.sortWithinPartitions("_k")
        .select(F.concat_ws(sep, "_k", "_v").alias("value"))
        .write.mode("overwrite").text(path))


def _field(fields: Column, index: int, needed: int, what: str) -> Column:
    """Field ``index`` (0-based) of a split line; too short a line fails."""
    return F.when(
        F.size(fields) < needed,
        F.raise_error(F.lit(f"line has fewer than {needed} tab-separated fields ({what})")),
    ).otherwise(F.get(fields, index))


def read_key_value_lines(lines: DataFrame, line: str = "line",
                         with_int: bool = False) -> DataFrame:
    """Parse tab-separated ``key, value[, additional]`` lines.

    Lines are split on every tab with empty fields kept and extra fields
    ignored.  Key and value lose characters up to U+0020 at both ends; the
    third field, when asked for, must be a 32-bit integer.  A line with too
    few fields or a bad integer fails the job.
    """
    fields = F.split(F.col(line), "\t", -1)
    needed = 3 if with_int else 2
    cols = [
        trim_control(_field(fields, 0, needed, "key")).alias("key"),
        trim_control(_field(fields, 1, needed, "value")).alias("value"),
    ]
    if with_int:
        raw = _field(fields, 2, needed, "additional")
        cols.append(
            F.when(raw.try_cast("int").isNull(),
                   F.raise_error(F.concat(F.lit("not a 32-bit integer: "), raw)))
            .otherwise(raw.try_cast("int")).alias("additional"))
    return lines.select(*cols)


def read_sequence_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Load stored session lists written as ``session<TAB>item<sep>item...``.

    The session id is the text before the first tab; the rest is split on
    ``sep`` in order, and an empty rest gives an empty list.
    """
    line = F.col("line")
    rest = F.substring(line, F.instr(line, "\t") + 1, F.lit(1 << 30))
    items = (F.when(rest == "", F.array().cast("array<string>"))
             .otherwise(F.split(rest, re.escape(sep), -1)))
    return read_lines(spark, path).select(
        F.substring_index(line, "\t", 1).alias("session_id"), items.alias("items"))


def lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, line``: records of text files with the byte offset of each in its file.

    Lines end at LF, CR or CRLF (one separator), and a final separator starts no further
    record.  A byte order mark belongs to the first line; a file that holds nothing else
    has no records.

    Offsets are running sums of byte lengths: within each part of a file that one task
    reads, and over the parts, of which there is one row each.  One plan serves any
    number of files.  A file without line feeds is read by one task.
    """
    meta = F.col("_metadata")
    parts = ["path", "start"]
    text = spark.read.option("lineSep", "\n").text(path).select(
        "value", meta["file_path"].alias("path"), meta["file_name"].alias("file"),
        meta["file_size"].alias("file_size"), meta["file_block_start"].alias("start"),
        F.monotonically_increasing_id().alias("row"))

    of_file = Window.partitionBy("path")
    earlier = of_file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = text.groupBy(*parts, "file_size").agg(F.sum(F.octet_length("value") + 1).alias("size"))
    # The reader drops a byte order mark, which shows in the file's size; a last line may lack its line feed.
    marked = (F.sum("size").over(of_file) - F.col("file_size")).isin(-3, -2)
    sizes = sizes.select(*parts, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                         F.when(marked, 3).otherwise(0).alias("mark"))

    pieces = F.split("value", "\r", -1)
    records = text.select(*parts, "file", "row", F.size(pieces).alias("pieces"), F.posexplode(pieces).alias("place", "line"))
    passed = F.sum(F.octet_length("line") + 1).over(
        Window.partitionBy(*parts).orderBy("row", "place").rowsBetween(Window.unboundedPreceding, -1))
    records = records.withColumn("passed", F.coalesce(passed, F.lit(0))).join(sizes, parts)
    offset = F.col("before") + F.col("passed")
    # Nothing lies between a carriage return and the line feed or end of file after it.
    inside = (F.col("place") == 0) | (F.col("place") < F.col("pieces") - 1) | (F.col("line") != "")
    return records.where(inside).select(
        "file", F.when(offset > 0, offset + F.col("mark")).otherwise(0).cast("long").alias("offset"),
        F.when((offset == 0) & (F.col("mark") > 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))
