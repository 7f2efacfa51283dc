"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salt_of(column: str) -> Column:
    """A number below ``SALTS``, a power of two, that depends only on the column's value.

    It can't be null, so a join on it puts no filter below ``rows``, and a lookup made from
    the same rows can share their shuffle.
    """
    return F.xxhash64(column).bitwiseAND(F.lit(SALTS - 1)).cast("int")


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                how: str = "inner") -> DataFrame:
    """Join on ``key`` (inner, or ``how="left"``) for ``rows`` with hot keys.

    Rows of one key are spread over ``SALTS`` tasks by a hash of their column
    ``spread_by``, and each lookup row is repeated once for each salt.
    """
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (rows.withColumn("_salt", salt_of(spread_by)).join(copies, [key, "_salt"], how)
            .drop("_salt"))
