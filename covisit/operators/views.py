"""Validation, lookup and paging of view rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.text import has_visible


def valid_views(views: DataFrame, session: str = "session_id", item: str = "sku",
                time: str | None = "time") -> DataFrame:
    """Views usable by the similarity jobs.

    Keeps rows whose session, item and (when given) time are non-null and
    whose session and item each hold a character above U+0020.  Values are
    not trimmed, re-cased or unquoted; the time text is not parsed.  The item
    column is renamed ``item``.
    """
    cond = (F.col(session).isNotNull() & F.col(item).isNotNull()
            & has_visible(session) & has_visible(item))
    if time is not None:
        cond = cond & F.col(time).isNotNull()
    out = views.where(cond)
    return out.withColumnRenamed(item, "item") if item != "item" else out


def drop_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null, empty or whitespace only.

    Kept values are not trimmed.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(has_visible(c), F.lit(False))
    return df.where(cond)


def session_lookup(views: DataFrame, sessions: DataFrame,
                   session: str = "session_id") -> DataFrame:
    """All view rows of the given sessions (exact, case-sensitive match).

    ``sessions`` is a table of ids; it is deduplicated and joined as a
    left-semi join, so each view appears as often as it occurs.  Adaptive
    execution broadcasts the id set when it turns out small and splits a hot
    session's partition otherwise.
    """
    ids = sessions.select(F.col(session).alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    return views.join(ids, views[session] == ids["_sid"], "left_semi")


def scan(df: DataFrame, where: Column | None = None, fields: Sequence[str] | None = None,
         sort: Sequence[Column | str] | None = None, skip: int = 0,
         limit: int = 0) -> DataFrame:
    """Filtered, projected, sorted and paged read; 0 means no skip or no limit.

    Skip applies before limit.  Spark pushes the filter and projection into
    the scan and turns sort + offset + limit into a bounded top-N.
    """
    out = df.where(where) if where is not None else df
    if sort:
        out = out.orderBy(*sort)
    if skip:
        out = out.offset(skip)
    if limit:
        out = out.limit(limit)
    return out.select(*fields) if fields else out
