"""Training examples from pairs of a preferred and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversations(turns: DataFrame) -> DataFrame:
    """Rows ``conv_id, turns`` from rows ``conv_id, turn, role, text``.

    ``turns`` lists ``role, text`` in order of ``turn``.  Repeated rows count
    once; different rows that share a turn number follow in order of role and text.
    """
    listed = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(F.transform(
        listed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _completion(turns: Column) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), t["role"].eqNullSafe("assistant").alias("train")))))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Rows ``pair_id, shared_turns, prompt, chosen, rejected``: one for each pair.

    ``pairs`` has ``pair_id`` and the turn lists ``chosen`` and ``rejected`` (see
    ``conversations``); other columns are ignored.  The turns that both begin
    with are rendered once, as ``prompt``.  What follows on each side is a list
    of pieces ``text, train``: a loss counts only where ``train`` is true, which
    is in the assistant's words.  Two equal conversations give empty lists, and a
    null conversation counts as one without turns.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    rows = pairs.select("pair_id", F.coalesce("chosen", none).alias("chosen"),
                        F.coalesce("rejected", none).alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    rows = rows.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(
        F.size("chosen")).cast("int"))
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")),
                         lambda t: F.concat(_head(t), _body(t)))
    return rows.select("pair_id", "shared_turns", F.array_join(prompt, "").alias("prompt"),
                       _completion(rest("chosen")).alias("chosen"),
                       _completion(rest("rejected")).alias("rejected"))
