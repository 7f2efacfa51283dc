"""Purchase lines: parsing, variant roll-up and bought-together pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covisit.functions.text import before_hyphen, has_visible, java_split, strip_quotes
from covisit.operators.ordering import with_neighbours
from covisit.operators.sessions import adjacent_token_pairs


def parse_basket_lines(lines: DataFrame, line: str = "line",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse ``"<basket>","<tok>,<tok>,..."`` lines, quoted or not.

    Lines without a character above U+0020 give no row.  Every double quote
    is removed, the line is split on every comma with trailing empty tokens
    dropped; the first token is the basket id and the rest, in order, the
    items.  Nothing is trimmed or re-cased; empty tokens inside stay.
    """
    tokens = java_split(strip_quotes(line), ",")
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return lines.where(has_visible(line)).select(
        *keep, F.get(tokens, 0).alias("basket_id"), F.slice(tokens, 2, n).alias("items"))


def product_of(token: Column) -> Column:
    """Product code of a ``<sku>-<variant>`` token: the text before the first
    hyphen with double quotes removed."""
    return strip_quotes(before_hyphen(token))


def normalize_baskets(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Replace each token by its product (the text before the first hyphen).

    Order, repeats, empty tokens, spaces and case are kept.
    """
    cols = [c for c in baskets.columns if c != items]
    return baskets.select(*cols, F.transform(items, before_hyphen).alias("products"))


def purchase_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Bought-together counts: neighbouring tokens of different products.

    Each raw line stands alone (the basket id is ignored and repeated lines
    count again).  The line is split on every comma, trailing empty tokens
    dropped; token 0 is the id.  A neighbouring pair counts when both raw
    tokens hold a character above U+0020 and their products differ; a blank
    token breaks the chain.  Pairs are built inside each row with
    higher-order functions and counted with map-side partial aggregation.
    """
    tokens = java_split(line, ",")
    pairs = F.filter(
        adjacent_token_pairs(tokens, 1),
        lambda p: has_visible(p["a"]) & has_visible(p["b"])
        & (product_of(p["a"]) != product_of(p["b"])))
    steps = lines.select(F.explode(pairs).alias("p"))
    return steps.groupBy(product_of(F.col("p.a")).alias("p1"),
                         product_of(F.col("p.b")).alias("p2")).agg(
        F.count(F.lit(1)).alias("n"))


def neighbour_pair_counts(rows: DataFrame, group: str, order: list[Column | str],
                          item: Column | str) -> DataFrame:
    """Directed counts of neighbouring items within ordered groups.

    A null item breaks the chain; equal neighbours make no pair.  Used for
    order lines, where a group is an order and the order is line number
    (ascending, nulls first).  Neighbours are found through global
    positions, so one huge group does not land on one task.
    """
    item_col = F.col(item) if isinstance(item, str) else item
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    keyed = rows.select(F.col(group).alias("_g"), item_col.alias("a"),
                        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    steps = with_neighbours(keyed, ["_g"], [F.col(f"_o{i}").asc_nulls_first()
                                            for i in range(len(order_cols))], ["a"])
    steps = steps.where(F.col("a").isNotNull() & F.col("next_a").isNotNull()
                        & (F.col("a") != F.col("next_a")))
    return steps.groupBy(F.col("a").alias("p1"), F.col("next_a").alias("p2")).agg(
        F.count(F.lit(1)).alias("n"))


def top_by_count(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ``p2`` per ``p1``; ties go to the smaller p2."""
    w = Window.partitionBy("p1").orderBy(F.col("n").desc(), F.col("p2").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def split_pair_key(docs: DataFrame, id_col: str = "_id", value: str = "value") -> DataFrame:
    """Reshape ``{_id: "p1|p2", value: n}`` documents into ``_id, p1, p2, count``.

    ``p1`` is the text before the first pipe, ``p2`` the text after it up to
    the next pipe or the end; ``count`` is the value as decimal text.
    """
    return docs.select(
        id_col,
        F.split_part(F.col(id_col), F.lit("|"), F.lit(1)).alias("p1"),
        F.split_part(F.col(id_col), F.lit("|"), F.lit(2)).alias("p2"),
        F.col(value).cast("string").alias("count"))
