"""Small-table jobs: number sorting, keyed layouts, tag similarity, correlation."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.functions.text import java_split, trim_control
from covisit.operators.ordering import with_position


def sort_with_tiebreak(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global sort by ``keys``; rows with equal keys come in no set order.

    A unique row id is added as the last sort key so the range partitioner
    can split a key that repeats on a large share of the rows.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    return tied.orderBy(*keys, "_tie").drop("_tie")


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strict_double(token: Column) -> Column:
    """Parse a decimal number; anything else, also ``NaN`` or ``12d``, fails the job."""
    number = trim_control(token)
    parsed = F.when(number.rlike(_DECIMAL), number.try_cast("double"))
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("not a number: "), token))
                  ).otherwise(parsed)


def numbers_of(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every comma-separated number of every line as a ``value`` row.

    Trailing empty tokens are dropped; a token that is not a number fails
    the job (nothing is written).
    """
    return lines.select(F.explode(java_split(line, ",")).alias("_tok")).select(
        _strict_double(F.col("_tok")).alias("value"))


def sort_numbers(lines: DataFrame, line: str = "line") -> DataFrame:
    """All numbers in ascending order with their 1-based ``position``."""
    return with_position(numbers_of(lines, line), [F.col("value").asc()]).select(
        "position", "value")


def square_keys(lines: DataFrame, line: str = "line") -> DataFrame:
    """Two chained maps: parse ``int<TAB>text``, then square the key.

    The square is computed in 64 bits (50000 gives 2500000000).  A missing
    value becomes the empty string.  Rows are sorted by key.
    """
    fields = F.split(F.col(line), "\t", -1)
    raw_key = F.get(fields, 0)
    key = F.when(raw_key.try_cast("bigint").isNull(),
                 F.raise_error(F.concat(F.lit("not an integer key: "), raw_key))
                 ).otherwise(raw_key.try_cast("bigint"))
    parsed = lines.select(key.alias("k"), F.coalesce(F.get(fields, 1), F.lit("")).alias("value"))
    squared = parsed.select((F.col("k") * F.col("k")).alias("key"), "value")
    return sort_with_tiebreak(squared, ["key"])


def tagged_union(inputs: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of keyed layouts, each row tagged with its source, by key.

    Inputs have ``key, value`` and optionally ``additional``; missing
    columns are null.  Not a join: duplicates stay.
    """
    parts = [df.withColumn("source", F.lit(tag)) for tag, df in inputs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    if "additional" not in out.columns:
        out = out.withColumn("additional", F.lit(None).cast("int"))
    return sort_with_tiebreak(out.select("key", "source", "value", "additional"), ["key"])


def tag_set(text: Column | str) -> Column:
    """Distinct comma-separated tokens, untrimmed; null text is the empty set."""
    tokens = java_split(text, ",")
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def record_similarity(records: DataFrame, pairs: DataFrame, record_id: str, text: str,
                      left: str = "sku_a", right: str = "sku_b",
                      pair_id: str = "pair_id") -> DataFrame:
    """Jaccard similarity of the token sets of candidate record pairs.

    Each pair whose two ids both match a record gives one row (repeated
    pairs repeat).  Records are tokenized once and joined to the pairs on
    each side; ``jaccard`` is null when both sets are empty.
    """
    sets = records.select(F.col(record_id).alias("_rid"), tag_set(text).alias("_set"))
    a = sets.select(F.col("_rid").alias(left), F.col("_set").alias("_sa"))
    b = sets.select(F.col("_rid").alias(right), F.col("_set").alias("_sb"))
    joined = pairs.select(pair_id, left, right).join(a, left).join(b, right)
    n_common = F.size(F.array_intersect("_sa", "_sb"))
    n_union = F.size(F.array_union("_sa", "_sb"))
    return joined.select(
        pair_id, left, right, n_common.alias("n_common"), n_union.alias("n_union"),
        F.try_divide(n_common.cast("double"), F.nullif(n_union, F.lit(0))).alias("jaccard"))


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlation of every column pair ``i < j`` in one pass over the table.

    ``uncentered`` is ``(Sxy - Sx*Sy/n) / sqrt(Sxx*Syy)`` and ``pearson`` the
    usual centred coefficient; both use only rows where the two columns are
    non-null, and a zero denominator or ``n = 0`` gives null.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    for i, j in pairs:
        both = F.col(cols[i]).isNotNull() & F.col(cols[j]).isNotNull()
        x = F.when(both, F.col(cols[i]).cast("double"))
        y = F.when(both, F.col(cols[j]).cast("double"))
        tag = f"{i}_{j}"
        aggs += [
            F.count(x).alias(f"n_{tag}"), F.sum(x).alias(f"sx_{tag}"), F.sum(y).alias(f"sy_{tag}"),
            F.sum(x * x).alias(f"sxx_{tag}"), F.sum(y * y).alias(f"syy_{tag}"),
            F.sum(x * y).alias(f"sxy_{tag}"), F.regr_sxx(y, x).alias(f"vx_{tag}"),
            F.regr_syy(y, x).alias(f"vy_{tag}"), F.regr_sxy(y, x).alias(f"vxy_{tag}"),
        ]
    sums = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        tag = f"{i}_{j}"
        n, sx, sy = F.col(f"n_{tag}"), F.col(f"sx_{tag}"), F.col(f"sy_{tag}")
        sxx, syy, sxy = F.col(f"sxx_{tag}"), F.col(f"syy_{tag}"), F.col(f"sxy_{tag}")
        cov = sxy - sx * sy / n
        unc_den = F.sqrt(sxx * syy)
        pear_den = F.sqrt(F.col(f"vx_{tag}")) * F.sqrt(F.col(f"vy_{tag}"))
        pearson = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"vxy_{tag}") / pear_den))
        rows.append(F.struct(
            F.lit(i).alias("i"), F.lit(j).alias("j"), n.cast("bigint").alias("n"),
            F.when((n > 0) & (unc_den != 0), cov / unc_den).alias("uncentered"),
            F.when((n > 0) & (pear_den != 0), pearson).alias("pearson")))
    return sums.select(F.inline(F.array(*rows)))
