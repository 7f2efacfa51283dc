"""Number formatting."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def java_double_text(v: float) -> str:
    """Shortest round-trip text of a double, laid out as Java prints doubles.

    Plain decimal with at least one fractional digit for 1e-3 <= |v| < 1e7,
    otherwise ``d.dddE<exp>``; zero as ``0.0`` or ``-0.0``.
    """
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    a = abs(v)
    # Python's repr is the shortest text that reads back as the same double;
    # take its significant digits and the place of the decimal point.
    text = repr(a)
    if "e" in text:
        mantissa, exponent = text.split("e")
        whole, _, frac = mantissa.partition(".")
        digits = whole + frac
        point = int(exponent) + len(whole)
    else:
        whole, _, frac = text.partition(".")
        if whole != "0":
            digits = whole + frac
            point = len(whole)
        else:
            zeros = len(frac) - len(frac.lstrip("0"))
            digits = frac[zeros:]
            point = -zeros
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= a < 1e7:
        if point <= 0:
            body = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            body = digits + "0" * (point - len(digits)) + ".0"
        else:
            body = digits[:point] + "." + digits[point:]
        return sign + body
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


@pandas_udf(StringType())
def shortest_double_text(values: pd.Series) -> pd.Series:
    """Format a double column with ``java_double_text``; null stays null.

    Spark's own cast prints some doubles with more digits than needed
    (1e23 as ``9.999999999999999E22``), so stored text would not be the
    shortest form.  Arrow batches keep this cheap.
    """
    return values.map(lambda v: None if pd.isna(v) else java_double_text(float(v)))
