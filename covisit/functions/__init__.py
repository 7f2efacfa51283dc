"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.  The one exception,
``shortest_double_text``, is an Arrow-batched pandas UDF.
"""

from covisit.functions.text import (
    has_visible,
    java_split,
    whitespace_tokens,
    whitespace_split_tokens,
    strip_quotes,
    before_hyphen,
    utf8_byte_position,
    trim_control,
    pair_id,
)
from covisit.functions.times import parse_iso_utc, parse_iso_wall_clock
from covisit.functions.numbers import shortest_double_text

__all__ = [
    "has_visible",
    "java_split",
    "whitespace_tokens",
    "whitespace_split_tokens",
    "strip_quotes",
    "before_hyphen",
    "utf8_byte_position",
    "trim_control",
    "pair_id",
    "parse_iso_utc",
    "parse_iso_wall_clock",
    "shortest_double_text",
]
