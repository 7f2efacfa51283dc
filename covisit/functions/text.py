"""String expressions: id checks, tokenizers and small text transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as "blank": U+0000 through U+0020.  An id is usable
# only if it holds at least one character above that range.
_VISIBLE = r"[^\x00-\x20]"

# Separators of the whitespace tokenizer: space, tab, LF, CR and form feed.
_WORD = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_visible(c: Column | str) -> Column:
    """True when the text holds a character above U+0020 (null stays null)."""
    return _col(c).rlike(_VISIBLE)


def java_split(c: Column | str, pattern: str, separators: str | None = None) -> Column:
    """Split on a regular expression the way ``String.split(regex)`` does.

    ``separators`` lists the characters that the pattern matches, if it isn't one
    plain character.

    Trailing empty tokens are dropped, a leading empty token is kept, an
    empty input gives one empty token and an input made only of separators
    gives an empty list.  Null stays null.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(separators or pattern))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF.

    Case, accents and punctuation are kept; a null text gives null, which
    ``explode`` turns into no rows.
    """
    return F.regexp_extract_all(_col(c), F.lit(_WORD), 0)


def whitespace_split_tokens(c: Column | str) -> Column:
    """Tokens of a split on runs of ``\\s`` (space, tab, LF, VT, FF, CR).

    An empty line gives one empty token and an indented line one leading
    empty token; a line of separators only gives none.
    """
    return java_split(c, r"\s+", " \t\n\x0b\f\r")


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def before_hyphen(c: Column | str) -> Column:
    """Text before the first hyphen, or the whole text when there is none."""
    return F.substring_index(_col(c), "-", 1)


def utf8_byte_position(c: Column | str, literal: str) -> Column:
    """0-based UTF-8 byte offset of the first occurrence of ``literal``.

    Callers filter on ``contains`` first; for text without the literal the
    result is the byte length of the whole text.
    """
    return F.octet_length(F.substring_index(_col(c), literal, 1)).cast("int")


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (like ``String.trim``)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def pair_id(p1: Column | str, p2: Column | str) -> Column:
    """Document key of a pair: ``p1|p2``."""
    return F.concat_ws("|", _col(p1), _col(p2))


# The next number of a JSON text outside its strings, and all that comes before it.
_JSON_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def json_field_as_written(c: Column | str, path: str) -> Column:
    """A field of a JSON text, a number with the digits it is written with.

    ``get_json_object`` alone turns ``1.50`` into ``1.5`` and ``1e2`` into ``100.0``.
    """
    found = F.get_json_object(_col(c), path)
    quoted = F.regexp_replace(_col(c), _JSON_NUMBER, '$1"$2"')
    return F.when(found.rlike("^-?[0-9]"), F.get_json_object(quoted, path)).otherwise(found)
