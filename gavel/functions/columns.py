"""Column expressions shared by the batch and streaming jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field widths the raw records must have: epoch seconds as ten characters and
# ids as 36-character uuids (content not checked).
EPOCH_TEXT_LENGTH = 10
ID_LENGTH = 36

# Delimiter of the specialised-categories string and of the rendered lists.
CATEGORY_DELIMITER = "/"
LIST_SEPARATOR = ", "

# An optional sign followed by ASCII digits only. ``\z`` anchors at the very
# end: ``$`` would also accept a trailing line break.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_epoch_text(c: Column | str, length: int = EPOCH_TEXT_LENGTH) -> Column:
    """True when ``c`` is exactly ``length`` characters of digits with an optional sign.

    Null input gives false, so the expression can be used directly in a filter
    and in a CASE without a separate null test.
    """
    c = _col(c)
    return F.coalesce((F.length(c) == length) & c.rlike(_SIGNED_DIGITS), F.lit(False))


def epoch_seconds(c: Column | str) -> Column:
    """The epoch text as a 64-bit integer, sign applied, leading zeros ignored.

    Only meaningful where :func:`is_epoch_text` holds; elsewhere it is null.
    """
    c = _col(c)
    return F.when(is_epoch_text(c), c.try_cast("bigint"))


def has_length(c: Column | str, length: int = ID_LENGTH) -> Column:
    """True when ``c`` is non-null with exactly ``length`` Unicode code points."""
    c = _col(c)
    return F.coalesce(F.length(c) == length, F.lit(False))


def is_non_empty(c: Column | str) -> Column:
    """True when ``c`` is non-null with at least one character."""
    c = _col(c)
    return F.coalesce(F.length(c) > 0, F.lit(False))


def category_array(c: Column | str, delimiter: str = CATEGORY_DELIMITER) -> Column:
    """Split a category string into its distinct categories.

    Trailing delimiters are removed first; when nothing is left the result is
    an empty array. Every other piece is a category, empty or space-padded
    ones included. Case and spaces are kept as they are.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(delimiter))
    return F.when(
        F.length(stripped) > 0,
        F.array_distinct(F.split(stripped, _regex_quote(delimiter), -1)),
    ).otherwise(F.array().cast("array<string>"))


def render_list(ids: Column | str) -> Column:
    """Render an array of ids as ``[id1, id2, ...]``: unquoted and unescaped."""
    return F.concat(F.lit("["), F.array_join(_col(ids), LIST_SEPARATOR), F.lit("]"))


def list_items(rendered: Column | str) -> Column:
    """Inverse of :func:`render_list`: the ids of a rendered list as an array.

    The leading ``[`` and trailing ``]`` are dropped and the rest is split on
    ``", "``; ``[]`` gives an empty array.
    """
    rendered = _col(rendered)
    inner = F.regexp_replace(rendered, r"^\[|\]\z", "")
    return F.when(F.length(inner) > 0, F.split(inner, LIST_SEPARATOR, -1)).otherwise(
        F.array().cast("array<string>")
    )


def _regex_quote(s: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in s)
