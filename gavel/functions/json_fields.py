"""Strict parsing of one-JSON-object-per-line text with a fixed string schema.

The rule for a line: it must hold exactly one JSON object, with only JSON white
space around it. Each requested key then gives its string value, or the compact
JSON text of any other value (array, object, boolean, or a number as Spark
writes it: ``1.50`` gives ``1.5``); a missing key or JSON ``null`` gives null.
Anything else (empty or blank text, invalid JSON, trailing text after the
object, or valid JSON that is not an object) gives null for every field.

``from_json`` alone is not strict enough: it stops after the first value, so
``{"a":"x"} junk`` would parse. The text is therefore parsed as the first of two
elements of an array, whose second holds a hash of the text. Only text that is
one whole value lets the parser reach that element as the second and last; text
that closes the array early would have to hold its own hash.

Each line is parsed once. The parsed value comes out of a generator, which the
optimiser neither copies into every column nor moves behind a later filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options: reject the non-standard syntax Spark's JSON reader allows by
# default (single quotes and NaN/Infinity literals).
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

END_KEY = "_end_of_text"


def string_schema(fields: Sequence[str]) -> T.StructType:
    """A fixed all-string schema: no inference, undeclared keys ignored."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def with_json_fields(
    df: DataFrame,
    fields: Sequence[str],
    text: Column | str = "line",
    keep: Sequence[str] | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Select the ``keep`` columns (default: all but ``text``) plus the string ``fields`` parsed from ``text``.

    One row per input row; text that is not exactly one JSON object, null
    included, gives null fields. With ``flag`` a boolean column of that name
    tells whether the text was one object.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != text]
    text = F.col(text) if isinstance(text, str) else text
    text_hash = F.xxhash64(text).cast("string")
    end = F.concat(F.lit(f',{{"{END_KEY}":"'), text_hash, F.lit('"}]'))
    elements = F.from_json(
        F.concat(F.lit("["), text, end), T.ArrayType(string_schema([*fields, END_KEY])), STRICT_JSON_OPTIONS
    )
    parsed = df.select(*keep, text_hash.alias("_hash"), F.explode_outer(F.array(elements)).alias("_parsed"))
    first, last = F.get("_parsed", F.lit(0)), F.get("_parsed", F.lit(1))
    is_object = F.coalesce(
        (F.size("_parsed") == 2) & first.isNotNull() & (last.getField(END_KEY) == F.col("_hash")), F.lit(False)
    )
    flags = [is_object.alias(flag)] if flag else []
    return parsed.select(*keep, *[F.when(is_object, first.getField(f)).alias(f) for f in fields], *flags)
