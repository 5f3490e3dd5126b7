"""Number parsing for raw log fields, with the JVM number grammar.

Spark's own casts are looser than the JVM parsers that wrote the original
logs: ``try_cast`` to int accepts ``' 12'`` and to double accepts ``nan`` and
``inf``. These expressions first check the text against the JVM grammar and
only then cast, so a field the JVM would reject becomes NULL (and ingestion
turns it into 0). The ingest projection states the same rules as SQL text
built from the same patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole(pattern: str) -> str:
    """``pattern`` for the whole text. ``$`` would also match before a final line break."""
    return f"(?s)^({pattern})(?!.)"


# An int field: optional sign, then ASCII digits only; out-of-range values fail.
INT_TEXT = r"[+-]?[0-9]+"
INT_PATTERN = whole(INT_TEXT)

# A hexadecimal double needs a binary exponent: 0x1.8p3 is 1.5 * 2^3.
HEX_TEXT = r"0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP][+-]?[0-9]+"

# A double field after trimming code points up to U+0020: optional sign, then
# NaN, Infinity, or a decimal with optional exponent and an optional f/d suffix.
DOUBLE_TEXT = rf"[+-]?(NaN|Infinity|(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|{HEX_TEXT})[fFdD]?)"
DOUBLE_PATTERN = whole(DOUBLE_TEXT)

# Leading and trailing characters the JVM trims before reading a double.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def parse_int(text: Column) -> Column:
    """The int value of a field, or NULL when the JVM would reject it."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def hex_double(text: Column) -> Column:
    """The value of a hexadecimal double such as ``0x1.8p3``, NULL for any other text.

    Up to 15 digits count; further ones only add to the exponent, as they are beyond a double's precision.
    """
    trimmed = F.regexp_replace(text, EDGE_CONTROL, "")
    digits = F.regexp_replace(trimmed, "^[+-]?0[xX]|[pP].*$", "")
    fraction = F.length(digits) - F.length(F.substring_index(digits, ".", 1)) - F.when(F.contains(digits, F.lit(".")), 1).otherwise(0)
    value = F.regexp_replace(digits, "^[0.]+|[.]", "")
    power = (F.regexp_extract(trimmed, "[pP]([+-]?[0-9]+)", 1).try_cast("double") - 4 * fraction
             + 4 * F.greatest(F.length(value) - 15, F.lit(0)))
    # raised in two steps, so that neither alone leaves the range of doubles
    half = F.floor(power / 2)
    size = F.coalesce(F.conv(F.substring(value, 1, 15), 16, 10).try_cast("double"), F.lit(0.0)) * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), power - half)
    return F.when(trimmed.rlike(whole(f"[+-]?{HEX_TEXT}[fFdD]?")), F.when(trimmed.startswith("-"), -size).otherwise(size))


def parse_double(text: Column) -> Column:
    """The double value of a field, or NULL when the JVM would reject it."""
    trimmed = F.regexp_replace(text, EDGE_CONTROL, "")
    unsuffixed = F.regexp_replace(trimmed, "[fFdD]$", "")
    return F.when(trimmed.rlike(DOUBLE_PATTERN), F.coalesce(unsuffixed.try_cast("double"), hex_double(text)))
