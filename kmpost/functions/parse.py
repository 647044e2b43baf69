"""Strict parsing of request parameters and mileage tags.

Spark's casts accept more than a request parameter or a map tag may contain (``nan``,
``inf``, other whitespace), so every parse checks a pattern first and only then casts.
Patterns are anchored with ``\\A`` and ``\\z`` because ``$`` also matches before a final
newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer parameter: optional spaces, optional sign, ASCII digits, optional spaces.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
# A float parameter: optional spaces, sign, digits with optional fraction or a leading
# point, optional exponent, optional spaces.
FLOAT_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DECIMAL_PLACES = 18
LONG_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{2}"
# A mileage piece: optional minus, digits, a point, digits, nothing else.
MILEAGE_TEXT = r"\A-?[0-9]+\.[0-9]+\z"


def is_integer_text(col: Column) -> Column:
    return F.coalesce(col.rlike(INTEGER_TEXT), F.lit(False))


def integer_value(col: Column) -> Column:
    """Value of an integer text as a long; texts beyond the long range saturate to ±2^63-1.

    Saturation keeps the comparisons against the limit bounds right for any length.
    """
    trimmed = F.trim(col)
    value = trimmed.try_cast("bigint")
    huge = F.when(trimmed.startswith("-"), F.lit(-(2 ** 63 - 1))).otherwise(F.lit(2 ** 63 - 1))
    return F.when(is_integer_text(col), F.coalesce(value, huge))


def is_float_text(col: Column) -> Column:
    return F.coalesce(col.rlike(FLOAT_TEXT), F.lit(False))


def float_value(col: Column) -> Column:
    return F.when(is_float_text(col), F.trim(col).try_cast("double"))


def without_exponent(col: Column) -> Column:
    """A float text written with its decimal point where the exponent puts it; nothing is rounded.

    Texts with exponents of three digits or more give null: they are beyond any decimal.
    """
    text = F.trim(col)
    part = lambda number: F.regexp_extract(text, r"\A([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\z", number)
    whole, fraction, exponent = part(2), part(3), F.coalesce(part(4).try_cast("int"), F.lit(0))
    right, left = F.greatest(exponent, F.lit(0)), F.greatest(-exponent, F.lit(0))
    whole, fraction = F.concat(F.repeat(F.lit("0"), left), whole), F.concat(fraction, F.repeat(F.lit("0"), right))
    digits, point = F.concat(whole, fraction), F.char_length(whole) + exponent
    moved = F.concat(part(1), F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.char_length(digits)))
    return F.when(col.rlike(LONG_EXPONENT), F.lit(None)).when(text.rlike("[eE]"), moved).otherwise(text)


def decimal_value(col: Column) -> Column:
    """Decimal value of a float text, cut after 18 places; null when it does not fit DECIMAL(37,18)."""
    cut = F.regexp_replace(without_exponent(col), rf"(\.[0-9]{{{DECIMAL_PLACES}}})[0-9]+\z", "$1")
    # One digit less than the widest decimal leaves room for exact sums.
    return F.when(is_float_text(col), cut.try_cast(f"decimal(37,{DECIMAL_PLACES})"))


def decimal_rest(col: Column) -> Column:
    """What ``decimal_value`` cuts off, as a double with the sign of the text."""
    rest = F.regexp_extract(without_exponent(col), rf"\.[0-9]{{{DECIMAL_PLACES}}}([0-9]+)\z", 1)
    value = F.when(rest == "", F.lit(0.0)).otherwise(F.concat(F.lit("0." + "0" * DECIMAL_PLACES), rest).try_cast("double"))
    return F.when(F.trim(col).startswith("-"), -value).otherwise(value)


def is_mileage_text(col: Column) -> Column:
    return F.coalesce(col.rlike(MILEAGE_TEXT), F.lit(False))
