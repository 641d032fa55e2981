"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# More digits than the longest whole number of 64 bits has.
_TOO_MANY_DIGITS = 20


def to_whole_number(c: Column) -> Column:
    """Parse decimal text as a 64-bit whole number, truncating toward zero.

    ``'12.7'`` gives 12, ``'-0.5'`` 0, ``'1e3'`` 1000 and ``'04711'`` 4711.
    Null, empty or non-numeric text, ``'47606-1234'`` and values outside the
    64-bit range give null. Nothing is rounded: the digits before the decimal
    point are cast as they are, and an exponent moves the point by cutting the
    digits or filling them up with zeros. Every part is computed once, which keeps the
    generated code short enough to compile where several columns are parsed.
    """
    text = c.cast("string")
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    exponent = F.regexp_extract(text, r"[eE](.*)", 1).try_cast("double")
    # Past all digits of the text only the number of zeros grows, and so many are too many unless all digits are 0.
    places = F.greatest(F.least(F.length(whole) + exponent, F.length(text) + F.lit(_TOO_MANY_DIGITS)), F.lit(0)).cast("int")
    moved = F.rpad(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), places, "0")
    digits = F.when(text.rlike("[eE]"), moved).otherwise(whole)
    # The leading 0 stands for numbers without digits before the point.
    signed = F.concat(F.when(text.startswith("-"), F.lit("-0")).otherwise(F.lit("0")), digits)
    return F.when(text.rlike(_DECIMAL_NUMBER), signed.try_cast("bigint"))


def to_real_number(c: Column) -> Column:
    """Parse the same texts as :func:`to_whole_number` as doubles, keeping the fraction; others give null."""
    text = c.cast("string")
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2, percent: bool = False) -> Column:
    """``numerator / denominator``, optionally times 100, rounded half to even.

    The value is scaled by ``10**digits``, rounded to the nearest integer with
    ties to even, and scaled back: 1/8 gives 0.12 and 23/40 gives 0.57 (where
    ``round`` and ``bround`` on the unscaled value both give 0.58). A zero
    denominator gives null.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if percent:
        ratio = ratio * F.lit(100.0)
    scale = float(10**digits)
    return F.rint(ratio * F.lit(scale)) / F.lit(scale)
