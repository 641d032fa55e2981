"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space. Spark's ``trim`` only
# removes the space character, so outer tabs, newlines or no-break spaces
# would survive it.
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def normalize_facility(c: Column) -> Column:
    """Lower-case, strip outer white space, then turn each ``-``, ``_`` or ``/`` into a space.

    Runs of spaces are kept, so ``Daycare (2 - 6 Years)`` becomes
    ``daycare (2   6 years)``.
    """
    return F.translate(strip_whitespace(F.lower(c)), "-_/", "   ")


def pad_zip(c: Column) -> Column:
    """Prepend zeros up to five characters; longer text is never cut.

    Plain ``lpad`` truncates text longer than the target width.
    """
    return F.lpad(c, F.greatest(F.length(c), F.lit(5)), "0")


def address_key(address: Column, city: Column, state: Column, zip_code: Column) -> Column:
    """``ADDRESS, City, ST ZIP``; a null ZIP gives empty text, a null address a null key."""
    return F.concat(address, F.lit(", "), city, F.lit(", "), state, F.lit(" "), F.coalesce(zip_code, F.lit("")))
