"""Violation text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entries are joined by space, pipe, space. ``split`` takes a regular
# expression, so the pipe is escaped; a bare ``|`` inside a comment does not split.
VIOLATION_SEPARATOR_PATTERN = r" \| "


def split_violations(c: Column) -> Column:
    """Split violation text into entries; null or empty text gives ``['']``."""
    return F.split(F.coalesce(c, F.lit("")), VIOLATION_SEPARATOR_PATTERN, -1)


def entry_code(entry: Column) -> Column:
    """The run of ASCII digits that starts an entry, as an int.

    Null when the entry does not start with a digit or the number overflows.
    """
    return F.when(
        entry.rlike("^[0-9]"),
        F.regexp_extract(entry, "^[0-9]+", 0).try_cast("int"),
    )


def violation_codes(entries: Column) -> Column:
    """Leading codes of the entries that start with a digit, in order, repeats kept."""
    return F.transform(F.filter(entries, lambda e: e.rlike("^[0-9]")), entry_code)
