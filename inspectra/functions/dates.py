"""Inspection date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's timestamp text: two-digit fields, a valid clock time, and one to
# six fraction digits, with nothing before or after.
_FEED_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,6}\z"


def parse_feed_date(c: Column) -> Column:
    """The calendar date of a feed timestamp such as ``2020-01-02T00:00:00.000``.

    Anything else (null, empty, an impossible date such as February 30, a bare
    date, a trailing ``Z``, other layouts) gives null. The time of day is
    dropped without any time-zone shift.
    """
    return F.when(
        c.rlike(_FEED_TIMESTAMP),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )
