"""Row-level cleaning operators over raw feed records.

Each function takes a frame of raw records (``ingest_seq`` plus the feed
fields as text) and returns a frame; none of them shuffles except
:func:`first_records`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions import normalize_facility, parse_feed_date, to_whole_number
from inspectra.schema import EXCLUDED_RESULTS, REQUIRED_FIELDS, UNREAD_FEED_COLUMNS


def drop_unread_columns(feed: DataFrame, names: Sequence[str] = UNREAD_FEED_COLUMNS) -> DataFrame:
    """Remove the point echo and region columns; absent names are ignored."""
    return feed.drop(*names)


def require_not_null(df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows where every listed column is non-null; empty text counts as present."""
    return df.na.drop(how="any", subset=list(columns))


def coerce_id(df: DataFrame, column: str = "inspection_id", output: str = "id") -> DataFrame:
    """Add the whole-number id as ``output`` and drop rows whose id does not parse."""
    return df.withColumn(output, to_whole_number(F.col(column))).filter(F.col(output).isNotNull())


def first_records(df: DataFrame, key: Column, name: str = "id", order: str = "ingest_seq") -> DataFrame:
    """Keep, for each non-null ``key``, the row with the smallest ``order`` value, and add the key as ``name``.

    The first ``order`` value per key is found by an aggregation that combines
    on the map side, so a key holding a third of all rows is reduced before
    the shuffle; the rows are then kept by a join on the unique ``order``
    column, which shuffles evenly. The key comes from that join, so it is computed
    once per row. Filters applied afterwards are pushed below
    the join, so they shrink the shuffled rows without changing which
    copy counts as first.
    """
    keyed = df.select(order, key.alias(name)).filter(F.col(name).isNotNull())
    return df.join(keyed.groupBy(name).agg(F.min(order).alias(order)), order)


def coalesce_names(df: DataFrame) -> DataFrame:
    """Set both names to the upper-cased alias, else the upper-cased registered name.

    An empty alias counts as present; names are not trimmed.
    """
    name = F.upper(F.coalesce(F.col("aka_name"), F.col("dba_name")))
    return df.withColumns({"dba_name": name, "aka_name": name})


def license_number(c: Column) -> Column:
    """The parsed license number (null when it does not parse)."""
    return to_whole_number(c)


def license_kept(raw: Column) -> Column:
    """A license passes when it is present and does not parse to zero."""
    return raw.isNotNull() & ~to_whole_number(raw).eqNullSafe(0)


def clean_license(df: DataFrame, column: str = "license_number") -> DataFrame:
    """Drop null and zero licenses and parse the rest; unparsable text stays as null."""
    return df.filter(license_kept(F.col(column))).withColumn(column, license_number(F.col(column)))


def filter_state(df: DataFrame, value: str = "IL", column: str = "state") -> DataFrame:
    """Keep rows whose state equals ``value`` exactly; nulls go."""
    return df.filter(F.col(column) == F.lit(value))


def stored_zip(raw: Column) -> Column:
    """ZIP text as the decimal text of its whole number; null when it does not parse."""
    return to_whole_number(raw).cast("string")


def coerce_zip(df: DataFrame, column: str = "zip") -> DataFrame:
    """Drop rows without a ZIP and store the rest as integer text."""
    return df.filter(F.col(column).isNotNull()).withColumn(column, stored_zip(F.col(column)))


def result_kept(c: Column, excluded: Sequence[str] = EXCLUDED_RESULTS) -> Column:
    """True unless the result is exactly one of ``excluded``; null results pass."""
    return ~F.coalesce(c.isin(list(excluded)), F.lit(False))


def exclude_results(df: DataFrame, excluded: Sequence[str] = EXCLUDED_RESULTS, column: str = "results") -> DataFrame:
    """Drop closed and unlocatable businesses, keeping rows with no result."""
    return df.filter(result_kept(F.col(column), excluded))


def with_facility_clean(df: DataFrame) -> DataFrame:
    """Add ``facility_type_clean`` from the raw facility type."""
    return df.withColumn("facility_type_clean", normalize_facility(F.col("facility_type")))


def with_inspection_date(df: DataFrame, column: str = "inspection_date") -> DataFrame:
    """Replace the raw date text by its parsed date (null when not in the feed's format)."""
    return df.withColumn(column, parse_feed_date(F.col(column)))


def zip_backfill(df: DataFrame, fixes: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Fill a null ZIP from hand-kept address corrections.

    An address whose correction rows all agree on one ZIP supplies it (exact
    address text; repeated rows count once). Other addresses leave the ZIP null.
    Run it before ZIP parsing.
    """
    from inspectra.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join

    agreed = (
        fixes.groupBy("address")
        .agg(F.min("zip").alias("_fix_zip"), F.countDistinct("zip").alias("_fix_n"))
        .filter(F.col("_fix_n") == 1)
        .select("address", "_fix_zip")
    )
    limit = DEFAULT_MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    joined = lookup_join(df, agreed, ["address"], "left", salt_from=["ingest_seq"], max_broadcast_rows=limit)
    return joined.withColumn("zip", F.coalesce(F.col("zip"), F.col("_fix_zip"))).drop("_fix_zip")
