"""The cleaning job: raw feed records to the typed ``inspections`` table.

Order of the rules (each is a row filter or a column rewrite):

1. inspection type present, 2. id parses, 3. first delivered copy of each id,
4. names coalesced, 5. license present and non-zero, 6. facility type
present (and normalized), 7. risk present, 8. state is ``IL``, 9. city
matches a canonical town, 10. ZIP present (and parsed), then coordinates
backfilled, the date parsed, 11. closed or unlocatable results dropped, and
violation lists derived.

Only step 3 looks across rows. Because it runs before the other filters, a
record removed later takes its id with it even when a later copy would pass.
The plan is one lazy Spark plan; the only shuffles are the per-id first-copy
selection and the small lookups, which are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import classify_facility, split_violations, violation_codes
from inspectra.operators.cleaning import (
    coalesce_names,
    drop_unread_columns,
    first_records,
    license_kept,
    license_number,
    result_kept,
    stored_zip,
    with_facility_clean,
    with_inspection_date,
    zip_backfill,
)
from inspectra.operators.enrichment import backfill_coordinates, geocode_cache, with_address_key
from inspectra.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, SizedFrame, materialize_all
from inspectra.operators.matching import DEFAULT_THRESHOLD, city_map, fuzzy_standardize_cities
from inspectra.functions.numbers import to_whole_number
from inspectra.schema import FEED_FIELDS, INSPECTION_COLUMNS, INSPECTIONS_SCHEMA


def raw_records(feed: DataFrame) -> DataFrame:
    """``ingest_seq`` and the sixteen feed fields; the unread columns are dropped first."""
    return drop_unread_columns(feed).select("ingest_seq", *FEED_FIELDS)


def first_copies(raw: DataFrame) -> DataFrame:
    """Records with a type and a parsable id, first delivered copy per id, with ``id`` added."""
    return first_records(raw.filter(F.col("inspection_type").isNotNull()), to_whole_number(F.col("inspection_id")))


def clean_rows(
    first: DataFrame,
    mapping: DataFrame | SizedFrame,
    cache: DataFrame | SizedFrame | None,
    zip_fixes: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply the row rules after deduplication.

    ``first`` holds first copies (see :func:`first_copies`); ``mapping`` is
    :func:`~inspectra.operators.matching.city_map` output and ``cache`` is
    :func:`~inspectra.operators.enrichment.geocode_cache` output. The result
    keeps helper columns (``ingest_seq``, ``raw_city``, ``city_score``,
    ``raw_latitude``, ``raw_longitude``, ``address_key``, ``backfilled``).
    Lookups with more than ``max_broadcast_rows`` rows are joined by salted
    shuffle joins instead of broadcasts. Without a ``cache`` the coordinates
    are null and no address is looked up, for results that do not show them.
    """
    x = coalesce_names(first)
    x = x.filter(license_kept(F.col("license_number"))).withColumn(
        "license_number", license_number(F.col("license_number"))
    )
    x = with_facility_clean(x.filter(F.col("facility_type").isNotNull()))
    x = x.filter(F.col("risk").isNotNull())
    x = x.filter(F.col("state") == F.lit("IL"))
    x = fuzzy_standardize_cities(x, mapping, max_broadcast_rows=max_broadcast_rows)
    if zip_fixes is not None:
        x = zip_backfill(x, zip_fixes, max_broadcast_rows)
    x = x.filter(F.col("zip").isNotNull()).withColumn("zip", stored_zip(F.col("zip")))
    x = x.withColumnsRenamed({"latitude": "raw_latitude", "longitude": "raw_longitude"})
    if cache is None:
        x = x.withColumns({"latitude": F.lit(None).cast("double"), "longitude": F.lit(None).cast("double")})
    else:
        x = backfill_coordinates(with_address_key(x), cache, max_broadcast_rows)
    x = with_inspection_date(x)
    x = x.filter(result_kept(F.col("results")))
    entries = split_violations(F.col("violations"))
    x = x.withColumns(
        {
            "violations_list": entries,
            "violation_num_list": violation_codes(entries),
            "violations": F.when(F.col("violations") != "", F.col("violations")),
        }
    )
    return x.withColumn("inspection_id", F.col("id")).drop("id")


def clean_inspections_detail(
    feed: DataFrame,
    city_names: DataFrame,
    replies: DataFrame | SizedFrame | None,
    zip_fixes: DataFrame | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    with_category: bool = False,
) -> DataFrame:
    """Cleaned inspections with the helper columns of :func:`clean_rows`.

    ``with_category`` adds ``facility_category``, the keyword-rule category
    of the raw facility type (opt-in; the published table does not carry it).
    ``replies`` are raw geocoder replies, or the sized cache already reduced from them.
    """
    raw = raw_records(feed)
    # The two lookups are independent small jobs: materialize them concurrently.
    lookups = [city_map(raw, city_names, threshold)] + ([replies if isinstance(replies, SizedFrame) else geocode_cache(replies)] if replies is not None else [])
    mapping, cache = (*materialize_all(lookups), None)[:2]
    out = clean_rows(first_copies(raw), mapping, cache, zip_fixes, max_broadcast_rows)
    if with_category:
        out = out.withColumn("facility_category", classify_facility(F.col("facility_type")))
    return out


def to_table_schema(df: DataFrame) -> DataFrame:
    """The 19 table columns, in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in INSPECTIONS_SCHEMA.fields])


def clean_inspections(
    feed: DataFrame,
    city_names: DataFrame,
    replies: DataFrame | None,
    zip_fixes: DataFrame | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The typed, deduplicated, standardized and enriched ``inspections`` rows (19 columns).

    Without ``replies`` the coordinates are null.
    """
    return to_table_schema(clean_inspections_detail(feed, city_names, replies, zip_fixes, threshold))


__all__ = [
    "INSPECTION_COLUMNS",
    "clean_inspections",
    "clean_inspections_detail",
    "clean_rows",
    "first_copies",
    "raw_records",
    "to_table_schema",
]
