"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (``inspection_feed``,
``city_names``, ``geocode_replies``, ``zip_centroids``, ``zip_fixes``). Every
job returns a DataFrame; jobs that write (tables, landing files, quarantine,
streaming state) write below a fresh folder inside the session's shared
checkpoint folder, or below ``work`` when given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions import (
    classify_facility,
    normalize_facility,
    parse_feed_date,
    rounded_ratio,
    to_real_number,
    to_whole_number,
)
from inspectra.operators import analytics, businesses, cleaning, enrichment, graph, matching, profiling, runs
from inspectra.operators.constraints import check_constraints as check_constraints_op
from inspectra.operators.dependencies import column_dependencies as dependencies_op
from inspectra.operators.drift import daily_value_counts, value_drift
from inspectra.operators.episodes import violation_episodes as episodes_op
from inspectra.operators.history import inspection_versions as versions_op
from inspectra.operators.joins import SizedFrame, lookup_join, sized
from inspectra.operators.locations import locate_missing_inspections as locate_op
from inspectra.operators.locations import nearest_places, valid_coordinates
from inspectra.operators.outbreaks import failure_outbreaks as outbreaks_op
from inspectra.operators.ranking import rank_by_fail_rate as rank_op
from inspectra.operators.rounds import reinspection_rounds as rounds_op
from inspectra.operators.search import search_entries, write_word_index
from inspectra.operators.similar_names import similar_names, standard_names
from inspectra.plans import quality
from inspectra.plans.clean import clean_inspections as clean_op
from inspectra.plans.clean import clean_inspections_detail, first_copies, raw_records
from inspectra.plans.dashboard import dashboard_reports as dashboard_op
from inspectra.schema import DEFAULT_OUTCOMES, FEED_FIELDS, REQUIRED_FIELDS
from inspectra.session import cut_lineage, spread, work_dir
from inspectra.sources import catalog, files
from inspectra.sources.feed import DEFAULT_PAGE_SIZE, feed_stream, fetch_feed_pages as fetch_op
from inspectra.streaming.business_status import stream_business_status as stream_status_op
from inspectra.streaming.clean_append import streaming_clean_append as stream_clean_op
from inspectra.streaming.daily_results import stream_daily_results as stream_daily_op
from inspectra.streaming.ingest import resume_feed_ingest as resume_op

DEFAULT_AFTER = analytics.DEFAULT_AFTER


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed."""
    return table(spark, tables_dir, "inspection_feed")


def spread_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed for the CPU-heavy cleaning, spread when it arrives in too few splits."""
    return spread(feed(spark, tables_dir))


def _feed_options(tables_dir: str, page_size: int = DEFAULT_PAGE_SIZE, **extra) -> dict[str, str]:
    options = {"transport": "parquet", "path": f"{tables_dir.rstrip('/')}/inspection_feed.parquet", "pageSize": str(page_size)}
    options.update({k: str(v) for k, v in extra.items()})
    return options


# ---------------------------------------------------------------- cleaning


def cleaned_without_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows for results that show no coordinates: no geocoder reply is read."""
    return clean_op(spread_feed(spark, tables_dir), table(spark, tables_dir, "city_names"), None)


def clean_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table: typed, deduplicated, standardized and enriched (19 columns)."""
    return clean_op(spread_feed(spark, tables_dir), table(spark, tables_dir, "city_names"), table(spark, tables_dir, "geocode_replies"))


def _detail(spark: SparkSession, tables_dir: str, cache: SizedFrame | None = None) -> DataFrame:
    """Cleaned rows with helper columns; ``cache`` is the reduced geocoder cache, if it is at hand."""
    return clean_inspections_detail(
        spread_feed(spark, tables_dir), table(spark, tables_dir, "city_names"), cache or table(spark, tables_dir, "geocode_replies")
    )


def require_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records carrying every field the cleaning needs."""
    return cleaning.require_not_null(feed(spark, tables_dir)).select("ingest_seq", *REQUIRED_FIELDS)


def coerce_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records with a parsable id, as a whole number."""
    parsed = feed(spark, tables_dir).select("ingest_seq", to_whole_number(F.col("inspection_id")).alias("inspection_id"))
    return parsed.filter(F.col("inspection_id").isNotNull())


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivered record of each id (among records with a type and a parsable id)."""
    return first_copies(raw_records(feed(spark, tables_dir))).select(
        F.col("id").alias("inspection_id"), "ingest_seq", "results"
    )


def coalesce_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coalesce_names(feed(spark, tables_dir)).select("ingest_seq", "dba_name", "aka_name")


def clean_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_license(feed(spark, tables_dir)).select("ingest_seq", "license_number")


def filter_state(spark: SparkSession, tables_dir: str, value: str = "IL") -> DataFrame:
    return cleaning.filter_state(feed(spark, tables_dir), value).select("ingest_seq", "state")


def coerce_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_zip(feed(spark, tables_dir)).select("ingest_seq", "zip")


def exclude_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.exclude_results(feed(spark, tables_dir)).select("ingest_seq", "results")


def normalize_facility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir).select(
        "ingest_seq", "facility_type", normalize_facility(F.col("facility_type")).alias("facility_type_clean")
    )


def classify_facility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir).select(
        "ingest_seq", "facility_type", classify_facility(F.col("facility_type")).alias("facility_category")
    )


def parse_inspection_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    day = parse_feed_date(F.col("inspection_date"))
    return feed(spark, tables_dir).select("ingest_seq", day.alias("inspection_date"), F.year(day).cast("int").alias("year"))


def to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed(spark, tables_dir).select(
        "ingest_seq",
        *[to_whole_number(F.col(c)).alias(c) for c in ("inspection_id", "license_number", "zip")],
    )


def split_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_without_coordinates(spark, tables_dir).select("inspection_id", "violations_list")


def violation_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_without_coordinates(spark, tables_dir).select("inspection_id", "violation_num_list")


def violation_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.violation_entries(cleaned_without_coordinates(spark, tables_dir))


def zip_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records without a ZIP, with the ZIP their address's corrections agree on (if any)."""
    missing = feed(spark, tables_dir).filter(F.col("zip").isNull()).select("ingest_seq", "address", "zip")
    return cleaning.zip_backfill(missing, table(spark, tables_dir, "zip_fixes")).select("ingest_seq", "address", "zip")


def cleaning_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_drop_report(spread_feed(spark, tables_dir), table(spark, tables_dir, "city_names"))


def quarantine_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    target = path or work_dir(spark, "quarantine")
    return quality.quarantine_rejects(spread_feed(spark, tables_dir), table(spark, tables_dir, "city_names"), target)


# ---------------------------------------------------------------- matching


def city_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.city_similarity(feed(spark, tables_dir), table(spark, tables_dir, "city_names"))


def fuzzy_standardize_cities(spark: SparkSession, tables_dir: str, threshold: float = matching.DEFAULT_THRESHOLD) -> DataFrame:
    records = feed(spark, tables_dir).select("ingest_seq", "city")
    mapping = matching.city_map(records, table(spark, tables_dir, "city_names"), threshold)
    return matching.fuzzy_standardize_cities(records, mapping).select(
        "ingest_seq", "raw_city", "city", F.col("city_score").alias("score")
    )


def city_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.city_match_audit(feed(spark, tables_dir), table(spark, tables_dir, "city_names"))


# ---------------------------------------------------------------- enrichment


def address_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail(spark, tables_dir).select("inspection_id", "address_key")


def missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    detail = _detail(spark, tables_dir)
    return detail.filter(enrichment.coordinates_missing(detail)).select("inspection_id", "raw_latitude", "raw_longitude")


def geocode_requests(spark: SparkSession, tables_dir: str, cache: SizedFrame | None = None) -> DataFrame:
    detail = _detail(spark, tables_dir, cache)
    return enrichment.geocode_requests(detail.filter(enrichment.coordinates_missing(detail)))


def geocode_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.geocode_cache(table(spark, tables_dir, "geocode_replies"))


def geocode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    cache = sized(geocode_cache(spark, tables_dir))
    return enrichment.geocode_lookup(geocode_requests(spark, tables_dir, cache), cache.df)


def backfill_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail(spark, tables_dir).select("inspection_id", "latitude", "longitude", "backfilled")


def geocode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete rows, how many were resolved, and the distinct keys looked up and found.

    One pass over the cleaned rows: incomplete rows are grouped by address
    key (null keys form one group), the per-key groups meet the reply cache,
    and the groups fold into a single row.
    """
    replies = sized(geocode_cache(spark, tables_dir))
    detail = _detail(spark, tables_dir, replies)
    incomplete = detail.filter(enrichment.coordinates_missing(detail))
    per_key = incomplete.groupBy("address_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("resolved"),
    )
    cache = replies.df.select(
        F.col("query").alias("address_key"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("found"),
    )
    keyed = per_key.join(cache, "address_key", "left")
    has_key = F.col("address_key").isNotNull()
    return keyed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("incomplete"),
        F.coalesce(F.sum("resolved"), F.lit(0)).cast("bigint").alias("resolved"),
        F.coalesce(F.sum(F.col("n") - F.col("resolved")), F.lit(0)).cast("bigint").alias("unresolved"),
        F.count_if(has_key).cast("bigint").alias("keys"),
        F.count_if(has_key & F.coalesce(F.col("found"), F.lit(False))).cast("bigint").alias("keys_found"),
    )


def pad_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.padded_zip(cleaned_without_coordinates(spark, tables_dir))


# ---------------------------------------------------------------- report


def filter_inspections(spark: SparkSession, tables_dir: str, after: dt.date | str = DEFAULT_AFTER, zip_code: str = "All") -> DataFrame:
    return analytics.filter_inspections(clean_inspections(spark, tables_dir), after, zip_code)


def report_rows(
    spark: SparkSession, tables_dir: str, after: dt.date | str = DEFAULT_AFTER, zip_code: str = "All", inspections: str | None = None
) -> DataFrame:
    """The selected rows behind the reports.

    ``inspections`` names a published table to read instead of cleaning the
    feed again; the date and ZIP filters then reach its scan. Every report
    below passes its ``selection`` (``after``, ``zip_code``, ``inspections``) on to this.
    """
    rows = spark.table(inspections) if inspections else cleaned_without_coordinates(spark, tables_dir)
    return analytics.filter_inspections(rows, after, zip_code)


def fail_rate_by_business(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    return analytics.fail_rate_by_business(report_rows(spark, tables_dir, **selection))


def rank_by_fail_rate(spark: SparkSession, tables_dir: str, min_total: int = 5, order: str = "highest", **selection) -> DataFrame:
    return rank_op(fail_rate_by_business(spark, tables_dir, **selection), min_total, order)


def max_group_total(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    return analytics.max_group_total(fail_rate_by_business(spark, tables_dir, **selection))


def inspections_by_year(spark: SparkSession, tables_dir: str, outcomes: Sequence[str] = DEFAULT_OUTCOMES, **selection) -> DataFrame:
    return analytics.inspections_by_year(report_rows(spark, tables_dir, **selection), outcomes)


def result_distribution(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    return analytics.result_distribution(report_rows(spark, tables_dir, **selection))


def top_inspection_types(spark: SparkSession, tables_dir: str, n: int = 10, **selection) -> DataFrame:
    return analytics.top_inspection_types(report_rows(spark, tables_dir, **selection), n)


def common_violations(spark: SparkSession, tables_dir: str, n: int = 10, **selection) -> DataFrame:
    return analytics.common_violations(report_rows(spark, tables_dir, **selection), n)


def fail_rate_by_facility_category(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    return analytics.fail_rate_by_facility_category(report_rows(spark, tables_dir, **selection))


def zip_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.zip_options(cleaned_without_coordinates(spark, tables_dir))


def zip_centroid_join(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Per padded ZIP of the filtered rows: total inspections and the ZIP's centroid."""
    totals = analytics.zip_totals(report_rows(spark, tables_dir, **selection))
    return enrichment.zip_centroid_join(totals, table(spark, tables_dir, "zip_centroids")).select(
        "zip", "total_inspections", "latitude", "longitude"
    )


def approx_distinct_licenses_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_licenses_by_zip(cleaned_without_coordinates(spark, tables_dir))


def approx_top_violation_codes(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return analytics.approx_top_violation_codes(cleaned_without_coordinates(spark, tables_dir), n)


def business_license_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.business_license_components(cleaned_without_coordinates(spark, tables_dir))


# ---------------------------------------------------------------- profiling


def value_counts(spark: SparkSession, tables_dir: str, column: str = "results") -> DataFrame:
    return profiling.value_counts(clean_inspections(spark, tables_dir), column)


def distinct_values(spark: SparkSession, tables_dir: str, column: str = "results") -> DataFrame:
    return profiling.distinct_values(clean_inspections(spark, tables_dir), column)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile(clean_inspections(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_profile(feed(spark, tables_dir))


def fail_without_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.fail_without_violations(clean_inspections(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profiling.preview(raw_records(feed(spark, tables_dir)), n)


# ---------------------------------------------------------------- tables and files


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_constraints_op(clean_inspections(spark, tables_dir))


def replace_inspections_table(spark: SparkSession, tables_dir: str, name: str = "inspections", path: str | None = None) -> DataFrame:
    return catalog.replace_table(clean_inspections(spark, tables_dir), name, path or work_dir(spark, "inspections"))


def sql_filtered_inspections(
    spark: SparkSession, tables_dir: str, after: dt.date | str = DEFAULT_AFTER, zip_code: str = "All"
) -> DataFrame:
    """The report filter as parameterized SQL over the published table.

    Filter values are bound as parameters, never pasted into the text, so a
    ZIP holding quotes or SQL is only ever compared as a value.
    """
    replace_inspections_table(spark, tables_dir)
    if isinstance(after, str):
        after = dt.date.fromisoformat(after)
    if zip_code == "All":
        return spark.sql("SELECT * FROM inspections WHERE inspection_date > :after", args={"after": after})
    return spark.sql(
        "SELECT * FROM inspections WHERE inspection_date > :after AND zip = :zip", args={"after": after, "zip": zip_code}
    )


def csv_export_reload(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    target = path or work_dir(spark, "csv-export")
    files.export_inspections_csv(clean_inspections(spark, tables_dir), target)
    return files.read_inspections_csv(spark, target)


def raw_json_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw records saved as JSON lines and as JSON array files, each read back and tagged.

    The array form writes one self-contained JSON array file per partition,
    so no single task has to hold the whole feed.
    """
    base = path or work_dir(spark, "raw-json")
    raw = raw_records(feed(spark, tables_dir))
    files.write_json_lines(raw, f"{base}/lines")
    files.write_json_arrays(raw, f"{base}/array")
    lines = files.read_json(spark, f"{base}/lines").withColumn("form", F.lit("lines"))
    array = files.read_json(spark, f"{base}/array", array=True).withColumn("form", F.lit("array"))
    return lines.unionByName(array).select("form", "ingest_seq", *FEED_FIELDS)


# ---------------------------------------------------------------- ingest


def fetch_feed_pages(spark: SparkSession, tables_dir: str, page_size: int = DEFAULT_PAGE_SIZE, landing: str | None = None) -> DataFrame:
    """Every feed record, fetched page by page from the stored feed and landed as JSON lines."""
    return fetch_op(spark, landing or work_dir(spark, "landing"), **_feed_options(tables_dir, page_size))


def ingest_cap(spark: SparkSession, tables_dir: str, n: int = 1000, page_size: int = DEFAULT_PAGE_SIZE, landing: str | None = None) -> DataFrame:
    """The first ``n`` feed records exactly; nothing past the cap is fetched or landed."""
    return fetch_op(spark, landing or work_dir(spark, "landing"), **_feed_options(tables_dir, page_size, maxRecords=n))


def resume_feed_ingest(spark: SparkSession, tables_dir: str, store: str | None = None, checkpoint: str | None = None, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Drain the feed stream into the raw store, resuming from the checkpoint."""
    base = work_dir(spark, "raw-store")
    return resume_op(spark, store or f"{base}/store", checkpoint or f"{base}/checkpoint", **_feed_options(tables_dir, page_size))


def etl_refresh(spark: SparkSession, tables_dir: str, name: str = "inspections", page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Ingest every page, clean and enrich, check constraints, replace the table and read it back."""
    base = work_dir(spark, "refresh")
    raw = fetch_op(spark, f"{base}/landing", **_feed_options(tables_dir, page_size))
    cleaned = clean_op(raw, table(spark, tables_dir, "city_names"), table(spark, tables_dir, "geocode_replies"))
    return catalog.replace_table(cleaned, name, f"{base}/table")


def stream_daily_results(spark: SparkSession, tables_dir: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    base = work_dir(spark, "daily-results")
    stream = feed_stream(spark, f"{base}/checkpoint", **_feed_options(tables_dir, page_size))
    return stream_daily_op(stream, f"{base}/result", f"{base}/checkpoint")


def streaming_clean_append(spark: SparkSession, tables_dir: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    base = work_dir(spark, "clean-stream")
    stream = feed_stream(spark, f"{base}/checkpoint", **_feed_options(tables_dir, page_size))
    return stream_clean_op(
        stream,
        table(spark, tables_dir, "city_names"),
        table(spark, tables_dir, "geocode_replies"),
        f"{base}/table",
        f"{base}/ledger",
        f"{base}/checkpoint",
    )


def stream_business_status(spark: SparkSession, tables_dir: str, page_size: int = DEFAULT_PAGE_SIZE, base: str | None = None) -> DataFrame:
    """Each licensed business's latest inspection, kept current from the stream; the same ``base`` resumes after a stop."""
    base = base or work_dir(spark, "business-status")
    stream = feed_stream(spark, f"{base}/checkpoint", **_feed_options(tables_dir, page_size))
    names, replies = table(spark, tables_dir, "city_names"), table(spark, tables_dir, "geocode_replies")
    return stream_status_op(stream, names, replies, base, f"{base}/checkpoint")


# ---------------------------------------------------------------- further reports


def zip_result_map(spark: SparkSession, tables_dir: str, results: Sequence[str] = DEFAULT_OUTCOMES, **selection) -> DataFrame:
    """The table behind the ZIP map: per padded ZIP of the filtered rows, each outcome's share.

    One column per listed outcome holds its percent of the ZIP's rows with a
    result (to one decimal, half to even); ``total_inspections`` counts every
    row with a result, listed or not; the ZIP's centroid is attached and ZIPs
    without one are dropped.
    """
    crosstab = analytics.zip_result_crosstab(report_rows(spark, tables_dir, **selection), results)
    percent = analytics.zip_result_percent(crosstab, results)
    return enrichment.zip_centroid_join(percent, table(spark, tables_dir, "zip_centroids"))


def violation_trend_by_year(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Occurrences of each violation code per year among the filtered inspections."""
    return analytics.violation_trend_by_year(report_rows(spark, tables_dir, **selection))


def reinspection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each failed inspection to the same license's next inspection."""
    return analytics.reinspection_lag(cleaned_without_coordinates(spark, tables_dir))


def repeat_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses with runs of two or more consecutive failed inspections."""
    return runs.repeat_failures(cleaned_without_coordinates(spark, tables_dir))


def failure_rate_by_zip_year(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Inspections, failures and failure rate per padded ZIP and year among the filtered inspections."""
    return analytics.failure_rate_by_zip_year(report_rows(spark, tables_dir, **selection))


def license_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspections where a license's risk level changed since its previous inspection."""
    return runs.license_status_changes(cleaned_without_coordinates(spark, tables_dir))


def dashboard_reports(spark: SparkSession, tables_dir: str, after: dt.date | str = DEFAULT_AFTER, zip_code: str = "All") -> DataFrame:
    """Publish the inspections table, then answer all five reports of the page from it."""
    stored = replace_inspections_table(spark, tables_dir)
    return dashboard_op(stored, table(spark, tables_dir, "zip_centroids"), after, zip_code)


def inspection_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that the feed delivered of each inspection, with what changed."""
    return versions_op(feed(spark, tables_dir))


def violation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which violation codes occur together more often than by chance."""
    return businesses.violation_pairs(cleaned_without_coordinates(spark, tables_dir))


def failure_risk(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = businesses.DEFAULT_CUTOFF) -> DataFrame:
    """The chance of failing of every inspection from ``cutoff`` on, from the inspections before it."""
    return businesses.failure_risk(cleaned_without_coordinates(spark, tables_dir), cutoff)


def failing_neighbours(spark: SparkSession, tables_dir: str, radius: float = 500.0) -> DataFrame:
    """How many businesses near each business failed their latest inspection."""
    return businesses.failing_neighbours(clean_inspections(spark, tables_dir), radius)


def similar_business_names(spark: SparkSession, tables_dir: str, threshold: float = 80.0) -> DataFrame:
    """Pairs of business names that may be spellings of one another, with the inspections under each."""
    rows = cleaned_without_coordinates(spark, tables_dir).where("dba_name IS NOT NULL")
    totals = cut_lineage(rows.groupBy(F.col("dba_name").alias("name")).agg(F.count("*").alias("total")), "names")
    pairs = similar_names(totals, threshold)
    return pairs.join(totals.toDF("name_a", "total_a"), "name_a").join(totals.toDF("name_b", "total_b"), "name_b").select(
        "name_a", "name_b", "score", "total_a", "total_b"
    )


def rank_merged_businesses(spark: SparkSession, tables_dir: str, threshold: float = 90.0, min_total: int = 5, **selection) -> DataFrame:
    """The ranking by failure rate with similar spellings of a name counted as one business."""
    summary = cut_lineage(fail_rate_by_business(spark, tables_dir, **selection), "summary")
    standards = standard_names(summary.select(F.col("dba_name").alias("name"), "total"), threshold)
    merged = summary.join(standards.toDF("dba_name", "standard"), "dba_name").groupBy(F.col("standard").alias("dba_name")).agg(
        F.array_sort(F.collect_list("dba_name")).alias("spellings"), F.sum("total").alias("total"), F.sum("fail").alias("fail")
    )
    return rank_op(merged.withColumn("fail_rate", rounded_ratio(F.col("fail"), F.col("total"), 2)), min_total)


def locate_missing_inspections(spark: SparkSession, tables_dir: str, threshold: float = 90.0) -> DataFrame:
    """Coordinates for inspections that no saved reply resolved, from addresses that are spelt a little differently."""
    cache = sized(geocode_cache(spark, tables_dir))
    return locate_op(_detail(spark, tables_dir, cache), cache.df, threshold)


def recover_missing_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ZIP whose centroid is nearest to each feed record that has coordinates but no ZIP."""
    coordinates = [to_real_number(F.col(c)).alias(c) for c in ("latitude", "longitude")]
    records = feed(spark, tables_dir).where("zip IS NULL").select("ingest_seq", *coordinates)
    records = records.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    nearest = nearest_places(records, table(spark, tables_dir, "zip_centroids").withColumnRenamed("zip", "name"))
    return lookup_join(records, nearest, ["latitude", "longitude"], salt_from=["ingest_seq"]).select(
        "ingest_seq", F.col("name").alias("zip"), "distance_km"
    )


def feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the raw values of each day's feed records differ from those of all earlier days."""
    return value_drift(daily_value_counts(feed(spark, tables_dir), [name for name in FEED_FIELDS if name != "inspection_id"]))


BUSINESS_FACTS = ("dba_name", "license_number", "facility_type", "risk", "address", "city", "zip")


def column_dependencies(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = BUSINESS_FACTS, share: float = 0.01, path: str | None = None
) -> DataFrame:
    """Which facts about a business nearly always determine another; the inspections that break this are written to ``path``."""
    rows = cleaned_without_coordinates(spark, tables_dir).select("inspection_id", *columns)
    rules, breaking = dependencies_op(cut_lineage(rows, "facts"), columns, share)
    breaking.select("inspection_id", "determinants", "dependent", "value", "usual").write.parquet(path or work_dir(spark, "broken-rules"))
    return rules


def violation_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each violation at a business went unrepaired."""
    return episodes_op(cleaned_without_coordinates(spark, tables_dir))


def search_violations(spark: SparkSession, tables_dir: str, words: str = "droppings near sink", path: str | None = None) -> DataFrame:
    """Index all violation entries in ``path``, then find those that match a few words best."""
    index = path or work_dir(spark, "word-index")
    write_word_index(violation_entries(spark, tables_dir), index)
    return search_entries(spark, index, words)


def failure_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when failed inspections were most concentrated."""
    return outbreaks_op(cleaned_without_coordinates(spark, tables_dir), table(spark, tables_dir, "zip_centroids"))


def reinspection_rounds(spark: SparkSession, tables_dir: str, size: int = 12) -> DataFrame:
    """Rounds in which inspectors revisit every business whose latest inspection failed."""
    return rounds_op(clean_inspections(spark, tables_dir), size)
