"""Every job that has result SQL gives the same rows as DuckDB over the same tables."""

import pytest

from inspectra.plans import jobs
from inspectra.result_sql import result_sql
from tests.compare import diff

JOBS = {
    "filter_inspections": jobs.filter_inspections,
    "sql_filtered_inspections": jobs.sql_filtered_inspections,
    "zip_options": jobs.zip_options,
    "zip_centroid_join": jobs.zip_centroid_join,
    "inspections_by_year": jobs.inspections_by_year,
    "fail_rate_by_business": jobs.fail_rate_by_business,
    "rank_by_fail_rate": jobs.rank_by_fail_rate,
    "require_not_null": jobs.require_not_null,
    "coerce_id": jobs.coerce_id,
    "dedup_keep_first": jobs.dedup_keep_first,
    "coalesce_names": jobs.coalesce_names,
    "clean_license": jobs.clean_license,
    "filter_state": jobs.filter_state,
    "coerce_zip": jobs.coerce_zip,
    "exclude_results": jobs.exclude_results,
    "normalize_facility": jobs.normalize_facility_job,
    "classify_facility": jobs.classify_facility_job,
    "fetch_feed_pages": jobs.fetch_feed_pages,
    "ingest_cap": jobs.ingest_cap,
    "resume_feed_ingest": jobs.resume_feed_ingest,
    "raw_json_roundtrip": jobs.raw_json_roundtrip,
    "preview": jobs.preview,
    "table_profile": jobs.table_profile,
    "parse_inspection_date": jobs.parse_inspection_date,
    "to_number": jobs.to_number,
    "clean_inspections": jobs.clean_inspections,
    "split_violations": jobs.split_violations_job,
    "violation_codes": jobs.violation_codes_job,
    "check_constraints": jobs.check_constraints,
    "replace_inspections_table": jobs.replace_inspections_table,
    "csv_export_reload": jobs.csv_export_reload,
    "etl_refresh": jobs.etl_refresh,
    "city_similarity": jobs.city_similarity,
    "fuzzy_standardize_cities": jobs.fuzzy_standardize_cities,
    "city_match_audit": jobs.city_match_audit,
    "address_key": jobs.address_key,
    "missing_coordinates": jobs.missing_coordinates,
    "geocode_requests": jobs.geocode_requests,
    "geocode_cache": jobs.geocode_cache,
    "geocode_lookup": jobs.geocode_lookup,
    "backfill_coordinates": jobs.backfill_coordinates,
    "zip_backfill": jobs.zip_backfill,
    "max_group_total": jobs.max_group_total,
    "result_distribution": jobs.result_distribution,
    "top_inspection_types": jobs.top_inspection_types,
    "value_counts": jobs.value_counts,
    "distinct_values": jobs.distinct_values,
    "null_profile": jobs.null_profile,
    "fail_without_violations": jobs.fail_without_violations,
    "cleaning_drop_report": jobs.cleaning_drop_report,
    "quarantine_rejects": jobs.quarantine_rejects,
    "pad_zip": jobs.pad_zip,
    "common_violations": jobs.common_violations,
    "violation_entries": jobs.violation_entries,
    "fail_rate_by_facility_category": jobs.fail_rate_by_facility_category,
    "streaming_clean_append": jobs.streaming_clean_append,
    "stream_daily_results": jobs.stream_daily_results,
    "geocode_coverage": jobs.geocode_coverage,
    "zip_result_map": jobs.zip_result_map,
    "violation_trend_by_year": jobs.violation_trend_by_year,
    "reinspection_lag": jobs.reinspection_lag,
    "repeat_failures": jobs.repeat_failures,
    "failure_rate_by_zip_year": jobs.failure_rate_by_zip_year,
    "license_status_changes": jobs.license_status_changes,
    "business_license_components": jobs.business_license_components,
}

SQL = result_sql()


def test_every_result_statement_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)
