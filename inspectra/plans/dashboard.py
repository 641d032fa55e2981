"""The whole report page from the stored inspections table, as one long result."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import pad_zip, rounded_ratio
from inspectra.operators import analytics
from inspectra.operators.enrichment import zip_centroid_join
from inspectra.operators.ranking import rank_by_fail_rate
from inspectra.session import cut_lineage


def _measures(report: str, rows: DataFrame, item: str, names: Sequence[str]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in names])
    return rows.select(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"), F.inline(values))


def zip_shares(rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """The ZIP map in long form: per padded ZIP its total, its centroid and each result's percent.

    Every result found in any ZIP with a centroid is listed for each of them, 0 where it is absent.
    """
    with_result = rows.filter(F.col("zip").isNotNull() & F.col("results").isNotNull())
    counts = with_result.groupBy(pad_zip(F.col("zip")).alias("zip"), "results").agg(analytics.inspection_count(rows).alias("n"))
    counts = cut_lineage(zip_centroid_join(counts, centroids), "zip-results")
    per_zip = counts.groupBy("zip", "latitude", "longitude").agg(
        F.sum("n").alias("total_inspections"), F.map_from_entries(F.collect_list(F.struct("results", "n"))).alias("by_result")
    )
    per_zip = per_zip.withColumn("listed", counts.select(F.collect_set("results")).scalar())
    shares = per_zip.select("zip", "total_inspections", "by_result", F.explode("listed").alias("result")).select(
        F.lit("map").alias("report"),
        F.col("zip").alias("item"),
        F.concat(F.lit("percent "), "result").alias("measure"),
        rounded_ratio(F.coalesce(F.try_element_at("by_result", "result"), F.lit(0)), F.col("total_inspections"), 1, percent=True).alias("value"),
    )
    return _measures("map", per_zip, "zip", ["total_inspections", "latitude", "longitude"]).unionByName(shares)


def report_page(rows_of: Callable[[str], DataFrame], centroids: DataFrame) -> DataFrame:
    """All five reports as ``(report, item, measure, value)``; ``rows_of`` gives the inspections behind each, by its name."""
    ranking = rank_by_fail_rate(analytics.fail_rate_by_business(rows_of("business")))
    reports = [
        _measures("year", analytics.inspections_by_year(rows_of("year")), "year", ["inspections"]),
        _measures("business", ranking, "dba_name", ["total", "fail", "fail_rate", "rank"]),
        _measures("result", analytics.result_distribution(rows_of("result")), "result", ["count", "percent"]),
        _measures("type", analytics.top_inspection_types(rows_of("type")), "inspection_type", ["count"]),
        zip_shares(rows_of("map"), centroids),
    ]
    page = reports[0]
    for report in reports[1:]:
        page = page.unionByName(report)
    return page


def dashboard_reports(
    inspections: DataFrame, centroids: DataFrame, after: dt.date | str = analytics.DEFAULT_AFTER, zip_code: str = "All"
) -> DataFrame:
    """All five reports over the rows that the date and ZIP choice selects: ``(report, item, measure, value)``.

    ``year``, ``business``, ``result``, ``type`` and ``map`` hold the
    inspections per year, the failure ranking, the result shares, the most
    frequent types and the ZIP map. Both choices are plain predicates on
    the stored table, so every report's scan skips the files and row groups
    outside them. An empty selection gives no rows.
    """
    rows = analytics.filter_inspections(inspections, after, zip_code)
    return report_page(lambda report: rows, centroids)
