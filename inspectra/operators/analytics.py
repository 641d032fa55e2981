"""Report analytics over the published inspections table.

Every function takes the (possibly filtered) table and returns a small
aggregate; grouping uses Spark's partial aggregation, so a business or ZIP
holding a large share of the rows is combined on the map side before the
shuffle. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions import classify_facility, pad_zip, rounded_ratio, strip_whitespace
from inspectra.schema import DEFAULT_OUTCOMES
from inspectra.session import cut_lineage

DEFAULT_AFTER = dt.date(2012, 1, 1)
# Where the input has this column, every row stands for so many inspections that are alike in what a report reads.
ROWS_COLUMN = "n_rows"


def inspection_count(df: DataFrame, condition: Column | None = None) -> Column:
    """An aggregate: how many inspections the rows of ``df`` stand for, of those that meet the condition, if one is given."""
    if ROWS_COLUMN not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition).cast("bigint")
    counted = F.col(ROWS_COLUMN) if condition is None else F.when(condition, F.col(ROWS_COLUMN))
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")


def filter_inspections(df: DataFrame, after: dt.date | str = DEFAULT_AFTER, zip_code: str = "All") -> DataFrame:
    """Rows dated strictly after ``after`` and, unless ``zip_code`` is ``'All'``, in that stored ZIP.

    Null dates never pass. Both filters are plain column predicates, so they
    reach the Parquet scan of a stored table.
    """
    if isinstance(after, str):
        after = dt.date.fromisoformat(after)
    out = df.filter(F.col("inspection_date") > F.lit(after))
    if zip_code != "All":
        out = out.filter(F.col("zip") == F.lit(zip_code))
    return out


def is_failure(results: Column) -> Column:
    """Result text that, trimmed and lower-cased, is ``fail``."""
    return F.lower(strip_whitespace(results)) == "fail"


def _fail_summary(df: DataFrame, key: Column, name: str) -> DataFrame:
    grouped = df.filter(key.isNotNull()).groupBy(key.alias(name))
    summary = grouped.agg(
        inspection_count(df).alias("total"),
        inspection_count(df, is_failure(F.col("results"))).alias("fail"),
    )
    return summary.withColumn("fail_rate", rounded_ratio(F.col("fail"), F.col("total"), 2))


def fail_rate_by_business(df: DataFrame) -> DataFrame:
    """``(dba_name, total, fail, fail_rate)`` per non-null business name.

    ``total`` counts every row, whatever its result; ``fail_rate`` is rounded
    half to even on the scaled value.
    """
    return _fail_summary(df, F.col("dba_name"), "dba_name")


def fail_rate_by_facility_category(df: DataFrame) -> DataFrame:
    """``(facility_category, total, fail, fail_rate)`` per category of the raw facility type."""
    return _fail_summary(df, classify_facility(F.col("facility_type")), "facility_category")


def max_group_total(summary: DataFrame) -> DataFrame:
    """One row: the greatest ``total``; null when the summary is empty."""
    return summary.agg(F.max("total").alias("max_total"))


def inspections_by_year(df: DataFrame, outcomes: Sequence[str] = DEFAULT_OUTCOMES) -> DataFrame:
    """``(year, inspections)`` for rows whose result is exactly one of ``outcomes``."""
    if not outcomes:
        return df.sparkSession.createDataFrame([], "year int, inspections bigint")
    return (
        df.filter(F.col("results").isin(list(outcomes)) & F.col("inspection_date").isNotNull())
        .groupBy(F.year("inspection_date").cast("int").alias("year"))
        .agg(inspection_count(df).alias("inspections"))
    )


def result_distribution(df: DataFrame) -> DataFrame:
    """``(result, count, percent)`` per non-null result; percent of all non-null results, unrounded.

    The grouped counts (one row per distinct result) are materialized once;
    the total is a scalar subquery over them, folded in as a constant, so
    the input is aggregated only once and no row moves to a single partition.
    """
    counts = cut_lineage(
        df.filter(F.col("results").isNotNull()).groupBy(F.col("results").alias("result")).agg(
            inspection_count(df).alias("count")
        )
    )
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("percent", F.col("count") / total * F.lit(100.0))


def top_inspection_types(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent trimmed, non-null types; ties by type text. Case is kept."""
    trimmed = strip_whitespace(F.col("inspection_type"))
    return (
        df.filter(F.col("inspection_type").isNotNull())
        .groupBy(trimmed.alias("inspection_type"))
        .agg(inspection_count(df).alias("count"))
        .orderBy(F.col("count").desc(), F.col("inspection_type").asc())
        .limit(n)
    )


def common_violations(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent violation codes, counting repeats; ties by code."""
    codes = df.select(F.explode("violation_num_list").alias("code")).filter(F.col("code").isNotNull())
    return (
        codes.groupBy("code")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("code").asc())
        .limit(n)
    )


def violation_entries(df: DataFrame) -> DataFrame:
    """One row per violation entry: ``(inspection_id, position, entry, code)``."""
    from inspectra.functions.violations import entry_code

    return df.select("inspection_id", F.posexplode("violations_list").alias("position", "entry")).select(
        "inspection_id", F.col("position").cast("int").alias("position"), "entry", entry_code(F.col("entry")).alias("code")
    )


def zip_options(df: DataFrame) -> DataFrame:
    """Distinct non-null stored ZIPs, in text order."""
    return df.select("zip").filter(F.col("zip").isNotNull()).distinct().orderBy("zip")


def zip_result_crosstab(df: DataFrame, results: Sequence[str] | None = None) -> DataFrame:
    """Counts per padded ZIP and result: one column per result, gaps as 0, plus ``total_inspections``.

    Rows without a ZIP or a result are left out. With ``results`` given, only
    those results get columns, but the total still counts every result. All
    counts come from one grouped aggregation (conditional counts rather than
    a pivot plus a separate total), so the rows are read and shuffled once.
    Without ``results`` the distinct results are listed first (a small
    aggregate) to fix the columns.
    """
    rows = df.filter(F.col("zip").isNotNull() & F.col("results").isNotNull())
    if results is None:
        results = [r["results"] for r in rows.select("results").distinct().orderBy("results").collect()]
    counts = [F.count_if(F.col("results") == F.lit(r)).cast("bigint").alias(r) for r in results]
    return rows.groupBy(pad_zip(F.col("zip")).alias("zip")).agg(
        *counts, F.count(F.lit(1)).alias("total_inspections")
    )


def zip_result_percent(crosstab: DataFrame, results: Sequence[str]) -> DataFrame:
    """Each result's share of its ZIP in percent, to one decimal, plus ``total_inspections``."""
    return crosstab.select(
        "zip",
        *[
            rounded_ratio(F.col(f"`{r}`"), F.col("total_inspections"), 1, percent=True).alias(r)
            for r in results
        ],
        "total_inspections",
    )


def zip_totals(df: DataFrame) -> DataFrame:
    """``(zip, total_inspections)`` per padded ZIP over rows with a ZIP and a result."""
    return (
        df.filter(F.col("zip").isNotNull() & F.col("results").isNotNull())
        .groupBy(pad_zip(F.col("zip")).alias("zip"))
        .agg(F.count(F.lit(1)).alias("total_inspections"))
    )


def approx_distinct_licenses_by_zip(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct licenses per padded ZIP (HyperLogLog++), over rows with ZIP and license."""
    return (
        df.filter(F.col("zip").isNotNull() & F.col("license_number").isNotNull())
        .groupBy(pad_zip(F.col("zip")).alias("zip"))
        .agg(F.approx_count_distinct("license_number", rsd=relative_error).cast("bigint").alias("licenses"))
    )


def violation_trend_by_year(df: DataFrame) -> DataFrame:
    """``(year, code, count)``: occurrences of each violation code per inspection year (repeats count)."""
    return (
        df.filter(F.col("inspection_date").isNotNull())
        .select(F.year("inspection_date").cast("int").alias("year"), F.explode("violation_num_list").alias("code"))
        .filter(F.col("code").isNotNull())
        .groupBy("year", "code")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def reinspection_lag(df: DataFrame) -> DataFrame:
    """Per failed inspection: the same license's next inspection date and the days until it.

    ``(inspection_id, license_number, inspection_date, next_inspection_date, days)``;
    the next date is the earliest inspection of the license strictly after
    the failed one (any result), null when there is none. Rows without a
    license or a date are left out.

    The "next date" is found on the distinct ``(license, date)`` pairs rather
    than on the inspections: a license has at most one pair per calendar
    day, so even a facility holding a third of all rows yields a small
    window partition. The pairs are then joined back to the failed
    inspections, with salting when they are too many to broadcast.
    """
    from inspectra.operators.joins import lookup_join
    from pyspark.sql import Window

    # The dated rows feed two branches; they are narrowed and materialized
    # once so the upstream plan is not computed twice.
    dated = cut_lineage(
        df.filter(F.col("license_number").isNotNull() & F.col("inspection_date").isNotNull()).select(
            "inspection_id", "license_number", "inspection_date", "results"
        )
    )
    days = dated.select("license_number", "inspection_date").distinct()
    following = Window.partitionBy("license_number").orderBy("inspection_date")
    nexts = days.withColumn("next_inspection_date", F.lead("inspection_date").over(following))
    failed = dated.filter(is_failure(F.col("results"))).select("inspection_id", "license_number", "inspection_date")
    joined = lookup_join(failed, nexts, ["license_number", "inspection_date"], "left", salt_from=["inspection_id"])
    return joined.select(
        "inspection_id",
        "license_number",
        "inspection_date",
        "next_inspection_date",
        F.datediff("next_inspection_date", "inspection_date").alias("days"),
    )


def failure_rate_by_zip_year(df: DataFrame) -> DataFrame:
    """``(zip, year, inspections, fail, fail_rate)`` per padded ZIP and inspection year.

    Rows without a ZIP or a date are left out; ``fail`` counts results that,
    trimmed and lower-cased, are ``fail``; the rate is rounded to two
    decimals, half to even on the scaled value.
    """
    summary = (
        df.filter(F.col("zip").isNotNull() & F.col("inspection_date").isNotNull())
        .groupBy(pad_zip(F.col("zip")).alias("zip"), F.year("inspection_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.count_if(is_failure(F.col("results"))).cast("bigint").alias("fail"),
        )
    )
    return summary.withColumn("fail_rate", rounded_ratio(F.col("fail"), F.col("inspections"), 2))


def approx_top_violation_codes(df: DataFrame, n: int = 100, tracked: int = 10_000) -> DataFrame:
    """Up to ``n`` most frequent violation codes with approximate counts, highest first.

    At most ``tracked`` codes are counted at a time, so memory does not grow with their number.
    """
    codes = df.select(F.explode("violation_num_list").alias("code"))
    top = codes.agg(F.expr(f"approx_top_k(code, {int(n)}, {int(tracked)})").alias("top")).select(F.inline("top"))
    return top.select(F.col("item").cast("int").alias("code"), F.col("count").cast("bigint").alias("count")).orderBy(F.desc("count"), "code")
