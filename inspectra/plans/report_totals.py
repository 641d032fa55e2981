"""Report totals that every merged slice of the feed adds to, and what a slice changed on the report page.

All figures of the page come from counts that can be added up: inspections by business and result, by year
and result, and so on. Each slice stores its own counts under its epoch. The page before and
after a slice is then worked out from stored counts alone, without reading old inspections again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators.analytics import DEFAULT_AFTER, ROWS_COLUMN, filter_inspections
from inspectra.plans.dashboard import report_page
from inspectra.plans.merge import path_exists, read_published
from inspectra.session import cut_lineage

# What each report reads of an inspection. Of the date only the year counts.
REPORT_COLUMNS = {
    "year": ("inspection_date", "results"),
    "business": ("dba_name", "results"),
    "result": ("results",),
    "type": ("inspection_type",),
    "map": ("zip", "results"),
}
COLUMNS = ["inspection_date", "dba_name", "results", "inspection_type", "zip"]
_TOTALS_DDL = f"report string, inspection_date date, dba_name string, results string, inspection_type string, zip string, {ROWS_COLUMN} bigint, epoch bigint"
# Differences below this share of a value come from rounding, not from the data.
SAME_SHARE = 1e-9


def report_totals(inspections: DataFrame) -> DataFrame:
    """Inspections counted for each report by what it reads, in one pass."""
    rows = inspections.select(F.trunc("inspection_date", "year").alias("inspection_date"), *COLUMNS[1:])
    counts = rows.groupingSets(list(REPORT_COLUMNS.values()), *COLUMNS).agg(F.grouping_id().alias("left_out"), F.count("*").alias(ROWS_COLUMN))
    # The number of a grouping has a bit for every column that is left out, the last column's being the lowest.
    numbers = {name: sum(2**k for k, c in enumerate(reversed(COLUMNS)) if c not in kept) for name, kept in REPORT_COLUMNS.items()}
    name = F.coalesce(*[F.when(F.col("left_out") == number, name) for name, number in numbers.items()])
    return counts.select(name.alias("report"), *COLUMNS, ROWS_COLUMN)


def add_slice_totals(
    spark: SparkSession, table_path: str, totals_path: str, epoch: int, after: dt.date | str = DEFAULT_AFTER, zip_code: str = "All"
) -> None:
    """Store the totals of the inspections that slice ``epoch`` published; repeating it replaces them.

    ``after`` and ``zip_code`` choose the inspections that count, and are the same for all slices of one store.
    """
    published = filter_inspections(read_published(spark, table_path, epoch=epoch), after, zip_code)
    report_totals(published).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{totals_path}/epoch={epoch}")


def read_totals(spark: SparkSession, totals_path: str, last_epoch: int) -> DataFrame:
    """The totals of all slices up to ``last_epoch``, added up."""
    if not path_exists(spark, totals_path):
        return spark.createDataFrame([], _TOTALS_DDL).drop("epoch")
    stored = spark.read.schema(_TOTALS_DDL).parquet(totals_path).filter(F.col("epoch") <= last_epoch)
    return stored.groupBy("report", *COLUMNS).agg(F.sum(ROWS_COLUMN).alias(ROWS_COLUMN))


def page_from_totals(totals: DataFrame, centroids: DataFrame) -> DataFrame:
    """The report page, equal to that of all inspections behind the totals."""
    totals = cut_lineage(totals, "report-totals")
    return report_page(lambda report: totals.filter(F.col("report") == report), centroids)


def slice_changes(spark: SparkSession, totals_path: str, epoch: int, centroids: DataFrame) -> DataFrame:
    """Every figure of the page that slice ``epoch`` changed, added or removed, with its old and new value."""
    old, new = (page_from_totals(read_totals(spark, totals_path, last), centroids) for last in (epoch - 1, epoch))
    keys = ["report", "item", "measure"]
    both = old.withColumnRenamed("value", "old_value").join(new.withColumnRenamed("value", "new_value"), keys, "full")
    same = F.abs(F.col("old_value") - F.col("new_value")) <= SAME_SHARE * F.greatest(F.abs("old_value"), F.abs("new_value"))
    return both.filter(~F.coalesce(same, F.col("old_value").isNull() & F.col("new_value").isNull()))
