"""Runs of consecutive failed inspections per license, computed without a per-license window.

A window partitioned by license would send every inspection of a license to
one task, and one facility may hold a large share of all rows. Instead the
rows are range-partitioned on (license, date, id), so a busy license spans
many partitions, and windows run within (license, partition). Every such
segment is reduced to a small summary (length, leading and trailing failure
runs, longest run, runs of two or more strictly inside). Summaries combine
associatively, so the few summaries of a license (at most one per partition
it spans) are merged in partition order by a fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators.analytics import is_failure
from inspectra.operators.joins import lookup_join
from inspectra.session import cpu_partitions, cut_lineage


def _segment_summaries(rows: DataFrame) -> DataFrame:
    """One summary per (license, partition) of rows with ``failed``, in the order of date and id.

    The failures between two other inspections share the number of others
    before them, so that number tells the runs of a segment apart.
    """
    in_order = Window.partitionBy("license_number", "part").orderBy("inspection_date", "inspection_id")
    numbered = rows.withColumn("others", F.count_if(~F.col("failed")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("license_number", "part", "others").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("length")
    )
    leading = F.coalesce(F.max(F.when(F.col("others") == 0, F.col("length"))), F.lit(0))
    trailing = F.max_by("length", "others")
    later = F.count_if((F.col("others") > 0) & (F.col("length") >= 2))
    inner = F.when(F.max("others") > 0, later - (trailing >= 2).cast("long")).otherwise(0)
    return runs.groupBy("license_number", "part").agg(
        F.sum("n").alias("n"), leading.alias("pre"), trailing.alias("suf"), F.max("length").alias("best"), inner.alias("inner")
    )


def _merge(a: Column, b: Column) -> Column:
    """Summary of segment ``a`` followed by segment ``b``."""
    a_all = a["pre"] == a["n"]
    b_all = b["pre"] == b["n"]
    joint = a["suf"] + b["pre"]
    joint_inner = (~a_all & ~b_all & (joint >= 2)).cast("long")
    return F.struct(
        (a["n"] + b["n"]).alias("n"),
        F.when(a_all, a["n"] + b["pre"]).otherwise(a["pre"]).alias("pre"),
        F.when(b_all, b["n"] + a["suf"]).otherwise(b["suf"]).alias("suf"),
        F.greatest(a["best"], b["best"], joint).alias("best"),
        (a["inner"] + b["inner"] + joint_inner).alias("inner"),
    )


def repeat_failures(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Licenses with two or more failed inspections in a row.

    Inspections with a license and a date are ordered by date, then id; a
    failure is a result that, trimmed and lower-cased, is ``fail``. Output:
    ``(license_number, longest_run, runs)`` where ``runs`` counts the maximal
    runs of two or more failures; licenses without such a run are absent.
    """
    n = partitions or cpu_partitions(df.sparkSession)
    order = [F.col("license_number"), F.col("inspection_date"), F.col("inspection_id")]
    # The narrow rows are materialized first: range partitioning samples its
    # input in a separate pass, which would otherwise recompute the upstream plan.
    narrow = cut_lineage(
        df.filter(F.col("license_number").isNotNull() & F.col("inspection_date").isNotNull()).select(
            "license_number",
            "inspection_date",
            "inspection_id",
            F.coalesce(is_failure(F.col("results")), F.lit(False)).alias("failed"),
        )
    )
    rows = narrow.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id())
    segments = _segment_summaries(rows)
    ordered = segments.groupBy("license_number").agg(
        F.sort_array(F.collect_list(F.struct("part", "n", "pre", "suf", "best", "inner"))).alias("segs")
    )
    first = F.col("segs")[0]
    zero = F.struct(
        first["n"].alias("n"), first["pre"].alias("pre"), first["suf"].alias("suf"),
        first["best"].alias("best"), first["inner"].alias("inner"),
    )
    folded = ordered.select(
        "license_number", F.aggregate(F.slice("segs", 2, F.size("segs")), zero, _merge).alias("s")
    )
    whole = F.col("s.pre") == F.col("s.n")
    runs = F.when(whole, (F.col("s.n") >= 2).cast("long")).otherwise(
        F.col("s.inner") + (F.col("s.pre") >= 2).cast("long") + (F.col("s.suf") >= 2).cast("long")
    )
    return folded.select("license_number", F.col("s.best").alias("longest_run"), runs.alias("runs")).filter(
        F.col("longest_run") >= 2
    )


def license_status_changes(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Inspections whose risk level differs from the same license's previous inspection.

    Inspections with a license and a date are ordered by date, then id.
    Output: ``(license_number, inspection_id, inspection_date, previous_risk,
    risk)``. The rows are range-partitioned on the order, so a busy license
    spans many partitions; the previous risk comes from a ``lag`` within
    (license, partition), and a partition's first row of a license takes the
    last risk of the license's previous partition, found by a ``lag`` over
    one boundary row per (license, partition).
    """
    n = partitions or cpu_partitions(df.sparkSession)
    order = [F.col("license_number"), F.col("inspection_date"), F.col("inspection_id")]
    # Written before range partitioning, which samples its input in a pass of its
    # own, and again after it, so that both uses below see the same partitions.
    narrow = cut_lineage(
        df.filter(F.col("license_number").isNotNull() & F.col("inspection_date").isNotNull()).select(
            "license_number", "inspection_date", "inspection_id", "risk"
        )
    )
    rows = cut_lineage(narrow.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()))
    within = Window.partitionBy("license_number", "part").orderBy("inspection_date", "inspection_id")
    ranked = rows.withColumns(
        {"previous_risk": F.lag("risk").over(within), "first_in_part": F.row_number().over(within) == 1}
    )
    boundaries = (
        rows.groupBy("license_number", "part")
        .agg(F.max_by("risk", F.struct("inspection_date", "inspection_id")).alias("last_risk"))
        .withColumn("carried", F.lag("last_risk").over(Window.partitionBy("license_number").orderBy("part")))
        .select("license_number", "part", "carried")
    )
    joined = lookup_join(ranked, boundaries, ["license_number", "part"], "left", salt_from=["inspection_id"])
    previous = F.when(F.col("first_in_part"), F.col("carried")).otherwise(F.col("previous_risk"))
    return (
        joined.withColumn("previous_risk", previous)
        .filter(F.col("previous_risk").isNotNull() & ~F.col("previous_risk").eqNullSafe(F.col("risk")))
        .select("license_number", "inspection_id", "inspection_date", "previous_risk", "risk")
    )
