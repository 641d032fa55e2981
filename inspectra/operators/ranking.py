"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned on the sort key and sorted
within partitions; each partition numbers its own rows, the per-partition
row counts (one small row per partition) give each partition its offset, and
the offset is broadcast back. The ranked rows never leave their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.session import cut_lineage


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order`` (a total order).

    The sorted frame is checkpointed so that both passes over it see the
    same partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id())
    )
    offsets = (
        sorted_rows.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("__part", "__offset", "__first")
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + F.col("__local") - F.col("__first") + 1).cast("int")
    )
    return ranked.drop("__part", "__local", "__offset", "__first")


def rank_by_fail_rate(summary: DataFrame, min_total: int = 5, order: str = "highest") -> DataFrame:
    """Businesses with ``total >= min_total``, ranked by rounded failure rate, then name.

    ``order`` is ``highest`` (default) or ``lowest``. No row limit.
    """
    if order not in ("highest", "lowest"):
        raise ValueError("order must be 'highest' or 'lowest'")
    rate = F.col("fail_rate").desc_nulls_last() if order == "highest" else F.col("fail_rate").asc_nulls_last()
    eligible = summary.filter(F.col("total") >= min_total)
    return global_rank(eligible, [rate, F.col("dba_name").asc()])
