"""The correction history of every inspection in the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions import to_whole_number
from inspectra.schema import FEED_FIELDS
from inspectra.session import cpu_partitions, cut_lineage

VERSIONED_FIELDS = [name for name in FEED_FIELDS if name != "inspection_id"]


def inspection_versions(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per version of each inspection id, in feed order.

    A record starts a new version when any of its fields differs from the
    id's previous record (exact text, null equals null). ``changed`` names
    those fields; ``valid_from`` is when the version was fetched and
    ``valid_to`` when the next one was. Records without a readable id are
    left out.

    The records are range-partitioned on (id, feed position), so an id with
    very many records spans several partitions. Versions are found within
    (id, partition); what an id carries over from one partition to the next
    is at most one small row per partition, which is broadcast.
    """
    n = partitions or cpu_partitions(feed.sparkSession)
    records = feed.select(to_whole_number(F.col("inspection_id")).alias("inspection_id"), "ingest_seq", "fetched_at", *VERSIONED_FIELDS)
    records = records.filter(F.col("inspection_id").isNotNull()).repartitionByRange(n, "inspection_id", "ingest_seq")
    # Written, so that every use below sees the same partitions.
    records = cut_lineage(records.withColumn("part", F.spark_partition_id()), "records")
    fields = F.struct(*VERSIONED_FIELDS)
    within = Window.partitionBy("inspection_id", "part").orderBy("ingest_seq")

    last = F.max_by(F.struct("inspection_id", fields.alias("fields")), F.struct("inspection_id", "ingest_seq"))
    ends = records.groupBy("part").agg(last.alias("last"))
    ends = ends.select("part", F.lag("last").over(Window.orderBy("part")).alias("before"))
    carried = F.when(F.col("before.inspection_id") == F.col("inspection_id"), F.col("before.fields"))
    compared = records.withColumn("previous", F.lag(fields).over(within)).join(F.broadcast(ends), "part")
    compared = compared.withColumn("previous", F.coalesce("previous", carried)).drop("before")
    differing = F.array(*[F.when(~F.col(name).eqNullSafe(F.col(f"previous.{name}")), F.lit(name)) for name in VERSIONED_FIELDS])
    changed = F.when(F.col("previous").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differing))
    versions = compared.withColumn("changed", changed).filter(F.col("previous").isNull() | (F.size("changed") > 0)).drop("previous")
    versions = cut_lineage(
        versions.withColumns({"place": F.row_number().over(within), "valid_to": F.lead("fetched_at").over(within)}), "versions"
    )

    across = Window.partitionBy("inspection_id").orderBy("part")
    spans = versions.groupBy("inspection_id", "part").agg(F.count(F.lit(1)).alias("n"), F.min_by("fetched_at", "ingest_seq").alias("first_from"))
    spans = spans.select(
        "inspection_id",
        "part",
        F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.lead("first_from").over(across).alias("next_from"),
    ).filter(F.col("earlier").isNotNull() | F.col("next_from").isNotNull())
    numbered = versions.join(F.broadcast(spans), ["inspection_id", "part"], "left")
    return numbered.select(
        "inspection_id",
        (F.col("place") + F.coalesce("earlier", F.lit(0))).cast("int").alias("version"),
        "ingest_seq",
        F.col("fetched_at").alias("valid_from"),
        F.coalesce("valid_to", "next_from").alias("valid_to"),
        "changed",
        *VERSIONED_FIELDS,
    )
