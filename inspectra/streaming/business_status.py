"""A stored table of every licensed business's latest inspection, kept up to date from the feed stream.

Each micro-batch is first published as a slice (see
:func:`inspectra.plans.merge.merge_feed_slice`), which decides every
inspection id by its first record. The slice's inspections then compete with
the stored status by inspection date, so a late, old inspection never replaces
a newer one. A new version of the status has one row per license; readers take
the latest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators.businesses import latest_inspections
from inspectra.plans.merge import merge_feed_slice, path_exists, read_published, slice_epoch
from inspectra.schema import INSPECTIONS_SCHEMA
from inspectra.session import cut_lineage

STATUS_COLUMNS = [
    "license_number", "inspection_id", "inspection_date", "dba_name", "address", "city", "zip", "risk", "inspection_type", "results",
]
_STATUS_DDL = ", ".join(f"{name} {INSPECTIONS_SCHEMA[name].dataType.simpleString()}" for name in STATUS_COLUMNS)


def _versions(spark: SparkSession, status_path: str) -> DataFrame:
    if not path_exists(spark, status_path):
        return spark.createDataFrame([], f"{_STATUS_DDL}, version bigint")
    return spark.read.schema(f"{_STATUS_DDL}, version bigint").parquet(status_path)


def read_business_status(spark: SparkSession, status_path: str) -> DataFrame:
    """The latest version: one row per license."""
    versions = _versions(spark, status_path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(latest)).select(*STATUS_COLUMNS)


def update_business_status(spark: SparkSession, status_path: str, table_path: str, epoch: int) -> None:
    """Write version ``epoch`` from the version before it and all slices published since.

    Slices whose status was never written, because a run stopped between the
    two writes, are caught up with. Repeating an epoch rewrites its version.
    """
    versions = _versions(spark, status_path).filter(F.col("version") < epoch)
    before = versions.agg(F.max("version")).first()[0]
    fresh = read_published(spark, table_path, after_epoch=before).select(*STATUS_COLUMNS)
    known = versions.filter(F.col("version") == F.lit(before)).select(*STATUS_COLUMNS)
    status = latest_inspections(known.unionByName(fresh)).withColumn("version", F.lit(epoch).cast("bigint"))
    status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(status_path)


def stream_business_status(
    stream: DataFrame, city_names: DataFrame, replies: DataFrame, base: str, checkpoint: str
) -> DataFrame:
    """Drain ``stream`` (raw records in feed order) into the status table below ``base``; return its latest version."""
    spark = stream.sparkSession
    table_path, ledger_path, status_path = f"{base}/table", f"{base}/ledger", f"{base}/status"

    def update(batch: DataFrame, _batch_id: int) -> None:
        landed = cut_lineage(batch, "feed-batch")
        epoch = slice_epoch(landed, ledger_path)
        merge_feed_slice(landed, epoch, table_path, ledger_path, city_names, replies)
        update_business_status(spark, status_path, table_path, epoch)

    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return read_business_status(spark, status_path)
