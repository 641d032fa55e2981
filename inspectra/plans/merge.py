"""Incremental publishing: merge a new slice of the feed into the table.

Each slice of feed records (a micro-batch, or a day's new pages) is merged
under an ``epoch`` number. An id is decided by its first record over the
whole feed: the ledger remembers every id already decided (published or
dropped), so later copies never add or replace a row. Writes go to the
slice's own ``epoch`` partition, so
replaying a slice after a failure rewrites it instead of duplicating it.
Decided ids are looked up in bitmaps beside the ledger, of which a small slice
reads only the few that its own ids fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators.enrichment import geocode_cache
from inspectra.operators.id_sets import STORE_DDL, id_bitmaps, without_known
from inspectra.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, materialize_all
from inspectra.operators.matching import DEFAULT_THRESHOLD, city_map
from inspectra.plans.clean import clean_rows, first_copies, to_table_schema
from inspectra.schema import FEED_FIELDS, INSPECTION_COLUMNS, inspections_ddl
from inspectra.session import cut_lineage


_LEDGER_DDL = "inspection_id bigint, ingest_seq bigint, published boolean, epoch bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_ledger(spark: SparkSession, ledger_path: str, before_epoch: int | None = None) -> DataFrame:
    """Ids already decided (``inspection_id``, ``ingest_seq``, ``published``, ``epoch``)."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], _LEDGER_DDL)
    ledger = spark.read.schema(_LEDGER_DDL).parquet(ledger_path)
    if before_epoch is not None:
        ledger = ledger.filter(F.col("epoch") < before_epoch)
    return ledger


def read_published(spark: SparkSession, table_path: str, after_epoch: int | None = None, epoch: int | None = None) -> DataFrame:
    """The published rows of an incrementally maintained table, of its slices after an epoch, or of one slice, in table columns."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], inspections_ddl())
    rows = spark.read.schema(inspections_ddl() + ", epoch bigint").parquet(table_path)
    if after_epoch is not None:
        rows = rows.filter(F.col("epoch") > after_epoch)
    if epoch is not None:
        rows = rows.filter(F.col("epoch") == epoch)
    return rows.select(*INSPECTION_COLUMNS)


def _write_decided(bitmaps: DataFrame, ledger_path: str, epoch: int) -> None:
    """Store a slice's ids in place of all that an interrupted merge under the same epoch may have left."""
    target = f"{ledger_path.rstrip('/')}-ids/epoch={epoch}"
    bitmaps.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(target)


def decided_ids(spark: SparkSession, ledger_path: str, before_epoch: int) -> DataFrame:
    """Bitmaps of the ids decided before an epoch; they are made from the ledger where they are missing."""
    path = f"{ledger_path.rstrip('/')}-ids"
    if not path_exists(spark, path):
        earlier = read_ledger(spark, ledger_path, before_epoch)
        for (epoch,) in earlier.select("epoch").distinct().collect():
            _write_decided(id_bitmaps(earlier.where(F.col("epoch") == epoch).select(F.col("inspection_id").alias("id"))), ledger_path, epoch)
        if not path_exists(spark, path):
            return spark.createDataFrame([], STORE_DDL)
    return spark.read.schema(STORE_DDL).parquet(path).filter(F.col("epoch") < before_epoch)


def merge_log_path(ledger_path: str) -> str:
    """Where the per-slice merge log of a ledger lives."""
    return f"{ledger_path.rstrip('/')}-log"


def read_merge_log(spark: SparkSession, ledger_path: str) -> DataFrame:
    """``(epoch, first_seq, last_seq, records, published)``, one row per merged slice."""
    path = merge_log_path(ledger_path)
    ddl = "first_seq bigint, last_seq bigint, records bigint, published bigint, epoch bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)


def slice_epoch(raw_slice: DataFrame, ledger_path: str) -> int:
    """The epoch to merge a slice under, from the merge log alone.

    A slice whose positions are logged was merged before and keeps its epoch.
    Any other takes the epoch after the last logged one: the log is written
    last, so an interrupted merge is repeated under the same epoch, and a
    stream that lost its checkpoint never reuses the epoch of an older slice.
    """
    covered = raw_slice.agg(
        F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"), F.count(F.lit(1)).alias("records")
    ).first()
    same = F.lit(True)
    for name, value in covered.asDict().items():
        same = same & F.col(name).eqNullSafe(F.lit(value))
    log = read_merge_log(raw_slice.sparkSession, ledger_path)
    known = log.agg(F.max(F.when(same, F.col("epoch"))).alias("merged"), F.max("epoch").alias("last")).first()
    if known["merged"] is not None:
        return known["merged"]
    return 0 if known["last"] is None else known["last"] + 1


def merge_feed_slice(
    raw_slice: DataFrame,
    epoch: int,
    table_path: str,
    ledger_path: str,
    city_names: DataFrame,
    replies: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> int:
    """Merge raw feed records (``ingest_seq`` plus feed fields) as ``epoch``; return rows published.

    Besides the table and the ledger of decided ids, a merge log records the
    feed positions each slice covered.
    """
    spark = raw_slice.sparkSession
    raw = raw_slice.select("ingest_seq", *FEED_FIELDS)
    firsts = cut_lineage(first_copies(raw), "first-copies")
    fresh = cut_lineage(without_known(firsts, decided_ids(spark, ledger_path, epoch)), "new-ids")
    mapping, cache = materialize_all([city_map(raw, city_names, threshold), geocode_cache(replies)])
    cleaned = clean_rows(fresh, mapping, cache, max_broadcast_rows=max_broadcast_rows)
    published = to_table_schema(cleaned).withColumn("epoch", F.lit(epoch).cast("bigint"))
    published = cut_lineage(published)
    overwrite = {"partitionOverwriteMode": "dynamic"}
    published.write.mode("overwrite").options(**overwrite).partitionBy("epoch").parquet(table_path)
    kept = published.select(F.col("inspection_id").alias("id"), F.lit(True).alias("published"))
    ledger = fresh.select("id", "ingest_seq").join(kept, "id", "left").select(
        F.col("id").alias("inspection_id"),
        "ingest_seq",
        F.coalesce(F.col("published"), F.lit(False)).alias("published"),
        F.lit(epoch).cast("bigint").alias("epoch"),
    )
    ledger.write.mode("overwrite").options(**overwrite).partitionBy("epoch").parquet(ledger_path)
    _write_decided(id_bitmaps(fresh.select("id")), ledger_path, epoch)
    rows = published.count()
    log = raw.agg(
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.count(F.lit(1)).alias("records"),
    ).select("*", F.lit(rows).cast("bigint").alias("published"), F.lit(epoch).cast("bigint").alias("epoch"))
    log.write.mode("overwrite").options(**overwrite).partitionBy("epoch").parquet(merge_log_path(ledger_path))
    return rows
