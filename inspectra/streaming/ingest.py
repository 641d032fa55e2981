"""Resumable raw ingest: the feed stream appended to a raw store, each record once.

The stream's offset is the number of feed records consumed and lives in the
query checkpoint, so a stopped job resumes where it left off. A backlog is
taken in steps of a bounded number of pages, and a stop loses at most the step
at work. The store is
Parquet partitioned by ``seq_block`` (``ingest_seq`` divided by a block
size). Each micro-batch first drops the records the store already holds,
reading only the blocks the batch touches, and then appends the rest; a
batch replayed after a crash, or a restart from scratch after the checkpoint
was lost or damaged, therefore adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.schema import FEED_FIELDS, RAW_SCHEMA
from inspectra.session import cut_lineage, newest_number
from inspectra.sources.feed import feed_stream, within_reach
from inspectra.sources.transport import feed_total, make_transport

DEFAULT_BLOCK = 1_000_000
_STORE_DDL = ", ".join(["ingest_seq bigint"] + [f"{c} string" for c in FEED_FIELDS] + ["seq_block bigint"])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The raw store as raw records."""
    if not _exists(spark, store_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(_STORE_DDL).parquet(store_path).select("ingest_seq", *FEED_FIELDS)


def append_new_records(batch: DataFrame, store_path: str, block: int = DEFAULT_BLOCK) -> None:
    """Append the records of ``batch``, whose pages are already landed, that the store does not hold yet."""
    spark = batch.sparkSession
    rows = batch.withColumn("seq_block", F.floor(F.col("ingest_seq") / F.lit(block)).cast("bigint"))
    if _exists(spark, store_path):
        bounds = batch.agg(F.min("ingest_seq").alias("lo"), F.max("ingest_seq").alias("hi")).first()
        if bounds["lo"] is None:
            return
        held = (
            spark.read.schema(_STORE_DDL)
            .parquet(store_path)
            .filter(F.col("seq_block").between(bounds["lo"] // block, bounds["hi"] // block))
            .select("ingest_seq")
        )
        rows = rows.join(held, "ingest_seq", "left_anti")
    rows.write.mode("append").partitionBy("seq_block").parquet(store_path)


class StoreError(RuntimeError):
    """Records were fetched but could not be added to the store."""


def _drain(spark: SparkSession, store_path: str, progress: str, block: int, feed_options: dict[str, str]) -> None:
    """Append everything the feed holds beyond the position saved in the folder ``progress``."""

    def store(batch: DataFrame, _batch_id: int) -> None:
        # Landed once, so that the store's two passes read files instead of fetching the pages again.
        landed = cut_lineage(batch, "feed-batch")
        try:
            append_new_records(landed, store_path, block)
        except Exception as error:
            raise StoreError(f"could not add records to {store_path}") from error

    query = feed_stream(spark, progress, **feed_options).writeStream.foreachBatch(store).option("checkpointLocation", progress).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def resume_feed_ingest(
    spark: SparkSession,
    store_path: str,
    checkpoint: str,
    block: int = DEFAULT_BLOCK,
    **feed_options: str,
) -> DataFrame:
    """Drain the feed into the raw store, resuming from ``checkpoint``; return the store.

    Progress lives in numbered folders below ``checkpoint``, and the newest one
    counts. When Spark cannot resume from it, the stream starts over from the
    first record in the next folder, later runs resume from there, and the
    store still ends with every record once. A feed that fails, or a store that
    cannot be written, raises its error and keeps the progress.
    """
    feed_options = within_reach(spark, feed_options)
    newest = newest_number(spark, checkpoint) or 0
    try:
        _drain(spark, store_path, f"{checkpoint}/{newest}", block, feed_options)
    except Exception as error:
        if any(cause in str(error) for cause in ("FeedPageError", StoreError.__name__)):
            raise
        # Raises instead if the feed does not answer or its options are wrong.
        feed_total(make_transport(feed_options))
        _drain(spark, store_path, f"{checkpoint}/{newest + 1}", block, feed_options)
    return read_store(spark, store_path)
