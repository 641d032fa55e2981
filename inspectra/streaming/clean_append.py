"""Streaming publication: cleaned feed records appended as they arrive.

Every micro-batch is merged as one slice (see
:func:`inspectra.plans.merge.merge_feed_slice`): ids already decided are
skipped, new ids are decided by their first record, and replays rewrite their
own partition. The merge log, not the stream's batch number, tells replays
from new slices, so a stream that lost its checkpoint publishes nothing twice.
After the stream drains the table equals a batch refresh over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from inspectra.plans.merge import merge_feed_slice, read_published, slice_epoch
from inspectra.session import cut_lineage


def streaming_clean_append(
    stream: DataFrame,
    city_names: DataFrame,
    replies: DataFrame,
    table_path: str,
    ledger_path: str,
    checkpoint: str,
) -> DataFrame:
    """Drain ``stream`` (raw records in feed order) into the table at ``table_path``; return it."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        # Land the micro-batch once: the merge reads it several times and
        # must not fetch the feed pages again for each read.
        landed = cut_lineage(batch, "feed-batch")
        merge_feed_slice(landed, slice_epoch(landed, ledger_path), table_path, ledger_path, city_names, replies)

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return read_published(spark, table_path)
