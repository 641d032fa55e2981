"""Running counts of inspection results per inspection day, kept by a stream.

The aggregation has no watermark, so records of any age still update their
day; the state lives in the query checkpoint. The counts are small (days
times results) and each trigger rewrites the result table from the
complete aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions import parse_feed_date


def daily_result_counts(records: DataFrame) -> DataFrame:
    """``(day, results, records)`` over raw records; unparsable dates are skipped."""
    return (
        records.select(parse_feed_date(F.col("inspection_date")).alias("day"), F.col("results"))
        .filter(F.col("day").isNotNull())
        .groupBy("day", "results")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def stream_daily_results(stream: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    """Drain ``stream`` (raw records) into the per-day counts at ``result_path``; return them."""
    spark: SparkSession = stream.sparkSession

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        daily_result_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema("day date, results string, records bigint").parquet(result_path)
