"""Exact duplicates by sorting whole contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.tables import keyed_texts
from inspectra.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPLITTER_CHARACTERS = 32


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts that are equal without their ASCII white space, and name the row of each group that stays.

    One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). The row with the most
    characters in its original text stays, then the one with the smallest id; ids
    that are null come last. Of rows that are equal in id and text one stays. Null
    texts count as empty, and empty texts are equal to each other.

    Sampled splitters range-partition the contents, each partition is sorted
    (spilling to disk), and neighbours are compared in full. A content that more
    than a quarter of a partition's share of all rows have is dealt to several
    partitions, whose winners are compared in a second step; there are at most
    four such contents per partition, so their table is small whatever the input.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs, id_column, text_column).select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("characters"),
        F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "").alias("content"),
    )
    texts = texts.withColumn("content_key", F.xxhash64("content"))
    share = max(docs.count() // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), 1)
    crowded = texts.groupBy("content_key").count().where(F.col("count") > share)
    crowded = cut_lineage(crowded.select("content_key", F.ceil(F.col("count") / share).alias("pieces")), "crowded")
    dealt = texts.join(F.broadcast(crowded), "content_key", "left").select(
        "doc_id", "characters", "content", F.left("content", F.lit(SPLITTER_CHARACTERS)).alias("beginning"), "content_key", F.coalesce(F.pmod(F.xxhash64("doc_id"), "pieces"), F.lit(-1)).alias("piece")
    )
    # Splitters are sampled to the driver, so they hold the beginning of a content and its key, not all of it.
    same = Window.partitionBy("beginning", "content", "content_key", "piece")
    best_first = same.orderBy(F.desc("characters"), F.asc_nulls_last("doc_id"))
    compared = dealt.repartitionByRange("beginning", "content_key", "piece").select(
        "doc_id",
        "characters",
        "content_key",
        "piece",
        F.first("doc_id").over(best_first).alias("keep_id"),
        F.row_number().over(best_first).alias("place"),
        F.count("*").over(same).alias("group_size"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    compared = cut_lineage(compared, "compared")
    winner = F.struct(-F.col("characters"), F.col("doc_id").isNull(), "doc_id", "piece")
    merged = compared.where("piece >= 0 AND place = 1").groupBy("text_sha256").agg(F.min(winner).alias("winner"), F.sum("group_size").alias("total"))
    merged = merged.select("text_sha256", F.col("winner.doc_id").alias("best_id"), F.col("winner.piece").alias("best_piece"), "total")
    joined = compared.join(F.broadcast(merged), "text_sha256", "left")
    split = F.col("total").isNotNull()
    return joined.select(
        "doc_id",
        F.when(split, F.col("best_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.coalesce(F.col("piece") == F.col("best_piece"), F.lit(True))).alias("kept"),
        "text_sha256",
    )
