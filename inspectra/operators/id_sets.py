"""Large, growing sets of whole-number ids, stored as bitmaps.

Ids next to each other share a bitmap, and bitmaps next to each other share a part of the store. Looking up
the ids of a small slice reads only the parts that these ids fall into, and never the
ids themselves: a bitmap of 4 kB tells for 32,768 neighbouring numbers which of them are in the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.session import cut_lineage

# Bitmaps whose neighbours share a part, and how many parts there are, whatever the range of the ids.
PART_BITMAPS = 32
PARTS = 256
STORE_DDL = "block bigint, bits binary, epoch bigint, part int"


def _part(block: Column) -> Column:
    return F.pmod(F.floor(block / PART_BITMAPS), F.lit(PARTS)).cast("int")


def id_bitmaps(ids: DataFrame, *also_by: str) -> DataFrame:
    """The ids in the column ``id`` as rows of ``block``, ``part`` and ``bits``, apart for each value of the columns ``also_by``."""
    block = F.bitmap_bucket_number("id").alias("block")
    bitmaps = ids.groupBy(block, *also_by).agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"))
    return bitmaps.withColumn("part", _part(F.col("block")))


def without_known(rows: DataFrame, store: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in no bitmap of ``store``. Null ids are never known."""
    placed = rows.withColumn("block", F.bitmap_bucket_number("id"))
    parts = [r.part for r in placed.where("id IS NOT NULL").select(_part(F.col("block")).alias("part")).distinct().collect()]
    touched = placed.select("block").distinct()
    known = store.where(F.col("part").isin(parts)).join(touched, "block", "left_semi")
    known = cut_lineage(known.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits")), "known-ids")
    place = F.bitmap_bit_position("id")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    is_known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return placed.join(known, "block", "left").where(~is_known).drop("block", "bits")
