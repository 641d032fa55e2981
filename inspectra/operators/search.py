"""A stored word index over violation entries, and searches in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Longest runs of letters and numbers of any script.
_WORD = r"[\p{L}\p{N}]+"
# The index is divided by word, so that a search reads only the parts that hold its words.
PARTS = 64
_INDEX = "word string, inspection_id bigint, position int, n_words int, times bigint, part int"
# How soon further occurrences of a word stop counting, and how much long entries are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def entry_words(text: Column) -> Column:
    """The lower-cased words of a text, in order and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def write_word_index(entries: DataFrame, path: str) -> None:
    """Index ``entries`` (``inspection_id``, ``position``, ``entry``) in a new folder; entries without a word are left out.

    Each entry has its own ``inspection_id`` and ``position``. The folder holds the entries with their number of words, and
    per word the entries that have it and how often.
    Each word's places are sorted together, so that a search skips the rest of its part too.
    """
    counted = entries.select("inspection_id", "position", "entry", F.size(entry_words(F.col("entry"))).alias("n_words")).where("n_words > 0")
    counted.write.parquet(f"{path}/entries")
    # The stored entries are read again, which costs less than making them twice; their words are counted in place.
    stored = entries.sparkSession.read.schema(counted.schema).parquet(f"{path}/entries")
    words = stored.select("inspection_id", "position", "n_words", entry_words(F.col("entry")).alias("words"))
    times = lambda word: (F.col("n_words") - F.size(F.array_remove("words", word))).cast("bigint")
    counts = F.transform(F.array_distinct("words"), lambda word: F.struct(word.alias("word"), times(word).alias("times")))
    places = words.select("inspection_id", "position", "n_words", F.inline(counts)).withColumn("part", _part(F.col("word")))
    # Spread by word and entry, since the entries of a frequent word are too many for one task.
    spread = places.repartition("part", F.pmod(F.xxhash64("inspection_id"), F.lit(8)))
    spread.sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{path}/words")


def search_entries(spark: SparkSession, path: str, words: str) -> DataFrame:
    """The entries of a stored index that hold any of the searched words, with a ``score`` for how well they match.

    A word weighs more the fewer entries have it, counts less with every repeat in an entry, and less in long
    entries. Only whole words match. Repeated words, their order and case do not matter; a search
    without words finds nothing. Rows are ``inspection_id``, ``position``, ``entry`` and ``score``.
    """
    wanted = spark.range(1).select(F.explode(F.array_distinct(entry_words(F.lit(words)))).alias("word"))
    wanted = wanted.select("word", _part(F.col("word")).alias("part")).collect()
    entries = spark.read.parquet(f"{path}/entries")
    size = entries.agg(F.count("*").alias("n"), F.avg("n_words").alias("length")).first()
    index = spark.read.schema(_INDEX).parquet(f"{path}/words")
    places = index.where(F.col("part").isin([r.part for r in wanted]) & F.col("word").isin([r.word for r in wanted]))
    # One row per searched word.
    held = places.groupBy("word").agg(F.count("*").alias("n"))
    weights = held.select("word", F.log(1 + (size["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    times, relative = F.col("times"), F.col("n_words") / F.lit(size["length"] or 1.0)
    gain = F.col("weight") * (SATURATION + 1) * times / (times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    scores = places.join(F.broadcast(weights), "word").groupBy("inspection_id", "position").agg(F.sum(gain).alias("score"))
    return entries.join(scores, ["inspection_id", "position"]).select("inspection_id", "position", "entry", "score")
