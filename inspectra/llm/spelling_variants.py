"""Words that differ in one letter, and the common form that a rare spelling belongs to.

Near words are found with grams of variable length. A gram that many words hold is
too common to look up, so it is made longer until it is rare enough or as long as
it may be. One changed letter can spoil only the grams that cover it. Two near words
therefore share a gram among the rarest of each, as many as one change can spoil plus
one; the lists of the others are never merged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.ragged import row_slices
from inspectra.session import cut_lineage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
NO_WORD = re.compile("[^A-Za-zÀ-ÿ]")
# Longer texts are searched in parts of about this many characters.
PART_CHARACTERS = 1 << 20
SHORTEST_GRAM = 2
# At most this many grams of one length count as common, whatever the size of the vocabulary.
COMMON_GRAMS = 50_000


def text_words(text: str) -> Iterator[list[str]]:
    """The words of a text in lists, one per part of it; only A-Z are lower-cased."""
    begin = 0
    while begin < len(text):
        gap = NO_WORD.search(text, begin + PART_CHARACTERS)
        end = gap.start() if gap else len(text)
        # Lower-casing bytes leaves accented letters as they are.
        yield WORD.findall(text[begin:end].encode().lower().decode())
        begin = end


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over all whole texts; null texts have none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text", 8 << 20):
            found = Counter()
            for text in rows.column("text").to_pylist():
                for words in text_words(text or ""):
                    found.update(words)
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def common_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The grams of up to ``longest`` letters that are too common to look up, with their counts.

    A gram is common if it stands at more than 1/``COMMON_GRAMS`` of all places, which at
    most ``COMMON_GRAMS`` grams of a length can do. Only they reach Spark's driver.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    sizes = F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest))).alias("size")
    places = F.explode(F.expr("sequence(1, length(word) - size + 1)")).alias("place")
    grams = words.select("word", sizes).select("word", "size", places).select(F.substring("word", F.col("place"), F.col("size")).alias("gram"))
    return {r["gram"]: r["count"] for r in grams.groupBy("gram").count().where(F.col("count") * COMMON_GRAMS > letters).collect()}


def rarest_grams(word: str, common: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """Places (start, end) of the grams of which near words share at least one.

    A gram starts at every letter but the last and ends as soon as it is not common.
    If it is still common at the end of the word, that end belongs to it (its ``end`` is
    one more than the word's), as a letter added there would make it longer.
    """
    spans = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end - start < longest and end <= len(word) and word[start:end] in common:
            end += 1
        spans.append((start, end))
    # How many grams each change spoils: odd places stand for letters, even ones for the gaps before them.
    change = [0] * (2 * len(word) + 3)
    for start, end in spans:
        change[2 * start + 1] += 1
        change[2 * end] -= 1
    spoilt = max(accumulate(change))
    rarity = [(common.get(word[start:end], 0), word[start:end], end > len(word)) for start, end in spans]
    last = sorted(rarity)[min(spoilt, len(spans) - 1)]
    return [span for span, own in zip(spans, rarity, strict=True) if own <= last]


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """All pairs (``left`` < ``right``) of the distinct texts in ``word`` that differ by one inserted, deleted or replaced letter.

    Words have at least ``least_letters`` letters, which must be 4 or more. Grams are kept so short that the
    first and the last of a word never overlap, so one change always leaves one of them. The
    letters on one side of a gram that was left are as they were, so it is looked up together with them.
    """
    longest = least_letters - SHORTEST_GRAM
    common = words.sparkSession.sparkContext.broadcast(common_grams(words, longest))

    def list_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for word in batch.column("word").to_pylist():
                spans = rarest_grams(word, common.value, longest)
                own = {"<" + word[:end] for _, end in spans if end <= len(word)} | {">" + word[start:] for start, _ in spans}
                keys += own
                owners += [word] * len(own)
            yield pa.record_batch([pa.array(keys, pa.string()), pa.array(owners, pa.string())], ["key", "word"])

    lists = cut_lineage(words.select("word").mapInArrow(list_grams, "key string, word string"), "gram-lists")
    close = (F.col("left") < F.col("right")) & (F.abs(F.length("left") - F.length("right")) <= 1) & (F.levenshtein("left", "right", 1) == 1)
    return lists.toDF("key", "left").join(lists.toDF("key", "right"), "key").where(close).select("left", "right").distinct()


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, text_column: str = "text") -> DataFrame:
    """Every frequent word of the texts with the more common word that it may be a misspelling of.

    Words are runs of Latin letters with at least ``least_letters`` letters and
    ``least_count`` occurrences ``n``. One row per word: ``form``, its near word with most
    occurrences (ties: the first in code-point order) if that has at least
    ``ratio`` (2 or more) times its own, else null; ``root``, the last word that forms lead to, or the word itself;
    ``n``; ``n_near``, how many near words it has; ``form_n``. No texts, or only null or empty
    ones, give no rows. Repeated rows of ``docs`` count each time.
    """
    words = word_counts(docs, text_column).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = cut_lineage(words, "words")
    pairs = cut_lineage(near_words(words, least_letters), "near-words")
    both = pairs.union(pairs.select("right", "left")).toDF("word", "near")
    nearest = both.join(words.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    best_n = -F.col("best.less")
    common = best_n >= ratio * F.col("n")
    formed = words.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, best_n).alias("form_n")
    )
    formed = cut_lineage(formed, "forms")
    # Occurrences grow by ``ratio`` with every step from form to form, which bounds the steps. Each round doubles them.
    most = formed.agg(F.max("n")).first()[0] or least_count
    steps = int(log(most / least_count, ratio)) + 1
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range((steps - 1).bit_length()):
        roots = cut_lineage(roots.join(roots.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
