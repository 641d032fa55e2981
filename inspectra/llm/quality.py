"""Quality rules for whole texts, with lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from inspectra.llm.ragged import SpanHashes, flat_text, mix, row_slices, sums_per_row, word_spans
from inspectra.llm.tables import with_id
from inspectra.operators.joins import lookup_join
from inspectra.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
WINDOW = 3

_is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
# For comparing lines across documents: A-Z in lower case and every digit as 0.
_plain = np.arange(256, dtype=np.uint8)
_plain[65:91] += 32
_plain[48:58] = 48


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those come after an equal one."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    later, any_place = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = equal
    any_place[order[1:]] = equal
    any_place[order[:-1]] |= equal
    return any_place, later


def text_features(column: pa.Array) -> dict[str, pa.Array]:
    """Counts for every text, and the key, words and number (from 0) of each of its lines that has a word."""
    data, offsets = flat_text(column)
    starts, ends = word_spans(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    word_row = np.repeat(np.arange(len(column)), n_words)
    hashes = SpanHashes(data)

    words = hashes.of(starts, ends)
    count = max(len(words) - WINDOW + 1, 0)
    whole = word_row[:count] == word_row[len(words) - count :]
    windows = mix(words[:count] + mix(words[1 : count + 1] + mix(words[2 : count + 2] + word_row[:count].astype(np.uint64))))
    found = np.zeros(count, bool)
    found[whole] = _repeated(windows[whole])[0]
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : count + k] |= found

    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    fresh[np.flatnonzero(data == 10) + 1] = True
    line_start = np.flatnonzero(fresh[:-1])
    line_end = np.append(line_start[1:], len(data))[: len(line_start)]
    line_end = line_end - (data[line_end - 1] == 10)
    first_word = np.searchsorted(starts, line_start)
    line_words = np.append(first_word[1:], len(starts))[: len(first_word)] - first_word
    solid = line_words > 0
    all_starts = line_start
    line_start, line_end, first_word, line_words = line_start[solid], line_end[solid], first_word[solid], line_words[solid]
    line_row = word_row[first_word]
    later = _repeated(mix(hashes.of(line_start, line_end) + line_row.astype(np.uint64)))[1]
    keys = SpanHashes(_plain[data]).of(starts[first_word], ends[first_word + line_words - 1]).view(np.int64)
    numbers = np.flatnonzero(solid) - np.searchsorted(all_starts, offsets[line_row])
    line_offsets = pa.array(np.searchsorted(line_row, np.arange(len(column) + 1)), pa.int32())

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    letters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
    return {
        "n_words": pa.array(n_words),
        "word_chars": pa.array(sums_per_row(letters, offsets)),
        "n_symbols": pa.array(sums_per_row(_is_symbol[data], offsets)),
        "n_dup_lines": pa.array(np.bincount(line_row[later], minlength=len(column))),
        "n_repeat_words": pa.array(sums_per_row(covered, bounds)),
        "line_keys": pa.ListArray.from_arrays(line_offsets, pa.array(keys)),
        "line_words": pa.ListArray.from_arrays(line_offsets, pa.array(line_words)),
        "line_numbers": pa.ListArray.from_arrays(line_offsets, pa.array(numbers, pa.int32())),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality_verdicts(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    common_percent: int = 20,
    max_documents: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Judge every whole text by its own counts and by the lines it shares with other documents of its host.

    One row per row of ``docs``: ``doc_id``; ``n_words``; ``word_chars`` (characters in
    words); ``n_symbols`` (any of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that
    equal an earlier line); ``n_repeat_words`` (words in three-word windows that occur
    twice or more in the text); ``base_failed`` (fewer than ``min_words`` words, or more
    than ``max_repeat_percent`` percent of them repeated); ``common_words`` (words in
    common lines); ``kept``; ``common_lines`` (the numbers of those lines, from 0, or null),
    which :func:`without_lines` removes.

    A line is common if more than ``common_percent`` percent of the different documents of
    the host hold it, and more than ``max_documents`` of them: copies of one document share
    all their lines and count once. The share makes the verdict independent of how many
    documents a host has. A document stays unless it failed the base rules or more than
    half of its words stand in common lines. Null texts count as empty, and null hosts
    as one host.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.col(text_column).alias("text")
    )
    schema = with_id(texts, "host string, " + ", ".join(f"{c} long" for c in COUNTS) + ", line_keys array<long>, line_words array<long>, line_numbers array<int>")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            found = text_features(rows.column("text"))
            yield pa.record_batch([rows.column("doc_id"), rows.column("host"), *found.values()], ["doc_id", "host", *found])

    measured = cut_lineage(texts.mapInArrow(measure, schema).withColumn("row", F.monotonically_increasing_id()), "measured")
    # Documents with the same lines are copies and count once.
    line_sets = cut_lineage(measured.select("host", F.array_sort(F.array_distinct("line_keys")).alias("lines")).distinct(), "line-sets")
    holders = line_sets.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count().where(F.col("count") > max_documents)
    hosts = line_sets.groupBy("host").agg(F.count("*").alias("documents"))
    shares = lookup_join(holders, hosts, ["host"], "inner", salt_from=["line"])
    common = shares.where(100 * F.col("count") > common_percent * F.col("documents")).select("host", "line")
    placed = measured.select("row", "host", F.inline(F.arrays_zip("line_keys", "line_words", "line_numbers"))).withColumnRenamed("line_keys", "line")
    removed = lookup_join(placed, common, ["host", "line"], "left_semi", salt_from=["row"])
    removed = removed.groupBy("row").agg(F.sum("line_words").alias("common_words"), F.collect_list("line_numbers").alias("common_lines"))
    judged = measured.select("row", "doc_id", *COUNTS).join(removed, "row", "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    common_words = F.coalesce("common_words", F.lit(0))
    return judged.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), common_words.alias("common_words"), (~failed & (2 * common_words <= F.col("n_words"))).alias("kept"), "common_lines"
    )


@F.pandas_udf(StringType())
def _drop_lines(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    def rest(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None or gone is None:
            return text
        dropped = set(gone.tolist())
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in dropped)

    return pd.Series([rest(*pair) for pair in zip(texts, numbers, strict=True)], dtype=object)


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers (from 0); null numbers leave it as it is."""
    return _drop_lines(text, numbers)
