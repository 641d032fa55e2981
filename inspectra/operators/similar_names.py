"""Names that may be spellings of one another, and one standard name for each such group.

Similar names can differ in so many letters that no key is sure to bring them together,
so all names are compared, in blocks of a few thousand. Only blocks whose lengths
can be similar meet, and within them the letters that two names have in common, in any
order, bound their similarity from above. What is left is scored for many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.similarity import normalize_raw_city
from inspectra.session import cpu_partitions, cut_lineage

BLOCK_NAMES = 2048
# Letters are counted in this many groups; rare letters share one, which only loosens the bound.
LETTER_GROUPS = 48
PAIRS_AT_ONCE = 1 << 18
_BLOCK = "block long, shortest int, longest int, names array<string>, texts array<string>"


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of names, which come in order of length."""
    part, place, rows = TaskContext.get().partitionId() << 32, 0, []

    def packed() -> pa.RecordBatch:
        names, texts = zip(*rows, strict=True)
        values = [[part + place], [len(texts[0])], [len(texts[-1])], [names], [texts]]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
        return pa.record_batch([pa.array(v, t) for v, t in zip(values, types, strict=True)], ["block", "shortest", "longest", "names", "texts"])

    for batch in batches:
        for row in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist(), strict=True):
            rows.append(row)
            if len(rows) == BLOCK_NAMES:
                yield packed()
                place, rows = place + 1, []
    if rows:
        yield packed()


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.array([len(t) for t in texts])


def _table(codes: np.ndarray, lengths: np.ndarray, filler: int) -> np.ndarray:
    """The codes as one row per text, filled up on the right."""
    rows = np.full((len(lengths), max(int(lengths.max(initial=0)), 1)), filler)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = codes
    return rows


def common_lengths(left: np.ndarray, places: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Lengths of the longest common subsequences of many pairs of texts.

    ``left`` has the letter codes of each pair's first text as one row. ``right`` is the number of its second text
    in ``places``, which holds for each text and code where the letter stands, as bits of one or more words. A zero bit
    in ``state`` marks where the subsequence grows; adding carries it on to the next place, from word to word
    where texts are long.
    """
    words = places.shape[2]
    state = np.full((len(right), words), ~np.uint64(0))
    for letters in left.T:
        marks = places[right, letters]
        carry = np.zeros(len(right), np.uint64)
        for k in range(words):
            met = state[:, k] & marks[:, k]
            moved = state[:, k] + met
            over = moved < met
            moved += carry
            carry = (over | (moved < carry)).astype(np.uint64)
            state[:, k] = moved | (state[:, k] - met)
    return 64 * words - np.bitwise_count(state).sum(axis=1, dtype=np.int64)


def _letter_places(codes: np.ndarray, lengths: np.ndarray, alphabet: int) -> np.ndarray:
    """For each text and letter code the places of the letter, as bits; the last code stands for no letter."""
    places = np.zeros((len(lengths), alphabet + 1, -(-max(int(lengths.max(initial=0)), 1) // 64)), np.uint64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    np.bitwise_or.at(places, (owner, codes, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    return places


def pair_scores(left: list[str], right: list[str]) -> np.ndarray:
    """The score of each text in ``left`` with the one at the same place in ``right``; 0 where both are empty."""
    scores = np.zeros(len(left))
    for start in range(0, len(left), BLOCK_NAMES):
        part = slice(start, start + BLOCK_NAMES)
        (left_codes, left_lengths), (right_codes, right_lengths) = _letters(left[part]), _letters(right[part])
        alphabet, codes = np.unique(np.concatenate([left_codes, right_codes]), return_inverse=True)
        rows = _table(codes[: len(left_codes)], left_lengths, len(alphabet))
        places = _letter_places(codes[len(left_codes) :], right_lengths, len(alphabet))
        common = common_lengths(rows, places, np.arange(len(rows)))
        scores[part] = 200.0 * common / np.maximum(left_lengths + right_lengths, 1)
    return scores


def similar_texts(left: list[str], right: list[str], threshold: float, same: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places in ``left`` and ``right`` and scores of all pairs of at least ``threshold``, and how many pairs were scored.

    ``same`` says that both are one list, of which each pair is wanted once.
    """
    (left_codes, left_lengths), (right_codes, right_lengths) = _letters(left), _letters(right)
    alphabet, codes = np.unique(np.concatenate([left_codes, right_codes]), return_inverse=True)
    left_codes, right_codes = codes[: len(left_codes)], codes[len(left_codes) :]
    total = left_lengths[:, None] + right_lengths
    # No count exceeds the longest text; small numbers are compared several times faster.
    kind = np.min_scalar_type(max(left_lengths.max(initial=0), right_lengths.max(initial=0)))
    shared = np.zeros(total.shape, kind)
    counts = [
        np.bincount(np.repeat(np.arange(len(n)), n) * LETTER_GROUPS + c % LETTER_GROUPS, minlength=len(n) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS).T.astype(kind)
        for c, n in ((left_codes, left_lengths), (right_codes, right_lengths))
    ]
    for own, other in zip(*counts, strict=True):
        if own.any() and other.any():
            shared += np.minimum(own[:, None], other)
    possible = (200.0 * shared >= threshold * total) & (total > 0)
    if same:
        possible = np.triu(possible, 1)
    first, second = np.nonzero(possible)
    rows = _table(left_codes, left_lengths, len(alphabet))
    places = _letter_places(right_codes, right_lengths, len(alphabet))
    scores = np.empty(len(first))
    for start in range(0, len(first), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        a, b = first[part], second[part]
        letters = rows[a, : left_lengths[a].max()]
        scores[part] = 200.0 * common_lengths(letters, places, b) / total[a, b]
    near = scores >= threshold
    return first[near], second[near], scores[near], len(first)


def similar_names(names: DataFrame, threshold: float = 80.0) -> DataFrame:
    """All pairs (``name_a`` < ``name_b`` by code points) of the distinct texts in ``name`` with a ``score`` of at least ``threshold``.

    The score is that of :mod:`inspectra.functions.similarity`, from 0 to 100, after case and outer white space are
    evened out. ``threshold`` is above 0, at most 100. Null names take no part, and empty ones are similar to none.
    """
    if not 0 < threshold <= 100:
        raise ValueError("the threshold must be above 0 and at most 100")
    spark = names.sparkSession
    texts = cut_lineage(names.select("name", normalize_raw_city(F.col("name")).alias("text")).where("text != ''"), "names")
    in_order = texts.repartitionByRange(-(-texts.count() // BLOCK_NAMES) or 1, F.length("text"), "text", "name")
    blocks = cut_lineage(in_order.sortWithinPartitions(F.length("text"), "text", "name").mapInArrow(_pack, _BLOCK), "blocks")
    # Blocks are in order of length, so the second of a pair holds the longer names.
    reach = F.floor(F.col("longest") * ((200.0 - threshold) / threshold) + 1e-6).cast("int")
    reached = blocks.select(F.col("block").alias("left"), F.explode(F.sequence("shortest", F.greatest(reach, "shortest"))).alias("length"))
    held = blocks.select(F.col("block").alias("right"), F.explode(F.sequence("shortest", "longest")).alias("length"))
    meetings = reached.join(held, "length").where(F.col("left") <= F.col("right")).select("left", "right").distinct()
    content = [blocks.select(F.col("block").alias(side), F.struct("names", "texts").alias(f"{side}_block")) for side in ("left", "right")]
    tasks = meetings.join(content[0], "left").join(content[1], "right").repartition(cpu_partitions(spark))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                left, right = row["left_block"], row["right_block"]
                first, second, scores, _ = similar_texts(left["texts"], right["texts"], threshold, row["left"] == row["right"])
                pairs = [sorted((left["names"][a], right["names"][b])) for a, b in zip(first, second, strict=True)]
                columns = [pa.array([p[side] for p in pairs], pa.string()) for side in (0, 1)]
                yield pa.record_batch([*columns, scores], ["name_a", "name_b", "score"])

    return tasks.mapInArrow(compare, "name_a string, name_b string, score double")


def standard_names(names: DataFrame, threshold: float = 90.0) -> DataFrame:
    """``name`` and its ``standard`` for all distinct texts in ``name``, which occur ``total`` times.

    Names are taken by falling ``total``, then by code points. Each joins the standard name before it with the
    highest score of at least ``threshold`` (ties: the one taken first), or else becomes a standard name.
    Whether it does only depends on similar names taken before it, so all names whose earlier
    ones are settled are settled together, in few rounds.
    """
    names = cut_lineage(names.select("name", F.struct((-F.col("total")).alias("less"), "name").alias("turn")), "names")
    pairs = similar_names(names, threshold)
    both = pairs.union(pairs.select("name_b", "name_a", "score")).toDF("name", "earlier", "score")
    turns = names.toDF("earlier", "earlier_turn")
    links = cut_lineage(both.join(names, "name").join(turns, "earlier").where("earlier_turn < turn").select("name", "earlier", "earlier_turn", "score"), "links")
    settled = names.join(links, "name", "left_anti").select("name", F.lit(True).alias("is_standard"))
    settled = cut_lineage(settled, "settled")
    open_links = links
    while not open_links.isEmpty():
        known = open_links.join(settled.toDF("earlier", "is_standard"), "earlier", "left")
        state = known.groupBy("name").agg(F.bool_or("is_standard").alias("joins"), F.count_if(F.col("is_standard").isNull()).alias("waits"))
        new = state.where("joins OR waits = 0").select("name", (~F.coalesce("joins", F.lit(False))).alias("is_standard"))
        new = cut_lineage(new, "settled")
        open_links = cut_lineage(open_links.join(new, "name", "left_anti"), "links")
        settled = settled.union(new)
    standards = settled.where("is_standard").select(F.col("name").alias("earlier"))
    best = links.join(standards, "earlier").groupBy("name").agg(F.min(F.struct((-F.col("score")).alias("less"), "earlier_turn", "earlier")).alias("best"))
    return names.join(best, "name", "left").select("name", F.coalesce("best.earlier", "name").alias("standard"))
