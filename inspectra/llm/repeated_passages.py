"""Removing passages that occur more than once in a corpus, byte for byte, with suffix arrays.

Every string of ``length`` bytes belongs to the seed with the smallest hash inside
it, so equal strings belong to equal seeds. A document is thus divided into
stretches of neighbouring strings with one seed. Stretches whose seed occurs once
hold nothing repeated, and where all stretches of a seed are equal everything is.
The other stretches go, without copies, to the shard of their seed, where a suffix
array finds the strings that start in more than one place. Where a seed has more
text around it than a shard holds, its strings are dealt and counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.ragged import SpanHashes, flat_text, mix, row_slices
from inspectra.llm.suffix_array import common_prefixes, suffix_array
from inspectra.llm.tables import keyed_texts, with_id
from inspectra.session import cut_lineage

SEED_BYTES = 64
SHARD_BYTES = 3 << 19


def _smallest_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring keys, from running minimums of blocks."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(keys.dtype).max, keys.dtype)
    padded[: len(keys)] = keys
    grid = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, seed_bytes: int = SEED_BYTES) -> tuple[np.ndarray, ...]:
    """Seed key, content key, row, start in the row and number of strings of every stretch."""
    count = len(data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SpanHashes(data)
    places = np.arange(len(data) - seed_bytes + 1)
    seeds = hashes.of(places, places + seed_bytes)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    chosen = _smallest_in_windows((seeds & ~low) | places.astype(np.uint64), length - seed_bytes + 1)[:count] & low
    row = np.searchsorted(offsets, np.arange(count), side="right") - 1
    whole = np.arange(count) + length <= offsets[row + 1]
    first = np.flatnonzero(whole & np.append(True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]))
    last = np.flatnonzero(whole & np.append((chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | ~whole[1:], True))
    seed = chosen[first].astype(np.int64)
    content = mix(hashes.of(first, last + length) + (seed - first).astype(np.uint64))
    return seeds[seed].view(np.int64), content.view(np.int64), row[first], first - offsets[row[first]], last - first + 1


def repeated_strings(parts: list[bytes], strings: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Which starts in the joined ``parts`` begin a string of ``length`` bytes that starts elsewhere too.

    ``strings`` counts the starts that each part has, and ``copies`` how often it
    occurs. Parts are followed by a separator in the result.
    """
    sizes = np.array([len(p) + 1 for p in parts])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.uint16) + 2
    text[begins + sizes - 1] = 1
    text = np.append(text, np.uint16(0))
    fresh = np.zeros(len(text), bool)
    fresh[begins] = True
    order = suffix_array(text)
    shared = common_prefixes(text, order, fresh, int(sizes.max())) >= length
    found = shared.copy()
    found[order[:-1]] |= shared[order[1:]]
    inside = np.zeros(len(text) + 1, np.int32)
    inside[begins] += 1
    np.subtract.at(inside, begins + strings, 1)
    several = np.zeros(len(text) + 1, np.int32)
    several[begins] += copies > 1
    np.subtract.at(several, begins + strings, (copies > 1).astype(np.int32))
    return ((found | (np.cumsum(several[:-1]) > 0)) & (np.cumsum(inside[:-1]) > 0))[:-1]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate(([0], marks.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches and cut them between seeds, at about SHARD_BYTES."""
    held: list[pa.RecordBatch] = []
    size = 0
    for rows in row_slices(batches, "content"):
        held.append(rows)
        size += rows.nbytes
        if size >= SHARD_BYTES:
            table = pa.Table.from_batches(held)
            seeds = table.column("seed").to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))
            if cut:
                yield table.slice(0, cut)
            rest = table.slice(cut).combine_chunks().to_batches()
            held, size = list(rest), sum(r.nbytes for r in rest) if cut else 0
    if held:
        yield pa.Table.from_batches(held)


def _counted_strings(sources: DataFrame, length: int) -> DataFrame:
    """The runs of repeated strings in the listed stretches of texts, from a count of every string's hash."""

    def hash_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            data, offsets = flat_text(rows.column("text"))
            hashes = SpanHashes(data)
            lists = rows.column("stretches")
            parts = lists.flatten()
            begin = np.repeat(offsets[:-1], np.diff(lists.offsets.to_numpy())) + parts.field("start").to_numpy()
            strings = parts.field("strings").to_numpy().astype(np.int64)
            part = np.repeat(np.arange(len(strings)), strings)
            at = np.arange(len(part)) - np.repeat(np.cumsum(strings) - strings, strings)
            keys = hashes.of(begin[part] + at, begin[part] + at + length).view(np.int64)
            columns = [parts.field(c).take(pa.array(part)) for c in ("seed", "stretch", "copies")]
            yield pa.record_batch([*columns, pa.array(at, pa.int32()), pa.array(keys)], ["seed", "stretch", "copies", "at", "string"])

    # Both sides are stored first, so that the rows of a frequent string can be split in the join.
    strings = cut_lineage(sources.mapInArrow(hash_strings, "seed long, stretch long, copies long, at int, string long"), "strings")
    repeated = cut_lineage(strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string"), "repeated-strings")
    found = strings.join(repeated, "string", "left_semi").groupBy("seed", "stretch").agg(F.array_sort(F.collect_list("at")).alias("at"))
    after = F.transform("at", lambda x: x + 1)
    runs = F.arrays_zip(F.array_except("at", after).alias("first"), F.array_except(after, F.col("at")).alias("last"))
    return found.select("seed", "stretch", F.explode(runs).alias("run")).select("seed", "stretch", F.col("run")["first"].alias("first"), F.col("run")["last"].alias("last"))


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", seed_limit: int = SHARD_BYTES) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else in the corpus.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept`` (the remaining bytes) and ``kept_sha256``.
    Strings never cross documents, may overlap, and are judged on the input; all
    their copies go, the first included. Null texts count as empty, and texts
    shorter than ``length`` lose nothing. Rows that are equal in id and text are
    copies of each other. Seeds with more than ``seed_limit`` bytes around them are
    not put into one shard; the result does not depend on it.
    """
    texts = keyed_texts(docs, id_column, text_column).withColumns({"id_key": F.xxhash64("doc_id"), "text_key": F.xxhash64("text")})

    def divide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            seed, key, row, start, strings = stretches(*flat_text(rows.column("text")), length)
            at = pa.array(row)
            columns = [pa.array(seed), pa.array(key), rows.column("id_key").take(at), rows.column("text_key").take(at), pa.array(start, pa.int32()), pa.array(strings, pa.int32())]
            yield pa.record_batch(columns, ["seed", "stretch", "id_key", "text_key", "start", "strings"])

    fields = "seed long, stretch long, id_key long, text_key long, start int, strings int"
    found = cut_lineage(texts.select("text", "id_key", "text_key").mapInArrow(divide, fields), "stretches")
    seeds = found.groupBy("seed").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"), (F.sum(F.col("strings") + length) > seed_limit).alias("frequent"))
    seeds = seeds.where("n > 1")
    # Stored first, so that the join has nothing but shuffles below it and a frequent seed's rows can be split.
    repeated = cut_lineage(found.join(cut_lineage(seeds.drop("n"), "seeds"), "seed"), "repeated")

    place = F.struct("id_key", "text_key", "start", "strings")

    def sources(chosen: DataFrame) -> DataFrame:
        """The texts that hold the chosen stretches, each stretch in one of them."""
        distinct = chosen.groupBy("seed", "stretch").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
        wanted = distinct.groupBy("place.id_key", "place.text_key").agg(
            F.collect_list(F.struct("seed", "stretch", "copies", "place.start", "place.strings")).alias("stretches")
        )
        # Repeated rows have one text: either serves.
        return texts.select("text", "id_key", "text_key").join(wanted, ["id_key", "text_key"]).select("text", "stretches")

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            data, offsets = flat_text(rows.column("text"))
            lists = rows.column("stretches")
            parts = lists.flatten()
            begin = np.repeat(offsets[:-1], np.diff(lists.offsets.to_numpy())) + parts.field("start").to_numpy()
            end = begin + parts.field("strings").to_numpy() + length - 1
            raw = data.tobytes()
            content = pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.record_batch([*(parts.field(c) for c in ("seed", "stretch", "copies", "strings")), content], fetched)

    fetched = ["seed", "stretch", "copies", "strings", "content"]
    contents = sources(repeated.where("mixed AND NOT frequent")).mapInArrow(fetch, "seed long, stretch long, copies long, strings int, content binary")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            parts = shard.column("content").to_pylist()
            marks = repeated_strings(parts, shard.column("strings").to_numpy(), shard.column("copies").to_numpy(), length)
            starts, ends = _runs(marks)
            begins = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
            part = np.searchsorted(begins, starts, side="right") - 1
            columns = [shard.column(c).combine_chunks().take(pa.array(part)) for c in ("seed", "stretch")]
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
            spans = [pa.array(x - begins[part], pa.int32()) for x in (starts, ends)]
            yield pa.record_batch([*columns, *spans], ["seed", "stretch", "first", "last"])

    shards = contents.repartition("seed").sortWithinPartitions("seed")
    marked = shards.mapInArrow(compare, "seed long, stretch long, first int, last int").distinct()
    marked = marked.unionByName(_counted_strings(sources(repeated.where("mixed AND frequent")), length))
    partly = repeated.where("mixed").join(marked, ["seed", "stretch"])
    begin, end = F.col("start") + F.col("first"), F.col("start") + F.col("last") + length - 1
    spans = partly.select("id_key", "text_key", begin.alias("begin"), end.alias("end")).unionByName(
        repeated.where("NOT mixed").select("id_key", "text_key", F.col("start").alias("begin"), (F.col("start") + F.col("strings") + length - 1).alias("end"))
    )
    removed = spans.groupBy("id_key", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            data, offsets = flat_text(rows.column("text"))
            lists = rows.column("spans").fill_null([])
            row = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            parts = lists.flatten()
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, offsets[row] + parts.field("begin").to_numpy(), 1)
            np.subtract.at(depth, offsets[row] + parts.field("end").to_numpy(), 1)
            gone = np.cumsum(depth[:-1]) > 0
            kept, counts, runs, digests = [], [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = gone[a:b]
                left = data[a:b][~own].tobytes()
                kept.append(left)
                counts.append(b - a - len(left))
                runs.append(len(_runs(own)[0]) if counts[-1] else 0)
                digests.append(hashlib.sha256(left).hexdigest())
            columns = [pa.array(np.diff(offsets)), pa.array(counts, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests)]
            yield pa.record_batch([rows.column("doc_id"), *columns], schema.names)

    joined = texts.join(removed, ["id_key", "text_key"], "left").select("doc_id", "text", "spans")
    schema = with_id(joined, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return joined.mapInArrow(strip, schema)
