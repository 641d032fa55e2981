"""Packing tokenized documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.llm.bpe import text_encoder
from inspectra.llm.ragged import row_slices, sums_per_row
from inspectra.llm.tables import keyed_texts, with_id
from inspectra.session import cut_lineage


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut what is longer than ``limit`` tokens.

    Rows: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length`` and ``tokens`` (ids as little-endian unsigned 32-bit
    integers). Only the first piece of a cut document is shorter than ``limit``.
    A null or empty text is one piece that holds only ``end_id``.
    """
    texts = keyed_texts(docs, id_column, text_column)
    schema = with_id(texts, "piece int, start long, length long, tokens binary")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for rows in row_slices(batches, "text"):
            entries, bounds, _ = encoder.entries(rows.column("text"))
            sizes = sums_per_row(encoder.table.counts[entries], bounds) + 1
            ends = np.cumsum(sizes)
            ids = np.full(ends[-1], end_id, "<u4")
            inner = np.ones(len(ids), bool)
            inner[ends - 1] = False
            ids[inner] = encoder.table.ids(entries)
            pieces = -(-sizes // limit)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * limit
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * limit)
            length = np.where(piece == 0, first[row], limit)
            offsets = np.append(0, np.cumsum(length) * 4).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            columns = [rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), tokens]
            yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(cut, schema)


def pack_sequences(pieces: DataFrame, limit: int = 1024, group_rows: int = 25_000, max_steps: int = 1_000) -> DataFrame:
    """Place pieces with a ``length`` of 1 to ``limit`` into as few sequences of ``limit`` tokens as it can.

    Returns ``pieces`` with ``sequence_id`` and ``offset``; the pieces of a sequence
    follow one another without gaps from offset 0. Pieces are dealt by hash into
    groups of about ``group_rows``, which are packed independently: at most the
    last sequences of a group are poorly filled. ``max_steps`` bounds the dead ends
    in each search for a better packing, never the pieces that are packed. An empty
    table gives an empty result.
    """
    pieces = cut_lineage(pieces, "pieces")
    groups = max(1, math.ceil(pieces.count() / group_rows))
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group.pop("packing_group").iloc[0])
        sequence, offset = place(group["length"].to_numpy(), limit, max_steps)
        return group.assign(sequence_id=sequence + (number << 32), offset=offset)

    return dealt.groupBy("packing_group").applyInPandas(pack, schema)


def place(lengths: np.ndarray, limit: int, max_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of every length."""
    bins = pack_bins(Counter(lengths.tolist()), limit, max_steps)
    waiting: dict[int, list[int]] = defaultdict(list)
    for index, length in enumerate(lengths.tolist()):
        waiting[length].append(index)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, filling in enumerate(bins):
        used = 0
        for length in filling:
            index = waiting[length].pop()
            sequence[index], offset[index] = number, used
            used += length
    return sequence, offset


def best_fit(counts: Counter[int], limit: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    open_bins: dict[int, list[list[int]]] = defaultdict(list)
    rooms = 0  # bit r is set while a bin with room r is open
    bins: list[list[int]] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                chosen = open_bins[room].pop()
                if not open_bins[room]:
                    rooms &= ~(1 << room)
            else:
                room, chosen = limit, []
                bins.append(chosen)
            chosen.append(length)
            if room > length:
                open_bins[room - length].append(chosen)
                rooms |= 1 << (room - length)
    return [tuple(b) for b in bins]


def fewest_bins(counts: Counter[int], limit: int) -> int:
    """A lower bound: lengths above half a bin never share one, and the others only fit into the room these leave."""
    sizes = np.array(sorted(s for s, n in counts.items() if n), np.int64)
    numbers = np.array([counts[s] for s in sizes.tolist()], np.int64)
    many, total = np.append(0, np.cumsum(numbers)), np.append(0, np.cumsum(sizes * numbers))
    half = np.searchsorted(sizes, limit // 2, side="right")
    low = np.arange(half + 1)  # lengths from this place on count; a bin whose room is smaller than them is full
    full = np.maximum(np.searchsorted(sizes, limit - np.append(sizes, limit)[low], side="right"), half)
    full[half] = half
    room = (many[full] - many[half]) * limit - (total[full] - total[half])
    return int((many[-1] - many[half] + np.maximum(-(-(total[half] - total[low] - room) // limit), 0)).max())


def pack_bins(counts: Counter[int], limit: int, max_steps: int, set_bins: int = 24) -> list[tuple[int, ...]]:
    """Best fit, improved by bin completion on sets of its bins that are small enough to search.

    First every set gets a like share of all bins with room, from the worst filled
    to the best, then the worst filled ones are searched together, in larger sets
    when a smaller one saves no bin.
    """
    bins = best_fit(counts, limit)
    least = fewest_bins(counts, limit)
    room = lambda filling: limit - sum(filling)

    def search(chosen: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        if sum(map(room, chosen)) < limit:
            return chosen
        better = complete_bins(Counter(length for b in chosen for length in b), limit, max_steps)
        return better if len(better) < len(chosen) else chosen

    if len(bins) > least:
        bins.sort(key=room, reverse=True)
        loose = sum(room(b) > 0 for b in bins)
        sets = -(-loose // set_bins)
        bins = [b for k in range(sets) for b in search(bins[k:loose:sets])] + bins[loose:]
    size = set_bins
    while len(bins) > least and size <= min(32 * set_bins, 2 * len(bins)):
        bins.sort(key=room, reverse=True)
        worst = bins[:size]
        better = search(worst)
        if len(better) < len(worst):
            bins[:size] = better
        else:
            size *= 2
    return bins


def _fillings(counts: Counter[int], limit: int, most_waste: int, width: int = 64) -> list[tuple[int, ...]]:
    """Undominated fillings of the bin that holds the largest remaining length, least waste first."""
    sizes = sorted((s for s, n in counts.items() if n), reverse=True)
    largest = sizes[0]
    found: list[tuple[int, ...]] = []
    tries = 0

    def extend(chosen: tuple[int, ...], room: int, at: int) -> None:
        nonlocal tries
        while at < len(sizes) and (sizes[at] > room or chosen.count(sizes[at]) >= counts[sizes[at]]):
            at += 1
        if at == len(sizes):
            if room <= most_waste:
                found.append(chosen)
            return
        for k in range(at, len(sizes)):
            tries += 1
            if len(found) >= width or tries > 20 * width:
                return
            size = sizes[k]
            if size <= room and chosen.count(size) < counts[size]:
                extend((*chosen, size), room - size, k)

    extend((largest,), limit - largest, 0)

    def dominated(filling: tuple[int, ...]) -> bool:
        """Whether one unused length could replace one or two of its lengths and waste less, or as much with fewer."""
        room = limit - sum(filling)
        rest = filling[1:]
        singles = {(x, 1) for x in rest}
        pairs = {(x + y, 2) for i, x in enumerate(rest) for y in rest[i + 1 :]} if len(rest) <= 16 else set()
        unused = [s for s in sizes if counts[s] > filling.count(s)]
        return any(total + (parts == 1) <= s <= total + room for total, parts in singles | pairs for s in unused)

    if any(sum(f) == limit and len(f) <= 2 for f in found):
        return [next(f for f in found if sum(f) == limit and len(f) <= 2)]
    return sorted((f for f in found if not dominated(f)), key=lambda f: limit - sum(f)) or found[:1]


def complete_bins(counts: Counter[int], limit: int, max_steps: int) -> list[tuple[int, ...]]:
    """Bin completion: branch on the fillings around the largest length, bounded by the waste a better packing may have.

    The best-fit packing is the first incumbent. The search ends when the
    incumbent meets the lower bound, or after ``max_steps`` dead ends.
    """
    best = best_fit(counts, limit)
    total = sum(size * n for size, n in counts.items())
    least = fewest_bins(counts, limit)
    if len(best) <= least:
        return best
    left = Counter(counts)
    path: list[tuple[int, ...]] = []
    waste, steps = 0, 0
    branches = [iter(_fillings(left, limit, (len(best) - 1) * limit - total))]
    while branches and len(best) > least and steps < max_steps:
        allowed = (len(best) - 1) * limit - total
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            steps += 1
            if path:
                undone = path.pop()
                left.update(undone)
                waste -= limit - sum(undone)
            continue
        if waste + limit - sum(filling) > allowed:
            steps += 1
            continue
        left.subtract(filling)
        path.append(filling)
        waste += limit - sum(filling)
        if any(left.values()):
            branches.append(iter(_fillings(left, limit, allowed - waste)))
        else:
            best = list(path)
            branches.append(iter(()))
    return best
