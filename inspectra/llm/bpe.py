"""Byte-pair encoding over flat byte arrays.

``piece_spans`` finds the pre-tokens of many texts at once. ``PieceTable``
remembers the ids of every distinct pre-token that a worker has met, so only
new ones are merged. ``RankMerger`` merges batches of pre-tokens in step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from inspectra.llm.ragged import SpanHashes, flat_text, mix

LETTER, NUMBER, SPACE, OTHER = range(4)

# The characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    table = _character_kinds()
    kinds = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        padded = np.concatenate((data, np.zeros(3, np.uint8)))
        second, third, fourth = (padded[lead + k].astype(np.int32) & 63 for k in (1, 2, 3))
        two, four = first < 0xE0, first >= 0xF0
        point = np.where(two, (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third)
        point = np.where(four, (first & 7) << 18 | second << 12 | third << 6 | fourth, point)
        found = table[point]
        kinds[lead] = found
        kinds[lead + 1] = found
        kinds[lead[~two] + 2] = found[~two]
        kinds[lead[four] + 3] = found[four]
    return kinds


def special_spans(data: np.ndarray, offsets: np.ndarray, special: bytes) -> np.ndarray:
    """Where a special string stands inside one text, leftmost first and without overlaps."""
    found, raw, at = [], data.tobytes(), 0
    while special and (at := raw.find(special, at)) >= 0:
        row_end = offsets[np.searchsorted(offsets, at, side="right")]
        inside = at + len(special) <= row_end
        if inside:
            found.append(at)
        at += len(special) if inside else 1
    return np.array(found, np.int64)


def piece_spans(data: np.ndarray, offsets: np.ndarray, special: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of every text.

    They are the successive matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    A ``special`` string is a piece of its own, and the text on either side of
    it is split as if it stood alone.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = _byte_kinds(data)
    edge = np.zeros(size + 4, bool)
    edge[offsets] = True
    specials = special_spans(data, offsets, special)
    edge[specials] = True
    edge[specials + len(special)] = True
    start = np.ones(size + 4, bool)
    start[1:size] = (kinds[1:] != kinds[:-1]) | edge[1:size]

    # A white-space run before other text gives up its last character, which
    # joins that text if it is a plain space.
    after = np.flatnonzero(start[1:size] & ~edge[1:size] & (kinds[:-1] == SPACE)) + 1
    last = after - 1
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    start[last] = True
    joined = after[data[after - 1] == 32]
    start[joined] = False

    # Contractions: an apostrophe that starts a piece takes the letters of its ending.
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    mark = np.flatnonzero((data == 39) & start[:size])
    mark = mark[~edge[mark + 1]]
    one, two = padded[mark + 1], padded[mark + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    long &= ~edge[mark + 2]
    start[mark[short | long] + 1] = False
    start[mark[short] + 2] = True
    start[mark[long] + 3] = True

    for at in specials:
        start[at + 1 : at + len(special)] = False
    starts = np.flatnonzero(start[:size])
    return starts, np.append(starts[1:], size)


class RankMerger:
    """Merges the lowest-ranked adjacent pair of every sequence in a batch, step by step.

    ``pairs`` lists (left id, right id, merged id) in order of rank, and
    ``byte_ids`` gives the starting symbol of each byte value.
    """

    NONE = np.iinfo(np.int32).max
    SLOT_BITS = 21
    LONG = 256

    def __init__(self, pairs: np.ndarray, byte_ids: np.ndarray):
        self.byte_ids = byte_ids.astype(np.int32)
        keys = pairs[:, 0].astype(np.uint64) << np.uint64(32) | pairs[:, 1].astype(np.uint64)
        self._merged = pairs[:, 2].astype(np.int32)
        self._slot_rank = np.full(1 << self.SLOT_BITS, self.NONE, np.int32)
        self._slot_key = np.full(1 << self.SLOT_BITS, 2**64 - 1, np.uint64)
        slots = self._slots(keys)
        _, first = np.unique(slots, return_index=True)
        self._slot_key[slots[first]] = keys[first]
        self._slot_rank[slots[first]] = first
        spilled = np.setdiff1d(np.arange(len(keys)), first)
        order = spilled[np.argsort(keys[spilled])]
        self._spilled_keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._spilled_ranks = np.append(order, self.NONE).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE where the pair never merges (a symbol below zero is padding)."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32).astype(np.uint64)
        slots = self._slots(keys)
        held = self._slot_key[slots]
        found = np.where(held == keys, self._slot_rank[slots], self.NONE)
        other = np.nonzero((held != keys) & (held != np.uint64(2**64 - 1)))
        if len(other[0]) and len(self._spilled_keys) > 1:
            at = np.searchsorted(self._spilled_keys, keys[other])
            at = np.minimum(at, len(self._spilled_keys) - 1)
            found[other] = np.where(self._spilled_keys[at] == keys[other], self._spilled_ranks[at], self.NONE)
        return found

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge all rows of a matrix padded with -1; each step applies one pair in every unfinished row."""
        result = np.full_like(symbols, -1)
        rows = np.arange(len(symbols))
        ranks = self.ranks(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            if ranks.shape[1] == 0:
                result[rows, : symbols.shape[1]] = symbols
                break
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best != self.NONE
            result[rows[~live], : symbols.shape[1]] = symbols[~live]
            rows, symbols, ranks, at, best = rows[live], symbols[live], ranks[live], at[live], best[live]
            if not len(rows):
                break
            here = np.arange(len(rows))
            symbols[here, at] = self._merged[best]
            columns = np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, columns + (columns > at[:, None]), axis=1)
            if symbols.shape[1] == 1:
                ranks = ranks[:, :0]
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for near in (at - 1, at):
                inside = (near >= 0) & (near < ranks.shape[1])
                row, column = here[inside], near[inside]
                ranks[row, column] = self.ranks(symbols[row, column], symbols[row, column + 1])
        return result

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one very long sequence; each step applies its lowest-ranked pair at every place."""
        ranks = self.ranks(symbols[:-1], symbols[1:])
        while len(ranks) and (best := ranks.min()) != self.NONE:
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.append(True, np.diff(at) != 1))
            first = np.searchsorted(run, run)
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self._merged[best]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols = symbols[keep]
            ranks = np.append(ranks, self.NONE)[keep][: len(symbols) - 1]
            near = np.unique(np.concatenate((at - 1, at)))
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.ranks(symbols[near], symbols[near + 1])
        return symbols

    def __call__(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        lengths = np.array([len(p) for p in pieces], np.int64)
        for k in np.flatnonzero(lengths > self.LONG):
            out[k] = self._merge_long(self.byte_ids[np.frombuffer(pieces[k], np.uint8)])
        order = np.argsort(lengths, kind="stable")
        order = order[(lengths[order] <= self.LONG) & (lengths[order] > 0)]
        for part in np.split(order, np.searchsorted(lengths[order], [5, 9, 13, 17, 25, 33, 65, 129])):
            for rows in np.split(part, range(20_000, len(part), 20_000)):
                if not len(rows):
                    continue
                own = lengths[rows]
                filled = np.arange(own.max()) < own[:, None]
                symbols = np.full(filled.shape, -1, np.int32)
                symbols[filled] = self.byte_ids[np.frombuffer(b"".join([pieces[k] for k in rows]), np.uint8)]
                merged = self._merge_rows(symbols)
                counts = (merged >= 0).sum(axis=1)
                ends = np.cumsum(counts)
                flat = merged[merged >= 0]
                for k, start, end in zip(rows.tolist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                    out[k] = flat[start:end]
        return out


class PieceTable:
    """The ids of all distinct pieces that this worker has met, found by span hash.

    At ``max_pieces`` the table starts anew, so its memory stays bounded.
    """

    SLOT_BITS = 20

    def __init__(self, encode: Callable[[Sequence[bytes]], Sequence[Sequence[int]]], fixed: dict[bytes, int] | None = None, max_pieces: int = 1_000_000):
        self._encode, self._fixed, self._max = encode, fixed or {}, max_pieces
        self._reset()

    def _reset(self) -> None:
        self._known: dict[int, int] = {}
        self._slot_key = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self._slot_entry = np.full(1 << self.SLOT_BITS, -1, np.int32)
        self.counts = np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _add(self, keys: list[int], pieces: list[bytes]) -> None:
        ids = [np.asarray(x, np.int32) for x in self._encode(pieces)]
        for k, piece in enumerate(pieces):
            if piece in self._fixed:
                ids[k] = np.array([self._fixed[piece]], np.int32)
        counts = np.array([len(x) for x in ids], np.int64)
        base = len(self._ids)
        self._known.update(zip(keys, range(len(self.counts), len(self.counts) + len(keys)), strict=True))
        self._starts = np.concatenate((self._starts, base + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self._ids = np.concatenate((self._ids, *ids))

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table entry of each piece; entries are valid until the next call."""
        if len(self._known) > self._max:
            self._reset()
        keys = SpanHashes(data).of(starts, ends)
        slots = (keys >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        entries = np.where(self._slot_key[slots] == keys, self._slot_entry[slots], -1)
        missed = np.flatnonzero(entries < 0)
        if len(missed):
            wanted, first, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            wanted_list = wanted.tolist()
            new = [k for k, key in enumerate(wanted_list) if key not in self._known]
            if new:
                raw, at = data.tobytes(), missed[first[new]]
                spans = zip(starts[at].tolist(), ends[at].tolist(), strict=True)
                self._add([wanted_list[k] for k in new], [raw[a:b] for a, b in spans])
            found = np.array([self._known[key] for key in wanted_list], np.int32)
            entries[missed] = found[back]
            self._slot_key[slots[missed]] = keys[missed]
            self._slot_entry[slots[missed]] = entries[missed]
        return entries

    def ids(self, entries: np.ndarray) -> np.ndarray:
        """The ids of the entries, one after another."""
        counts = self.counts[entries]
        ends = np.cumsum(counts)
        if not len(ends):
            return np.zeros(0, np.int32)
        return self._ids[np.repeat(self._starts[entries] - (ends - counts), counts) + np.arange(ends[-1])]


class TextEncoder:
    """Token counts and ids of whole text columns for a byte-level BPE tokenizer file (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocabulary = saved["model"]["vocab"]
        added = {token["content"].encode(): token["id"] for token in saved["added_tokens"]}
        if len(added) > 1:
            raise ValueError(f"{path} has more than one added token")
        self.special = next(iter(added), b"")
        splits = (m if isinstance(m, list) else m.split(" ") for m in saved["model"]["merges"])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in splits], np.int64)
        byte_ids = np.array([vocabulary[c] for c in _byte_letters()], np.int64)
        self.table = PieceTable(RankMerger(pairs, byte_ids), added)

    def entries(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The table entries of all pieces, where each text's pieces start (and the end), and the bytes per text."""
        data, offsets = flat_text(column)
        starts, ends = piece_spans(data, offsets, self.special)
        return self.table.entries(data, starts, ends), np.searchsorted(starts, offsets), np.diff(offsets)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and file."""
    return TextEncoder(path)


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or else the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
