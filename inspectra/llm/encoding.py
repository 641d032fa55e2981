"""Encoding whole texts to token ids and decoding ids to bytes, with a byte-level BPE rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.bpe import PieceTable, piece_spans
from inspectra.llm.ragged import flat_text, row_slices, sums_per_row
from inspectra.llm.tables import keyed_texts, with_id
from inspectra.session import cut_lineage

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The last bytes of a chunk may start pieces that the next bytes of the text would join to others.
UNSURE_BYTES = 16


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


@lru_cache(maxsize=2)
def _piece_table(path: str) -> PieceTable:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    return PieceTable(lambda pieces: encoding.encode_ordinary_batch([p.decode() for p in pieces], num_threads=1))


def _list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def encode_texts(
    docs: DataFrame, ranks_file: str, chunk_bytes: int = 1 << 16, overlap: int = 1 << 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text as ordinary text: ``doc_id`` and ``ids``, one row per row of ``docs``.

    A text longer than ``chunk_bytes`` is cut into chunks that overlap by
    ``overlap`` bytes and go to different tasks. Each chunk is split into
    pre-tokens on its own; a chunk takes over from the one before it at the
    first pre-token start that both found in their overlap, because from a
    shared start on the split is the same. A text with an overlap without a
    shared start (one word longer than the overlap) is encoded in one piece.
    Null and empty texts have no ids. ``ranks_file`` must exist on every executor.
    """
    texts = keyed_texts(docs, id_column, text_column)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    short, long = texts.where(size <= chunk_bytes), texts.where(size > chunk_bytes)
    # Written once, so that the row numbers hold when a lost task runs again.
    long = cut_lineage(long.withColumn("row", F.monotonically_increasing_id()), "long-texts")

    chunk_schema = with_id(long, "row long, chunk int, data binary, last boolean")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            for doc_id, row, text in zip(rows.column("doc_id"), rows.column("row").to_pylist(), rows.column("text").to_pylist(), strict=True):
                raw, start, chunk = text.encode(), 0, 0
                while start < len(raw):
                    end = _character_start(raw, start + chunk_bytes + overlap)
                    fields = ([doc_id.as_py()], [row], [chunk], [raw[start:end]], [end == len(raw)])
                    yield pa.record_batch([pa.array(v, f.type) for v, f in zip(fields, arrow_chunks, strict=True)], schema=arrow_chunks)
                    if end == len(raw):
                        break
                    start, chunk = _character_start(raw, start + chunk_bytes), chunk + 1

    arrow_chunks = _arrow_schema(chunk_schema)
    chunks = long.mapInArrow(cut, chunk_schema).repartition("row", "chunk")

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "data"):
            head, tail = [], []
            for raw, last in zip(rows.column("data").to_pylist(), rows.column("last").to_pylist(), strict=True):
                starts, _ = _split(raw)
                head.append(starts[starts < overlap])
                base = _character_start(raw, chunk_bytes)
                shared = starts[(starts >= base) & (starts < len(raw) - UNSURE_BYTES)] - base
                tail.append(shared[:0] if last else shared)
            lists = [_list_array(np.concatenate(x), np.array([len(y) for y in x])) for x in (head, tail)]
            yield pa.record_batch([*rows.columns, *lists], [*rows.schema.names, "head", "tail"])

    split_schema = with_id(long, "row long, chunk int, data binary, last boolean, head array<int>, tail array<int>")
    in_order = Window.partitionBy("row").orderBy("chunk")
    seam = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    seamed = chunks.mapInArrow(split, split_schema).withColumn("begin", F.when(F.col("chunk") == 0, 0).otherwise(seam))
    seamed = cut_lineage(
        seamed.select("doc_id", "row", "chunk", "data", "last", "begin", F.lead("begin").over(in_order).alias("next")), "chunks"
    )
    whole = seamed.groupBy("row").agg(F.count(F.when(F.col("begin").isNull(), 1)).alias("gaps"))
    broken = whole.where("gaps > 0").select("row")

    encoded_chunk = with_id(long, "row long, chunk int, ids array<int>")

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_table(ranks_file)
        for rows in row_slices(batches, "data"):
            ids = []
            columns = (rows.column(c).to_pylist() for c in ("data", "last", "begin", "next"))
            for raw, last, begin, after in zip(*columns, strict=True):
                starts, ends = _split(raw)
                stop = len(raw) if last else _character_start(raw, chunk_bytes) + after
                own = (starts >= begin) & (starts < stop)
                ids.append(table.ids(table.entries(np.frombuffer(raw, np.uint8), starts[own], ends[own])))
            values = _list_array(np.concatenate(ids), np.array([len(x) for x in ids]))
            yield pa.record_batch([rows.column("doc_id"), rows.column("row"), rows.column("chunk"), values], ["doc_id", "row", "chunk", "ids"])

    stitched = seamed.join(broken, "row", "left_anti").select(*seamed.columns).mapInArrow(encode_chunks, encoded_chunk)
    stitched = stitched.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    stitched = stitched.select("doc_id", F.flatten(F.col("parts.ids")).alias("ids"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_table(ranks_file)
        for rows in row_slices(batches, "text"):
            data, offsets = flat_text(rows.column("text"))
            starts, ends = piece_spans(data, offsets)
            entries = table.entries(data, starts, ends)
            counts = sums_per_row(table.counts[entries], np.searchsorted(starts, offsets))
            yield pa.record_batch([rows.column("doc_id"), _list_array(table.ids(entries), counts)], ["doc_id", "ids"])

    schema = with_id(texts, "ids array<int>")
    unsplit = long.join(broken, "row", "left_semi").select("doc_id", "text")
    return short.mapInArrow(encode, schema).unionByName(stitched).unionByName(unsplit.mapInArrow(encode, schema))


def _split(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    return piece_spans(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))


def _character_start(raw: bytes, at: int) -> int:
    """``at``, or the start of the character that contains it."""
    while 0 < at < len(raw) and raw[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(raw))


def _arrow_schema(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.BinaryArray:
    """The bytes of every token, at the place of its id."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary())


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` by joining the raw bytes of their tokens: ``encoded`` with the column ``decoded``.

    Null and empty lists decode to no bytes. The result is the encoded text's
    UTF-8; ids that cut a character apart still decode to their own bytes.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = _token_bytes(ranks_file)
        for rows in row_slices(batches, "ids"):
            column = rows.column("ids").fill_null([])
            # Arrow stores the taken tokens one after another, which is the decoded text.
            tokens = token_bytes.take(column.flatten())
            ends = np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False), dtype=np.int32)
            bounds = np.append(0, np.cumsum(np.diff(column.offsets.to_numpy())))
            offsets = np.append(np.int32(0), ends)[bounds]
            joined = tokens.buffers()[2] or pa.py_buffer(b"")
            decoded = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(offsets), joined])
            yield pa.record_batch([*rows.columns, decoded], [*rows.schema.names, "decoded"])

    schema = with_id(encoded, "ids array<int>, decoded binary")
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
