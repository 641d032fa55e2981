"""SimHash fingerprints of whole texts from their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from inspectra.llm.ragged import row_slices
from inspectra.llm.tables import keyed_texts, with_id

HASH_SEED = 42


def simhash(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, each counted as often as it occurs.

    A-Z are lower-cased, words are separated by ASCII white space. A shorter text is
    one shingle; a text without words has fingerprint 0. A bit is set if it is set in
    over half of the shingles' XXH64 hashes.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, gaps + 1)
    ends = np.append(gaps, len(joined))
    shingles = max(len(starts) - words + 1, 1)
    spans = map(slice, starts[:shingles].tolist(), ends[-shingles:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), "<u8", shingles)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; null texts count as empty."""
    texts = keyed_texts(docs, id_column, text_column)

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches, "text"):
            found = [simhash(text.encode() if text else b"", words) for text in rows.column("text").to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.record_batch([rows.column("doc_id"), bits], ["doc_id", "fingerprint"])

    return texts.mapInArrow(hash_texts, with_id(texts, "fingerprint long"))
