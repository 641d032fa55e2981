"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from inspectra.llm.bpe import text_encoder
from inspectra.llm.ragged import row_slices, sums_per_row
from inspectra.llm.tables import keyed_texts, with_id


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text as a byte-level BPE tokenizer file gives them.

    One row per row of ``docs``, repeated rows included: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). Null
    and empty texts have 0 tokens. A special string inside a text counts as its
    one token. Pre-tokens that a worker has not met are merged in batches, each
    step applying the lowest-ranked pair of every pre-token at once; known ones
    are looked up. ``tokenizer_file`` must exist on every executor.
    """
    texts = keyed_texts(docs, id_column, text_column)
    schema = with_id(texts, "n_bytes long, n_tokens long")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for rows in row_slices(batches, "text"):
            entries, bounds, sizes = encoder.entries(rows.column("text"))
            tokens = sums_per_row(encoder.table.counts[entries], bounds)
            yield pa.record_batch([rows.column("doc_id"), pa.array(sizes), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    counted = texts.mapInArrow(count, schema)
    return counted.withColumn("over_limit", counted.n_tokens > limit)
