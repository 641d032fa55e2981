"""Main text of web pages, from the containers that the pages of a host agree on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.html_blocks import best_container, read_blocks, text_under
from inspectra.llm.ragged import row_slices
from inspectra.llm.tables import with_id
from inspectra.operators.joins import lookup_join


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per row of ``pages``.

    Each page votes for the path of tags and classes of its best container, and
    every page of a host is read again with the path that won there. A page that
    has no text under the winning path is read with its own best container. Null
    and empty pages have an empty text; pages without a host vote together.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_column)), r"^[a-z]+://(?:www\.)?([^/:?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "html"):
            paths = [best_container(read_blocks(page or "")) for page in part.column("html").to_pylist()]
            yield pa.record_batch([part.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''").groupBy("host", "path").count()
    winners = votes.groupBy("host").agg(F.min(F.struct(-F.col("count"), "path")).alias("best")).select("host", F.col("best.path").alias("path"))
    guided = lookup_join(rows, winners, ["host"], salt_from=["page_id"]).select("page_id", "url", "path", "html")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "html"):
            texts = []
            for page, path in zip(part.column("html").to_pylist(), part.column("path").to_pylist(), strict=True):
                blocks = read_blocks(page or "")
                texts.append((path and text_under(blocks, path)) or text_under(blocks, best_container(blocks)))
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    texts = guided.mapInArrow(extract, with_id(guided, "url string, text string"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
