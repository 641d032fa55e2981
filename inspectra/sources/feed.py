"""The paged feed as a Spark data source, for batch reads and streams.

``spark.read.format("inspection_feed_pages")`` plans one input partition per
page and fetches the pages on the executors, each with retries; a page that
keeps failing fails its task and so the job, so a partial feed is never
returned as success. ``ingest_seq`` is the page offset plus the position in
the page, unless the transport delivers stored numbers. The last partition keeps reading until a short or empty page, so
records that arrive while the job runs are not cut off.

``spark.readStream.format("inspection_feed_pages")`` exposes the same feed
as a stream whose offset is the number of records consumed; the query's
checkpoint records it, so a restarted stream resumes where it stopped. One
micro-batch takes at most ``batchPages`` pages, so a long backlog is worked off
in steps that are each saved.

Options: ``transport`` (``parquet`` or ``http``), ``path`` or ``url``,
``pageSize`` (default 290342), ``maxRecords`` (an exact cap, batch reads only), ``retries``,
``batchPages`` (default 100, streams only).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from inspectra.schema import FEED_FIELDS, RAW_SCHEMA
from inspectra.session import newest_number, work_dir
from inspectra.sources.transport import PIECE_RECORDS, FeedPageError, feed_total, fetch_with_retry, make_transport

DEFAULT_PAGE_SIZE = 290_342
DEFAULT_BATCH_PAGES = 100
SOURCE_NAME = "inspection_feed_pages"


@dataclass
class FeedPage(InputPartition):
    offset: int
    limit: int
    last: bool


def plan_pages(start: int, end: int, page_size: int, open_ended: bool) -> list[FeedPage]:
    """Pages covering positions ``[start, end)``; with ``open_ended`` the last one reads on to the end."""
    pages = []
    offset = start
    while offset < end:
        limit = min(page_size, end - offset)
        pages.append(FeedPage(offset, limit, False))
        offset += limit
    if open_ended:
        if pages and pages[-1].limit == page_size:
            pages.append(FeedPage(offset, page_size, True))
        elif pages:
            pages[-1] = FeedPage(pages[-1].offset, page_size, True)
        else:
            pages.append(FeedPage(start, page_size, True))
    return pages


def _with_positions(table, offset: int):
    """Prepend ``ingest_seq`` to a page's Arrow table that lacks it: offset plus position in the page."""
    import numpy as np
    import pyarrow as pa

    if "ingest_seq" in table.column_names:
        return table
    seq = pa.array(np.arange(offset, offset + table.num_rows, dtype="int64"))
    return table.add_column(0, pa.field("ingest_seq", pa.int64(), nullable=False), seq)


def read_page(options: dict[str, str], page: FeedPage) -> Iterator:
    """Arrow record batches of one planned page (and, for the last page, any pages after it)."""
    transport = make_transport(options)
    retries = int(options.get("retries", "3"))
    page_size = int(options.get("pagesize", DEFAULT_PAGE_SIZE))
    offset, limit = page.offset, page.limit
    while True:
        table = fetch_with_retry(transport, offset, limit, retries, arrow=True)
        got = table.num_rows
        if got > limit:
            raise FeedPageError(f"page at offset {offset} returned {got} records for a limit of {limit}")
        if not page.last and got < limit:
            raise FeedPageError(
                f"page at offset {offset} returned {got} of {limit} planned records; the feed changed while read"
            )
        if got:
            # In pieces, since Spark holds each of them in memory whole.
            yield from _with_positions(table, offset).to_batches(max_chunksize=PIECE_RECORDS)
        if not page.last or got < limit:
            return
        offset += limit
        limit = page_size


def _lower_keys(options) -> dict[str, str]:
    """Spark hands options over case-insensitively; keep them under lower-case keys."""
    return {str(k).lower(): v for k, v in dict(options).items()}


class FeedPageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = _lower_keys(options)

    def partitions(self) -> list[FeedPage]:
        page_size = int(self.options.get("pagesize", DEFAULT_PAGE_SIZE))
        retries = int(self.options.get("retries", "3"))
        transport = make_transport(self.options)
        cap = self.options.get("maxrecords")
        total = feed_total(transport, retries)
        if cap is not None:
            return plan_pages(0, min(total, int(cap)), page_size, open_ended=False)
        return plan_pages(0, total, page_size, open_ended=True)

    def read(self, partition: FeedPage) -> Iterator:
        yield from read_page(self.options, partition)


class FeedProgressError(ValueError):
    """A stream position saved in a checkpoint is not a record count."""


def _saved_position(saved: dict) -> int:
    try:
        return int(saved["next"])
    except (KeyError, TypeError, ValueError) as error:
        raise FeedProgressError(f"unreadable feed position {saved!r}") from error


class FeedStreamReader(DataSourceStreamReader):
    """Reads on from the last planned position, a bounded number of pages at a time.

    Spark does not tell where a resumed query stands when it asks how far to read, so the option
    ``startAt`` does. Without it the first micro-batch takes all there is.
    """

    def __init__(self, options: dict[str, str]):
        self.options = _lower_keys(options)
        self._planned = int(self.options["startat"]) if "startat" in self.options else None

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        total = feed_total(make_transport(self.options), int(self.options.get("retries", "3")))
        if self._planned is None:
            return {"next": total}
        page_size = int(self.options.get("pagesize", DEFAULT_PAGE_SIZE))
        return {"next": min(total, self._planned + page_size * int(self.options.get("batchpages", DEFAULT_BATCH_PAGES)))}

    def partitions(self, start: dict, end: dict) -> list[FeedPage]:
        page_size = int(self.options.get("pagesize", DEFAULT_PAGE_SIZE))
        self._planned = _saved_position(end)
        return plan_pages(_saved_position(start), self._planned, page_size, open_ended=False)

    def read(self, partition: FeedPage) -> Iterator:
        yield from read_page(self.options, partition)

    def commit(self, end: dict) -> None:
        pass


class FeedPageSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return RAW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedPageReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the feed source available to ``spark.read`` and ``spark.readStream``."""
    spark.dataSource.register(FeedPageSource)


def _opens(path: str) -> bool:
    """Whether page readers can open a stored feed."""
    import pyarrow.dataset as ds

    try:
        ds.dataset(path, format="parquet")
    except (OSError, ValueError):
        return False
    return True


def within_reach(spark: SparkSession, options: dict[str, str]) -> dict[str, str]:
    """The feed options, with a stored feed that only Spark can open replaced by a copy.

    Pages are read without Spark, which opens more kinds of stores. The copy lies in the shared checkpoint folder, in
    feed order, so that a page touches few files; it holds no more than the first ``maxRecords`` records.
    """
    given = _lower_keys(options)
    if given.get("transport", "parquet") != "parquet" or _opens(given["path"]):
        return options
    try:
        records = spark.read.parquet(given["path"]).select("ingest_seq", *FEED_FIELDS)
    except AnalysisException:
        # There is no feed to copy: the page readers report what is wrong.
        return options
    if "maxrecords" in given:
        records = records.orderBy("ingest_seq").limit(int(given["maxrecords"]))
    given["path"] = work_dir(spark, "stored-feed")
    records.repartitionByRange("ingest_seq").sortWithinPartitions("ingest_seq").write.parquet(given["path"])
    return given


def feed_pages(spark: SparkSession, **options: str) -> DataFrame:
    """The feed as a batch DataFrame of raw records (not landed)."""
    register(spark)
    options = within_reach(spark, options)
    return spark.read.format(SOURCE_NAME).options(**{k: str(v) for k, v in options.items()}).load()


def fetch_feed_pages(spark: SparkSession, landing_dir: str, **options: str) -> DataFrame:
    """Fetch every page, land the pages as JSON lines under ``landing_dir`` and read them back.

    Landing first means later stages read files, never the service again,
    even when Spark recomputes a lost partition.
    """
    feed_pages(spark, **options).write.mode("errorifexists").json(landing_dir)
    return spark.read.schema(RAW_SCHEMA).json(landing_dir)


def stream_position(spark: SparkSession, checkpoint: str) -> int | None:
    """The record count up to which the query of ``checkpoint`` has planned its reading; None if that is unreadable."""
    newest = newest_number(spark, f"{checkpoint}/offsets")
    if newest is None:
        return 0
    try:
        saved = spark.read.text(f"{checkpoint}/offsets/{newest}", wholetext=True).first()
        return _saved_position(json.loads(saved.value.splitlines()[-1]))
    except Exception:
        # Spark reads the same file when the query starts, and reports what is wrong with it.
        return None


def feed_stream(spark: SparkSession, checkpoint: str | None = None, **options: str) -> DataFrame:
    """The feed as a streaming DataFrame of raw records in feed order.

    With the ``checkpoint`` folder of the query that will read it, a backlog is read in steps of ``batchPages``
    pages; without it, the first micro-batch takes all of it.
    """
    register(spark)
    options = within_reach(spark, options)
    position = None if checkpoint is None else stream_position(spark, checkpoint)
    if position is not None:
        options["startAt"] = position
    return spark.readStream.format(SOURCE_NAME).options(**{k: str(v) for k, v in options.items()}).load()
