"""Page transports for the paged open-data feed.

A transport answers one question: "give me up to ``limit`` records starting
at position ``offset``". The feed source plans pages and calls its transport
from the executors, one page per task. Two transports ship:

* :class:`HttpFeedTransport` for a SODA-style REST endpoint
  (``$limit``/``$offset``/``$order`` query parameters, JSON array replies);
* :class:`ParquetFeedTransport`, which serves pages out of a stored feed
  table in the order of its ``ingest_seq``, for replays and tests without a
  network. The records keep their stored numbers, which may have gaps.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from typing import Any

from inspectra.schema import FEED_FIELDS


# Pages are decoded and handed on in pieces of so many records, and files are read so many bytes of a column at a time.
PIECE_RECORDS = 10_000
BUFFER_BYTES = 1 << 20


class FeedPageError(RuntimeError):
    """A page could not be fetched after all retries; the ingest must fail."""


class ParquetFeedTransport:
    """Serve feed pages from a stored feed table ordered by ``ingest_seq``.

    A page is counted in records, so gaps between the stored numbers neither shorten nor empty it.
    """

    def __init__(self, path: str, visible_records: int | None = None):
        self.path = path
        self.visible_records = visible_records

    def total(self) -> int:
        """Records the stored feed serves (from Parquet metadata)."""
        import pyarrow.dataset as ds

        stored = ds.dataset(self.path, format="parquet").count_rows()
        return stored if self.visible_records is None else min(stored, self.visible_records)

    def fetch_arrow(self, offset: int, limit: int):
        """The page as an Arrow table of ``ingest_seq`` and the feed fields, in feed order."""
        import pyarrow.dataset as ds

        dataset = ds.dataset(self.path, format="parquet")
        stored = dataset.count_rows()
        served = stored if self.visible_records is None else min(stored, self.visible_records)
        start, end = min(offset, served), min(offset + limit, served)
        first, stop = (_number_after(dataset, start), _number_after(dataset, end)) if start < end else (0, 0)
        table = _records_between(dataset, first, stop)
        numbers = table["ingest_seq"].to_numpy()
        return table if (numbers[1:] > numbers[:-1]).all() else table.sort_by("ingest_seq")

    def fetch(self, offset: int, limit: int) -> list[dict[str, Any]]:
        rows = self.fetch_arrow(offset, limit).select(FEED_FIELDS).to_pylist()
        return [{k: v for k, v in row.items() if v is not None} for row in rows]


def _number_after(dataset, records: int) -> int:
    """A number that exactly so many ``records`` of a stored feed have a smaller ``ingest_seq`` than.

    Without gaps it is the number of records itself. Otherwise it is searched by halves; file statistics settle most
    of the counts, and the others read that one column of the files around the number.
    """
    import pyarrow.dataset as ds

    low, high, number = -(2**63), 2**63 - 1, records
    while low < high:
        before = dataset.count_rows(filter=ds.field("ingest_seq") < number)
        if before == records:
            return number
        low, high = (number + 1, high) if before < records else (low, number)
        number = (low + high) // 2
    return low


def _records_between(dataset, first: int, stop: int):
    """The records of a stored feed whose ``ingest_seq`` is at least ``first`` and below ``stop``, as an Arrow table.

    Files are decoded a piece at a time, and only up to the last such record. A scan of the dataset would hold every
    row group it touches whole, and a large feed may be stored in a single one.
    """
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.dataset as ds
    import pyarrow.parquet as pq

    schema = pa.schema([dataset.schema.field(name) for name in ("ingest_seq", *FEED_FIELDS)])
    inside = (ds.field("ingest_seq") >= first) & (ds.field("ingest_seq") < stop)
    pieces = [schema.empty_table()]
    for fragment in dataset.get_fragments(filter=inside) if first < stop else ():
        missing = fragment.count_rows(filter=inside)
        if not missing:
            continue
        groups = [group.id for group in fragment.subset(inside).row_groups]
        with fragment.open() as stored:
            file = pq.ParquetFile(stored, buffer_size=BUFFER_BYTES, pre_buffer=False)
            held = pa.schema([field for field in schema if field.name in file.schema_arrow.names])
            for batch in file.iter_batches(PIECE_RECORDS, row_groups=groups, columns=held.names, use_threads=False):
                numbers = batch["ingest_seq"]
                found = batch.filter(pc.and_(pc.greater_equal(numbers, first), pc.less(numbers, stop)))
                if found.num_rows:
                    pieces.append(pa.Table.from_batches([found]).select(held.names).cast(held))
                    missing -= found.num_rows
                if not missing:
                    break
    return pa.concat_tables(pieces, promote_options="default")


class HttpFeedTransport:
    """Fetch pages from a SODA-style endpoint with a stable sort order."""

    def __init__(self, url: str, order: str = ":id", timeout: float = 60.0, app_token: str | None = None):
        self.url = url
        self.order = order
        self.timeout = timeout
        self.app_token = app_token

    def fetch(self, offset: int, limit: int) -> list[dict[str, Any]]:
        query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": self.order})
        request = urllib.request.Request(f"{self.url}?{query}")
        if self.app_token:
            request.add_header("X-App-Token", self.app_token)
        with urllib.request.urlopen(request, timeout=self.timeout) as reply:
            records = json.loads(reply.read().decode("utf-8"))
        if not isinstance(records, list):
            raise FeedPageError(f"page at offset {offset} is not a JSON array")
        return records


def make_transport(options: dict[str, str]):
    """Build the transport named by the ``transport`` option.

    ``parquet`` and ``http`` are built in; ``package.module:ClassName`` names
    any other transport class, which is constructed with the (lower-cased)
    options and must be importable on the executors.
    """
    options = {str(k).lower(): v for k, v in options.items()}
    kind = options.get("transport", "parquet")
    if ":" in kind and not kind.startswith(("http:", "https:")):
        import importlib

        module_name, class_name = kind.split(":", 1)
        return getattr(importlib.import_module(module_name), class_name)(options)
    if kind == "parquet":
        visible = options.get("visiblerecords")
        return ParquetFeedTransport(options["path"], int(visible) if visible else None)
    if kind == "http":
        return HttpFeedTransport(options["url"], options.get("order", ":id"), float(options.get("timeout", "60")))
    raise ValueError(f"unknown feed transport {kind!r}")


def page_as_arrow(transport, offset: int, limit: int):
    """One page as an Arrow table of the sixteen feed fields as text, after ``ingest_seq`` if the transport knows it."""
    import pyarrow as pa

    if hasattr(transport, "fetch_arrow"):
        table = transport.fetch_arrow(offset, limit)
    else:
        records = transport.fetch(offset, limit)
        if not isinstance(records, list):
            raise FeedPageError(f"page at offset {offset} is not a list of records")
        table = pa.table(
            {f: pa.array([None if r.get(f) is None else str(r.get(f)) for r in records], pa.string()) for f in FEED_FIELDS}
        )
    numbered = [("ingest_seq", pa.int64())] if "ingest_seq" in table.column_names else []
    schema = pa.schema([*numbered, *[(f, pa.string()) for f in FEED_FIELDS]])
    return table.select(schema.names).cast(schema)


def fetch_with_retry(transport, offset: int, limit: int, retries: int = 3, backoff: float = 0.5, arrow: bool = False):
    """Fetch one page, retrying with exponential backoff; raise :class:`FeedPageError` at the end."""
    last: Exception | None = None
    for attempt in range(retries + 1):
        try:
            if arrow:
                return page_as_arrow(transport, offset, limit)
            return transport.fetch(offset, limit)
        except Exception as exc:  # any transport failure is retried, then reported
            last = exc
            if attempt < retries:
                time.sleep(backoff * (2**attempt))
    raise FeedPageError(f"page at offset {offset} failed after {retries + 1} attempts: {last}") from last


def feed_total(transport, retries: int = 3) -> int:
    """Number of records the feed holds: from the transport when it can tell, else by probing."""
    if hasattr(transport, "total"):
        last: Exception | None = None
        for _ in range(retries + 1):
            try:
                return int(transport.total())
            except Exception as exc:  # a failed count is retried like a page
                last = exc
        raise FeedPageError(f"could not count the feed: {last}") from last
    return probe_total(transport, retries)


def probe_total(transport, retries: int = 3, known_at_least: int = 0) -> int:
    """Number of records the feed holds, found with one-record probes.

    Probes double the offset until a probe comes back empty, then bisect: about
    ``2 * log2(total)`` tiny requests on the driver.
    """
    def exists(position: int) -> bool:
        return len(fetch_with_retry(transport, position, 1, retries)) > 0

    low = known_at_least  # every position below ``low`` exists
    if low > 0 and not exists(low - 1):
        low = 0
    step = 1
    high = low
    while exists(high):
        low = high + 1
        high = high + step
        step *= 2
    # positions < low exist; position ``high`` does not
    while low < high:
        mid = (low + high) // 2
        if exists(mid):
            low = mid + 1
        else:
            high = mid
    return low
