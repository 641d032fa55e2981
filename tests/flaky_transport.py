"""A made-up transport for tests: every page fails on its first request, then succeeds."""

from __future__ import annotations

import os

from inspectra.sources.transport import ParquetFeedTransport


class FirstAttemptFails:
    def __init__(self, options: dict[str, str]):
        self.inner = ParquetFeedTransport(options["path"])
        self.markers = options["markers"]

    def total(self) -> int:
        return self.inner.total()

    def fetch_arrow(self, offset: int, limit: int):
        marker = f"{self.markers}/page-{offset}-{limit}"
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise ConnectionError(f"made-up failure for the page at {offset}")
        return self.inner.fetch_arrow(offset, limit)


class BreaksOff(ParquetFeedTransport):
    """Answers for pages before the record ``breaksAt`` only."""

    def __init__(self, options: dict[str, str]):
        super().__init__(options["path"])
        self.end = int(options["breaksat"])

    def fetch_arrow(self, offset: int, limit: int):
        if offset >= self.end:
            raise ConnectionError(f"made-up failure for the page at {offset}")
        return super().fetch_arrow(offset, limit)


class RecordListTransport:
    """Serves made-up records as lists of JSON-like dicts, the way a REST feed answers."""

    RECORDS = [
        {"inspection_id": "1", "dba_name": "A", "zip": 4711, "latitude": 41.5, "violations": "1. X | 2. Y"},
        {"inspection_id": "2", "dba_name": "B", "extra_field": "ignored"},
        {"inspection_id": "3", "results": "Pass", "location": {"latitude": "1"}},
    ]

    def __init__(self, options: dict[str, str]):
        self.options = options

    def fetch(self, offset: int, limit: int) -> list[dict]:
        return self.RECORDS[offset : offset + limit]
