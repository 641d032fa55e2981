"""Result SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``.sql`` file in :mod:`inspectra.plans` states one query over views
named after the input tables (``inspection_feed``, ``city_names``,
``geocode_replies``, ``zip_centroids``, ``zip_fixes``). A few files are
shared building blocks rather than queries (for example ``parsed_feed`` and
``clean_detail``); :func:`compose` prefixes a statement with the blocks it
names, as common table expressions, in dependency order.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared building blocks, each listed after the blocks it uses.
BUILDING_BLOCKS = [
    "parsed_feed",
    "city_scores",
    "city_best",
    "drop_attribution",
    "clean_detail",
    "clean_inspections",
    "filter_inspections",
]


def sql_texts(package: str = "inspectra.plans") -> dict[str, str]:
    """Name to statement text for every ``.sql`` file of ``package``."""
    found: dict[str, str] = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            found[entry.name[:-4]] = entry.read_text(encoding="utf-8").strip().rstrip(";")
    return found


def _uses(body: str, block: str) -> bool:
    return re.search(rf"\b{block}\b", body) is not None


def compose(body: str, name: str | None = None, blocks: dict[str, str] | None = None) -> str:
    """``body`` as a complete statement, with the building blocks it needs defined first."""
    blocks = blocks if blocks is not None else sql_texts()
    needed: set[str] = set()
    frontier = [body]
    while frontier:
        text = frontier.pop()
        for block in BUILDING_BLOCKS:
            if block != name and block not in needed and block in blocks and _uses(text, block):
                needed.add(block)
                frontier.append(blocks[block])
    if not needed:
        return body
    ctes = ",\n".join(f"{b} AS (\n{blocks[b]}\n)" for b in BUILDING_BLOCKS if b in needed)
    stripped = body.lstrip()
    if stripped[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE {ctes},\n{stripped[15:]}"
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"


def result_sql() -> dict[str, str]:
    """Query name to a complete DuckDB statement, for every query with result SQL."""
    texts = sql_texts()
    return {name: compose(body, name, texts) for name, body in texts.items() if name not in BUILDING_BLOCKS[:5]}
