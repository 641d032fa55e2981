"""Joins against lookup tables, broadcast only behind a size check.

A lookup (city map, geocoder cache, ZIP corrections) is materialized in the
shared checkpoint folder and counted. When it holds at most
``max_broadcast_rows`` rows it is broadcast, so the fact side is joined in
place without a shuffle, whatever its key skew. A larger lookup is joined by
a salted shuffle join: every lookup row is copied into ``salt_buckets``
buckets and each fact row goes to one bucket chosen by a hash of its own
columns, so a key that holds a third of all fact rows is still spread over
``salt_buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.session import cut_lineage

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_SALT_BUCKETS = 32
_SALT = "__salt"


@dataclass(frozen=True)
class SizedFrame:
    """A materialized frame together with its exact row count."""

    df: DataFrame
    rows: int

    def select(self, *cols) -> SizedFrame:
        """A projection of the frame; the row count is unchanged."""
        return SizedFrame(self.df.select(*cols), self.rows)


def materialize(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``lookup`` and return it with its exact row count."""
    fixed = cut_lineage(lookup)
    return fixed, fixed.count()


def sized(lookup: DataFrame | SizedFrame) -> SizedFrame:
    """``lookup`` materialized and counted, unless it already is."""
    if isinstance(lookup, SizedFrame):
        return lookup
    return SizedFrame(*materialize(lookup))


def materialize_all(lookups: Sequence[DataFrame]) -> list[SizedFrame]:
    """Materialize independent lookups as concurrent Spark jobs (one driver thread each)."""
    if len(lookups) <= 1:
        return [sized(x) for x in lookups]
    with ThreadPoolExecutor(max_workers=len(lookups)) as pool:
        return list(pool.map(sized, lookups))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_from: Sequence[str],
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Shuffle join that spreads every key over ``salt_buckets`` tasks."""
    salted_facts = facts.withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salt_buckets)).cast("int")
    )
    salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_facts.join(salted_lookup, list(on) + [_SALT], how).drop(_SALT)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "left",
    salt_from: Sequence[str] | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``facts`` to a lookup that is unique on ``on``.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The lookup
    is broadcast only after its row count has been checked; a
    :class:`SizedFrame` is used as is.
    """
    table = sized(lookup)
    if table.rows <= max_broadcast_rows:
        return facts.join(F.broadcast(table.df), list(on), how)
    return salted_join(facts, table.df, on, how, salt_from or facts.columns[:1], salt_buckets)
