"""Groups of documents whose SimHash fingerprints differ in few bits.

Candidates come from the generalised pigeonhole principle: the 64 bits are
grouped into partitions, and a fingerprint gives each partition a threshold
such that every fingerprint within the total distance agrees with it within the
threshold of at least one partition. Thresholds differ between partitions and
fingerprints: where many others share a partition's bits, less is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.fingerprints import fingerprints
from inspectra.operators.components import connected_components
from inspectra.operators.joins import lookup_join
from inspectra.session import cut_lineage

BITS = 64
# The cost of checking one candidate against that of sending one probe.
CANDIDATE_COST = 0.05
# Small tables are divided as if they had this many fingerprints, so the probes of each stay the same as a table grows.
LEAST_COUNT = 1_000_000


def correlated_groups(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bit positions into ``parts`` groups of nearly equal size, keeping correlated bits together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).mean(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits / max(len(bits), 1) / np.outer(spread, spread))
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        inner = related[np.ix_(free, free)]
        group = [free.pop(int(inner.sum(axis=1).argmax()))]
        while len(group) < size:
            group.append(free.pop(int(related[np.ix_(free, group)].mean(axis=1).argmax())))
        groups.append(sorted(group))
    return groups


def _within(width: int, distance: int) -> int:
    """How many values of ``width`` bits lie within ``distance`` of a value."""
    return sum(comb(width, d) for d in range(distance + 1))


def choose_parts(count: int, distance: int) -> int:
    """The number of partitions with the least expected work for ``count`` fingerprints."""

    def work(parts: int) -> float:
        width = BITS // parts
        shares = [(distance + 1) // parts + (k < (distance + 1) % parts) for k in range(parts)]
        probes = sum(_within(width, s - 1) for s in shares if s)
        return probes * (1 + CANDIDATE_COST * count / 2**width)

    return min(range(1, distance + 2), key=work)


def allocate(values: np.ndarray, masks: np.ndarray, sample: np.ndarray, count: int, distance: int) -> np.ndarray:
    """The threshold of every partition for every fingerprint (-1: not probed), by dynamic programming.

    Thresholds plus one add up to ``distance + 1``, which the pigeonhole principle
    needs. The candidates of a partition and threshold are estimated from the
    sample, plus what evenly spread bits would give.
    """
    budget = distance + 1
    best = np.full((len(values), budget + 1), np.inf)
    best[:, 0] = 0
    choices = []
    for mask in masks:
        width = int(np.bitwise_count(mask))
        apart = np.bitwise_count((values[:, None] ^ sample[None, :]) & mask)
        costs = np.zeros((len(values), budget + 1))
        for share in range(1, budget + 1):
            near = (apart < share).sum(axis=1) * (count / max(len(sample), 1))
            volume = _within(width, share - 1)
            costs[:, share] = volume + CANDIDATE_COST * (near + count * volume / 2.0**width)
        new = np.full_like(best, np.inf)
        choice = np.zeros(best.shape, np.int8)
        for total in range(budget + 1):
            for share in range(total + 1):
                cost = best[:, total - share] + costs[:, share]
                better = cost < new[:, total]
                new[better, total], choice[better, total] = cost[better], share
        best = new
        choices.append(choice)
    shares = np.zeros((len(values), len(masks)), np.int8)
    left = np.full(len(values), budget)
    for k in range(len(masks) - 1, -1, -1):
        shares[:, k] = choices[k][np.arange(len(values)), left]
        left -= shares[:, k]
    return shares - 1


def _flips(positions: list[int], distance: int) -> np.ndarray:
    """All bit patterns with ``distance`` of the positions set."""
    return np.array([sum(1 << p for p in chosen) for chosen in combinations(positions, distance)], np.uint64)


def similar_pairs(distinct: DataFrame, distance: int, sample_rows: int = 1024) -> DataFrame:
    """All pairs (``left`` < ``right``) of the distinct longs in ``fingerprint`` that differ in at most ``distance`` bits.

    ``sample_rows`` fingerprints steer the estimates; pairs never depend on them.
    """
    count = distinct.count()
    rows = distinct.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()
    sample = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    groups = correlated_groups(sample, choose_parts(max(count, LEAST_COUNT), distance))
    masks = np.array([sum(1 << p for p in g) for g in groups], np.uint64)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = [[_flips(group, d) for d in range(min(len(group), 2) + 1)] for group in groups]
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                values = batch.column("fingerprint").slice(begin, 1000).to_numpy(zero_copy_only=False).view(np.uint64)
                thresholds = allocate(values, masks, sample, count, distance)
                for k, mask in enumerate(masks):
                    for d in range(int(thresholds[:, k].max()) + 1):
                        if d == len(flips[k]):
                            flips[k].append(_flips(groups[k], d))
                        own = values[thresholds[:, k] >= d]
                        near = (own[:, None] & mask) ^ flips[k][d]
                        repeated = np.repeat(own, near.shape[1]).view(np.int64)
                        part = np.full(near.size, k, np.int8)
                        yield pa.record_batch([repeated, part, near.ravel().view(np.int64)], ["left", "part", "key"])

    probes = distinct.mapInArrow(probe, "left long, part byte, key long")
    held = [F.struct(F.lit(k).cast("byte").alias("part"), F.col("fingerprint").bitwiseAND(F.lit(int(m.view(np.int64)))).alias("key")) for k, m in enumerate(masks)]
    index = distinct.select(F.col("fingerprint").alias("right"), F.inline(F.array(*held)))
    apart = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    matched = probes.join(index, (probes.part == index.part) & (probes.key == index.key) & (F.col("left") < F.col("right")) & (apart <= distance))
    return matched.select("left", "right").distinct()


def near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprint every whole text and group texts linked by fingerprints at most ``distance`` bits apart.

    One row per row of ``docs``, repeated rows included: ``doc_id``, ``fingerprint``
    (16 lowercase hex digits) and ``component_id``, the smallest ``doc_id`` that
    links reach. Texts without words share the fingerprint zero. Rows without an
    id take part; a group of only such rows has no ``component_id``. Equal
    fingerprints are reduced to one before pairs are sought, so copies cost nothing.
    """
    marked = cut_lineage(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    linked = connected_components(similar_pairs(distinct.select("fingerprint"), distance))
    grouped = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = cut_lineage(grouped, "groups")
    # Only groups of several fingerprints need another look for their smallest id.
    joint = grouped.where("component != fingerprint").select("component").distinct()
    joint = grouped.join(joint, "component", "left_semi").groupBy("component").agg(F.min("first_id").alias("joint_id"))
    names = grouped.join(joint, "component", "left").select("fingerprint", F.coalesce("joint_id", "first_id").alias("component_id"))
    named = lookup_join(marked, names, ["fingerprint"], salt_from=["doc_id"])
    return named.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
