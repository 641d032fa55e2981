"""The tree of beginnings that conversations share.

Conversations are sorted by their turns over all partitions, so the members of
every beginning stand side by side. Within a partition a beginning reaches as far to
the left and right as neighbours share at least its depth; both ends are found by
binary search over minima of ranges. What a partition's first or last
conversation takes part in may go on in the next partition. These few beginnings
are added up over the partitions, and corrected for what neighbours across a border share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators.joins import lookup_join, sized
from inspectra.session import cut_lineage

DIGEST_BYTES = 16
# Conversations of one task; their turns are held in memory as digests.
TASK_CONVERSATIONS = 100_000

_NODE = "conv_id long, depth long, key binary, parent_conv_id long, parent_key binary, n_convs long, n_children long, n_leaves long, shared_bytes long, bytes_before long"
_PARTS = f"node struct<{_NODE.replace(', ', ',').replace(' ', ':')}>, ending struct<conv_id:long,depth:long,node_conv_id:long,key:binary>, edge struct<part:int,path:array<binary>,sizes:array<long>,last:boolean>"


class ConversationTrie(NamedTuple):
    """``nodes`` and, per conversation, the node where it ``ends``."""

    nodes: DataFrame
    ends: DataFrame


class _RangeMinimum:
    """Minima of any ranges of an array, from a table of those whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while 2 ** len(self._levels) <= len(values):
            half, last = 2 ** (len(self._levels) - 1), self._levels[-1]
            self._levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The minima from ``starts`` to ``ends``, both included."""
        level = np.frexp(ends - starts + 1)[1] - 1
        found = np.empty(len(starts), self._levels[0].dtype)
        for k, values in enumerate(self._levels):
            at = level == k
            found[at] = np.minimum(values[starts[at]], values[ends[at] - 2**k + 1])
        return found

    def reach_right(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``places`` are at least ``least``."""
        places = places.copy()
        for k in range(len(self._levels) - 1, -1, -1):
            values = self._levels[k]
            fits = places + 1 < len(values)
            fits[fits] = values[places[fits] + 1] >= least[fits]
            places[fits] += 2**k
        return places

    def reach_left(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from which on all values after it, up to ``places``, are at least ``least``."""
        places = places.copy()
        for k in range(len(self._levels) - 1, -1, -1):
            starts = places - 2**k + 1
            fits = starts >= 0
            fits[fits] = self._levels[k][starts[fits]] >= least[fits]
            places[fits] -= 2**k
        return places


def _ramps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count its number, repeated, and the places 0, 1, ... below it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)


def _shared_turns(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    shared = np.append(-1, np.minimum(lengths[:-1], lengths[1:]))
    row, turn = _ramps(shared[1:])
    differ = np.flatnonzero((digests[starts[row] + turn] != digests[starts[row + 1] + turn]).any(axis=1))[::-1]
    # Of several values for one place the last stays, which is the first difference.
    shared[row[differ] + 1] = turn[differ]
    return shared


def partition_nodes(ids: np.ndarray, digests: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The beginnings of sorted conversations, the conversation from which each was taken, and where each conversation ends.

    ``digests`` (two columns) and ``sizes`` are those of all turns in order, ``lengths`` the turns of each conversation.
    """
    starts = np.cumsum(lengths) - lengths
    total = np.append(0, np.cumsum(sizes))
    shared = _shared_turns(digests, starts, lengths)
    # Every beginning is taken from its first conversation, which shares less with the one before it.
    row, depth = _ramps(lengths - shared)
    depth += shared[row] + 1
    first_node = np.cumsum(lengths - shared) - (lengths - shared) - shared - 1
    depths_shared = _RangeMinimum(shared)
    right = depths_shared.reach_right(row, depth)
    parent_row = depths_shared.reach_left(row, depth - 1)
    parent = np.where(depth > 0, first_node[parent_row] + depth - 1, -1)
    shared_bytes = np.cumsum(total[starts + np.maximum(shared, 0)] - total[starts])
    # A conversation that the next one continues or repeats is no leaf of its own.
    leaves = np.cumsum(np.append(1, shared[1:] != lengths[:-1]))
    smallest = _RangeMinimum(ids).of(row, right)
    open_ends = (row == 0) | (right == len(ids) - 1)
    nodes = {
        "conv_id": smallest,
        "depth": depth,
        "open": open_ends,
        "parent": parent,
        "n_convs": right - row + 1,
        "n_children": np.bincount(parent[parent >= 0], minlength=len(row)),
        "n_leaves": 1 + leaves[right] - leaves[row],
        "shared_bytes": shared_bytes[right] - shared_bytes[row],
        "bytes_before": total[starts[row] + np.maximum(depth - 1, 0)] - total[starts[row]],
    }
    return nodes, row, first_node[depths_shared.reach_left(np.arange(len(ids)), lengths)] + lengths


def _key(path: list[bytes], depth: int) -> bytes:
    return md5(b"".join(path[:depth])).digest()


def _structs(fields: dict[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in fields.values()], list(fields))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginnings within one sorted partition, the end of every conversation, and the conversations at its borders."""
    rows = pa.Table.from_batches(batches).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    paths, sizes = rows["path"].chunk(0), rows["sizes"].chunk(0)
    ids, lengths = rows["conv_id"].to_numpy(), np.diff(paths.offsets.to_numpy()).astype(np.int64)
    turns = paths.flatten().cast(pa.binary(DIGEST_BYTES))
    digests = np.frombuffer(turns.buffers()[1] or b"", np.uint64).reshape(-1, 2)[turns.offset :]
    nodes, taken_from, ends = partition_nodes(ids, digests, sizes.flatten().to_numpy(), lengths)
    is_open, parent = nodes.pop("open"), nodes.pop("parent")
    keys = np.full(len(is_open), None, object)
    border = {row: paths[row].as_py() for row in {0, len(ids) - 1} | set(taken_from[is_open].tolist())}
    for k in np.flatnonzero(is_open):
        keys[k] = _key(border[taken_from[k]], nodes["depth"][k])
    known = (parent >= 0) & ~is_open[parent]
    nodes |= {
        "key": pa.array(keys, pa.binary()),
        "parent_conv_id": pa.array(nodes["conv_id"][parent], mask=~known),
        "parent_key": pa.array(np.where(parent >= 0, keys[parent], None), pa.binary()),
    }
    order = [field.split()[0] for field in _NODE.split(", ")]
    ending = {"conv_id": ids, "depth": lengths, "node_conv_id": pa.array(nodes["conv_id"][ends], mask=is_open[ends]), "key": pa.array(keys[ends], pa.binary())}
    part = TaskContext.get().partitionId()
    edges = [{"part": part, "path": border[row], "sizes": sizes[row].as_py(), "last": last} for row, last in ((0, False), (len(ids) - 1, True))]
    edge_type = pa.struct([("part", pa.int32()), ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())])
    columns = [_structs({name: nodes[name] for name in order}), _structs(ending), pa.array(edges, edge_type)]
    for k, column in enumerate(columns):
        for start in range(0, len(column), 50_000):
            own = column.slice(start, 50_000)
            yield pa.record_batch([own if j == k else pa.nulls(len(own), c.type) for j, c in enumerate(columns)], ["node", "ending", "edge"])


def _correct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What was counted twice, or not at all, where a beginning goes on over a border."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            left, right = row["before"], row["path"]
            shared = next((k for k, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), min(len(left), len(right)))
            for depth in range(shared + 1):
                found.append((_key(right, depth), -int(shared > depth), -int(shared == len(left)), sum(row["sizes"][:shared])))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3], strict=True)], ["key", "n_children", "n_leaves", "shared_bytes"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """All distinct beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``nodes`` has one row per beginning, the empty one of depth 0 included: ``conv_id`` and ``depth`` (the smallest
    conversation with it and its number of turns, which identify it), ``parent_conv_id`` (null at depth 0), ``n_convs``
    with it, ``n_children``, ``n_leaves`` (beginnings under it, or itself, that nothing continues) and ``saved_bytes``:
    the UTF-8 bytes of text that need not be stored or read again where conversations share the turns of its subtree.
    ``ends`` has ``node_conv_id``, ``depth`` and ``conv_id`` of every conversation.

    Turns are in order of ``turn``, null first, and turns of one number in a fixed order. Null roles and texts count
    as empty; rows without ``conv_id`` take no part; repeated rows are turns of their own. ``conversations`` may list further
    ``conv_id``, which have no turns. No conversations at all have no node. Turns are compared by 128-bit digests,
    and those of one conversation must fit in memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    told = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("told"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None).cast(told.schema["told"].dataType))
        told = told.union(silent)
    in_order = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    paths = cut_lineage(in_order.select("conv_id", F.col("told.digest").alias("path"), F.col("told.size").alias("sizes")), "paths")
    tasks = max(-(-paths.count() // TASK_CONVERSATIONS), int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = paths.repartitionByRange(tasks, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = cut_lineage(ordered.mapInArrow(_describe, _PARTS), "trie-parts")

    # Two rows per partition, so one task can pair up neighbours.
    edges = parts.where("edge IS NOT NULL").select("edge.*")
    borders = edges.withColumn("before", F.lag("path").over(Window.orderBy("part", "last"))).where("NOT last AND before IS NOT NULL")
    corrections = borders.select("before", "path", "sizes").mapInArrow(_correct, "key binary, n_children long, n_leaves long, shared_bytes long")
    nodes = parts.where("node IS NOT NULL").select("node.*")
    split = nodes.where("key IS NOT NULL").unionByName(corrections, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared_bytes")]
    firsts = [F.min(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "parent_key", "bytes_before")]
    joined = sized(split.groupBy("key").agg(*firsts, *sums))
    named = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    whole = nodes.where("key IS NULL").unionByName(joined.df)
    found = lookup_join(whole, named, ["parent_key"], salt_from=["conv_id"]).select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_bytes"),
    )
    endings = parts.where("ending IS NOT NULL").select("ending.*")
    ends = lookup_join(endings, joined.select("key", F.col("conv_id").alias("open_node")), ["key"], salt_from=["conv_id"])
    return ConversationTrie(found, ends.select(F.coalesce("node_conv_id", "open_node").alias("node_conv_id"), "depth", "conv_id"))
