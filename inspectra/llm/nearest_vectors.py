"""The nearest vectors of many queries, from one graph per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.vector_graph import VectorGraph

# Vectors of one shard. A task holds the vectors and edges of one shard at a time.
SHARD_ROWS = 100_000
# Vectors that a search keeps in view. More find more of the nearest, in about as much more time.
SEARCH_BEAM = 256
QUERY_ROWS = 1024


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct rows under fixed names whose vector has finite components that are not all zero."""
    named = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).distinct()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return named.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _best_ids(graph: VectorGraph, points: np.ndarray, ids: pa.Array, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest ids that the graph finds for each query, by distances in double precision."""
    near = graph.search(queries, SEARCH_BEAM)
    distances = np.sqrt(((points[near].astype(float) - queries[:, None].astype(float)) ** 2).sum(axis=2))
    distances[near < 0] = np.inf
    starts, all_ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
    # Each vector has at least one id, and only one can be the query's own.
    order = np.lexsort((all_ids[starts[:-1]][near], distances), axis=1)[:, : k + 1]
    near, distances = np.take_along_axis(near, order, 1).ravel(), np.take_along_axis(distances, order, 1).ravel()
    counts = np.where(near < 0, 0, np.diff(starts)[near])
    begins = np.repeat(starts[near] - np.append(0, np.cumsum(counts)[:-1]), counts)
    found = all_ids[begins + np.arange(counts.sum())]
    query, scores = np.repeat(np.repeat(np.arange(len(queries)), order.shape[1]), counts), np.repeat(distances, counts)
    other = found != query_ids[query]
    query, found, scores = query[other], found[other], scores[other]
    order = np.lexsort((found, scores, query))
    query, found, scores = query[order], found[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.record_batch([query_ids[query[best]], found[best], scores[best]], ["query_id", "vec_id", "score"])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """About the ``k`` nearest of all ``vectors`` to each row of ``queries`` by Euclidean distance, leaving out its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact distance. Equal distances go
    to the smaller id. Fewer than ``k`` rows come back only where there are fewer vectors.
    The search is approximate: now and then a slightly farther vector stands for a near one.

    Rows without an id and vectors that are null, empty, zero or hold a null or non-finite component take no part
    on either side, and vectors only meet vectors of their own length. Repeated rows count once; an id with several
    vectors takes part with each. Equal vectors are one entry of the graph with its ``k + 1`` smallest ids, so one
    vector that a third of all rows hold costs as much as any other.

    Every shard is indexed and searched by one task: its vectors come first, then the queries in a stream.
    """
    spark = vectors.sparkSession
    shards = max(-(-vectors.count() // shard_rows), spark.sparkContext.defaultParallelism)
    equal = Window.partitionBy(F.xxhash64("vector"), "vector")
    smallest = _usable(vectors, id_column, vector_column).withColumn("place", F.row_number().over(equal.orderBy("id"))).where(F.col("place") <= k + 1)
    entries = smallest.select("vector", F.collect_list("id").over(equal.orderBy("id").rowsBetween(0, k)).alias("ids"), "place").where("place = 1")
    length = F.size("vector").alias("length")
    entries = entries.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), length, F.lit(None).cast("long").alias("query_id"), "ids", "vector")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = _usable(queries, id_column, vector_column).select(every_shard, length, F.col("id").alias("query_id"), F.lit(None).cast("array<long>").alias("ids"), "vector")
    dealt = entries.union(asked).repartitionById(shards, "shard").sortWithinPartitions("length", F.asc_nulls_first("query_id"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length, graph, points, ids = [], None, None, None, None
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            is_query = batch.column("query_id").is_valid().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(lengths) != 0) | np.diff(is_query)) + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows], strict=True):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if lengths[start] != length:
                    held, length, graph = [], lengths[start], None
                values = rows.column("vector").flatten().to_numpy().reshape(-1, length)
                if not is_query[start]:
                    held.append((values, rows.column("ids")))
                elif held or graph:
                    if graph is None:
                        points = np.concatenate([v for v, _ in held])
                        ids = pa.concat_arrays([i for _, i in held])
                        graph, held = VectorGraph(points), []
                    query_ids = rows.column("query_id").to_numpy()
                    for first in range(0, len(values), QUERY_ROWS):
                        part = slice(first, first + QUERY_ROWS)
                        yield _best_ids(graph, points, ids, query_ids[part], values[part], k)

    found = dealt.select("length", "query_id", "ids", "vector").mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
