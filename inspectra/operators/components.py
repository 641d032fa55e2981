"""Connected components of a graph given as an edge table.

Rounds of two steps pull every node towards the smallest node it can reach:
first each node hands the smallest of its neighbours to its larger ones, then
to its smaller ones. Distances shrink by about half per round, so a chain of n
nodes needs about log2(n) rounds. Every step is a grouped minimum (combined
before the shuffle) and a join on a unique key, which adaptive execution splits
when one node has very many neighbours. Each round is written to the shared
checkpoint folder, so no lineage grows and no edge reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from inspectra.session import cut_lineage


def _state(pairs: DataFrame) -> Row:
    """What tells one set of pairs from another."""
    return pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two columns of one type); a component is its smallest node.

    Edges with a null end are ignored. Repeated edges, loops and an empty table are fine.
    """
    a, b = edges.columns
    # Pairs (high, low) with high >= low.
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    pairs = cut_lineage(pairs.distinct(), "edges")
    # Loops and smallest ends that are joined already need no round but the one that shows it.
    before = _state(pairs)
    while True:
        both = pairs.select("high", "low").union(pairs.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        wide = both.where("other >= node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = wide.groupBy("high").agg(F.min("low").alias("least"))
        near = wide.join(lowest, "high").select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
        pairs = cut_lineage(near.distinct(), "edges")
        state = _state(pairs)
        if state == before:
            break
        before = state
    return pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
