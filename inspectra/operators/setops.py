"""Set operations on raw record batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_batches(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """UNION ALL by column name: every row of both, a column missing on one side is null there."""
    return saved.unionByName(batch, allowMissingColumns=True)
