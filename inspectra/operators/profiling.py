"""Data profiling: value counts, distinct values, null counts, column profiles.

Each profile is one aggregation pass; per-column counts are computed side by
side in a single ``agg`` and turned into rows with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str = "results") -> DataFrame:
    """``(value, count)`` per distinct non-null value, most frequent first (ties by value)."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("value").asc())
    )


def distinct_values(df: DataFrame, column: str = "results") -> DataFrame:
    """Distinct values of one column as ``value``, null included."""
    return df.select(F.col(column).cast("string").alias("value")).distinct()


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, nulls)`` for every column (or the listed ones); empty text and lists are not null."""
    names = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in names])
    return wide.unpivot([], names, "column", "nulls")


def table_profile(df: DataFrame) -> DataFrame:
    """``(column, type, non_null, rows)`` per column, with Spark's simple type names.

    A struct counts as null only when the whole struct is null.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(names)],
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = counts.select(
        F.col("__rows").alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(f"__nn_{i}").alias("non_null"))
                    for i, c in enumerate(names)
                ]
            )
        ).alias("p"),
    )
    return stacked.select("p.column", "p.type", "p.non_null", "rows")


def fail_without_violations(df: DataFrame) -> DataFrame:
    """One row: rows whose result is exactly ``Fail`` and whose violation text is null or empty."""
    cond = (F.col("results") == "Fail") & (F.col("violations").isNull() | (F.col("violations") == ""))
    return df.agg(F.count_if(cond).cast("bigint").alias("count"))


def preview(df: DataFrame, n: int = 5, order: str = "ingest_seq") -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-n, not a full sort)."""
    return df.orderBy(order).limit(n)
