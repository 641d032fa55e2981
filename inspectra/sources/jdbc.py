"""Relational database sink and source through Spark's JDBC data source.

The table's list columns are sent as JSON text, which every database can
store; reading restores them. Loading runs the constraint checks first and
inserts in batches; reading is split into parallel range queries on
``inspection_id`` with the report filter pushed into each query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators.constraints import assert_constraints
from inspectra.schema import INSPECTIONS_SCHEMA

_LIST_COLUMNS = {"violations_list": "array<string>", "violation_num_list": "array<int>"}


def jdbc_load_inspections(
    df: DataFrame,
    url: str,
    table: str = "inspections",
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Check constraints, then replace the rows of ``table`` with ``df`` in batches.

    ``truncate`` keeps an existing table definition (and its keys and
    indexes) and only empties it; a missing table is created.
    """
    assert_constraints(df)
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in INSPECTIONS_SCHEMA.fields])
    out = typed.withColumns({c: F.to_json(F.col(c)) for c in _LIST_COLUMNS})
    if partitions:
        out = out.repartition(partitions)
    writer = out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true").option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_read_inspections(
    spark: SparkSession,
    url: str,
    table: str = "inspections",
    after: dt.date | str = dt.date(2012, 1, 1),
    zip_code: str = "All",
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The report filter over the database table, read as parallel ``inspection_id`` ranges.

    Spark's range split covers the whole key space (the first and last
    ranges are open-ended), so no row is lost at a boundary. ``bounds``
    default to the table's minimum and maximum id, fetched with one query.
    """
    if isinstance(after, str):
        after = dt.date.fromisoformat(after)
    options = {"url": url, **(properties or {})}
    if bounds is None:
        limits = (
            spark.read.format("jdbc")
            .options(**options)
            .option("query", f"SELECT MIN(inspection_id) AS lo, MAX(inspection_id) AS hi FROM {table}")
            .load()
            .first()
        )
        bounds = (int(limits["lo"] or 0), int(limits["hi"] or 0))
    raw = (
        spark.read.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("partitionColumn", "inspection_id")
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1] + 1))
        .option("numPartitions", str(partitions))
        .load()
    )
    filtered = raw.filter(F.col("inspection_date") > F.lit(after))
    if zip_code != "All":
        filtered = filtered.filter(F.col("zip") == F.lit(zip_code))
    restored = filtered.withColumns(
        {c: F.coalesce(F.from_json(F.col(c), t), F.array().cast(t)) for c, t in _LIST_COLUMNS.items()}
    )
    return restored.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in INSPECTIONS_SCHEMA.fields])
