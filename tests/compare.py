"""Helpers that compare a Spark result with the DuckDB result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["inspection_feed", "city_names", "geocode_replies", "zip_centroids", "zip_fixes"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def run_expected_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, list | tuple):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree; otherwise a short description."""
    columns, expected_rows = run_expected_sql(sql, tables_dir)
    if [c.lower() for c in columns] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {columns}"
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )
