"""Columns that nearly always determine another, and the rows that break such a rule."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.operators.joins import lookup_join
from inspectra.session import cut_lineage, spread

# A task counts so many distinct rows at most on average, since it holds their values by every set of columns in memory.
ROWS_AT_ONCE = 25_000
MOST_DETERMINANTS = 2
_RULE = "determinants string, dependent string"


def _shared_values(columns: Sequence[str]) -> Column:
    """The values of all columns but the ``dependent`` one and those outside the rule, which are null, as one key."""
    inside = lambda name: F.array_contains(F.split("determinants", ","), name)
    return F.struct(*[F.when(inside(name), F.col(name)).alias(name) for name in columns])


def _dependent_value(columns: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(F.col("dependent") == name, F.col(name).cast("string")) for name in columns])


def _groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For every possible rule and combined value of its determinants: rows, rows with the usual dependent value, and that value.

    The table is first reduced to its distinct rows, then counted once by every set of up to three columns. A set
    serves all rules between its columns.
    """
    distinct = cut_lineage(df.groupBy(*columns).agg(F.count("*").alias("n")), "distinct-rows")
    distinct = spread(distinct, -(-distinct.count() // ROWS_AT_ONCE) or 1)
    sets = [s for size in range(1, MOST_DETERMINANTS + 2) for s in combinations(columns, size)]
    number = lambda kept: sum(2**k for k, name in enumerate(reversed(columns)) if name not in kept)
    rules = [(number(s), ",".join(c for c in s if c != dependent), dependent) for s in sets for dependent in s]
    rules = df.sparkSession.createDataFrame(rules, f"left_out long, {_RULE}")
    counts = distinct.groupingSets(sets, *columns).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n"))
    valued = counts.join(F.broadcast(rules), "left_out").select(
        "determinants", "dependent", _shared_values(columns).alias("shared"), _dependent_value(columns).alias("value"), "n"
    )
    usual = F.min(F.struct((-F.col("n")).alias("less"), F.col("value").isNull().alias("is_null"), "value")).alias("usual")
    grouped = valued.groupBy("determinants", "dependent", "shared").agg(F.sum("n").alias("n"), usual)
    return grouped.select("determinants", "dependent", "shared", "n", (-F.col("usual.less")).alias("n_usual"), F.col("usual.value").alias("usual"))


def column_dependencies(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Which none, one or two of the ``columns`` determine another, up to a ``share`` of broken rows, and the rows that break that.

    The first result has ``determinants`` (comma-joined, in the order of ``columns``), ``dependent``, ``tested`` and ``broken``: the rows
    whose determinants' values occur at least twice (all rows for no determinants), and how few of them would have to go so that equal
    determinants always come with equal dependent values. A rule is left out if fewer of its determinants are enough. The
    second result has every row that breaks a rule, with ``determinants``, ``dependent``, its ``value`` and
    the ``usual`` one. Nulls equal each other. An empty table has no rules.
    """
    spark, columns = df.sparkSession, list(columns)
    groups = cut_lineage(_groups(df, columns).where("n > 1 OR determinants = ''"), "dependency-groups")
    tested = groups.groupBy("determinants", "dependent").agg(F.sum("n").alias("tested"), F.sum(F.col("n") - F.col("n_usual")).alias("broken"))
    # One row per rule, of which the number of columns sets a limit.
    found = {(r.determinants, r.dependent): r for r in tested.where(F.col("broken") <= share * F.col("tested")).collect()}

    def is_smallest(determinants: str, dependent: str) -> bool:
        names = [n for n in determinants.split(",") if n]
        return not any((",".join(fewer), dependent) in found for size in range(len(names)) for fewer in combinations(names, size))

    rules = [tuple(r) for key, r in found.items() if is_smallest(*key)]
    summary = spark.createDataFrame(rules, f"{_RULE}, tested long, broken long")
    broken = groups.join(F.broadcast(summary.select("determinants", "dependent")), ["determinants", "dependent"]).where("n > n_usual")
    listed = F.array(*[F.struct(F.lit(r[0]).alias("determinants"), F.lit(r[1]).alias("dependent")) for r in rules or [("", "")]])
    rows = df if rules else df.limit(0)
    applied = rows.select("*", F.inline(listed)).withColumns({"shared": _shared_values(columns), "value": _dependent_value(columns)})
    breaking = lookup_join(applied, broken.select("determinants", "dependent", "shared", "usual"), ["determinants", "dependent", "shared"], "inner", salt_from=columns)
    return summary, breaking.where(~F.col("value").eqNullSafe(F.col("usual"))).drop("shared")
