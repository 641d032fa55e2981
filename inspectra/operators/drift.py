"""How the values of newly delivered records differ from those of earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_value_counts(df: DataFrame, columns: Sequence[str], time_column: str = "fetched_at") -> DataFrame:
    """``day`` (UTC), ``column``, ``value`` (a digest of the text, null for null) and how many ``records`` have it.

    Counts of slices can be kept in one table: a new slice is counted alone, and equal rows add up.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(time_column) / 86_400_000_000).cast("int")).alias("day")
    values = F.array(*[F.struct(F.lit(name).alias("column"), F.unhex(F.md5(F.col(name).cast("binary"))).alias("value")) for name in columns])
    return df.select(day, F.inline(values)).groupBy("day", "column", "value").agg(F.count("*").alias("records"))


def value_drift(counts: DataFrame) -> DataFrame:
    """For every day but the first and every column, how its values differ from those of all earlier days together.

    ``records`` of the day; ``null_share`` on it and ``null_share_before``; ``new_values`` that no earlier record has, and
    ``new_records`` with one; ``drift``, from 0 for equal shares of all values to 1 for no value in common. It is
    what the smaller of a value's two shares, added up over all values, leaves of 1, so only the values of the day count.
    """
    earlier = lambda *by: Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.groupBy("day", "column", "value").agg(F.sum("records").alias("n"))
    counts = counts.withColumn("n_before", F.coalesce(F.sum("n").over(earlier("column", "value")), F.lit(0)))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    days = counts.groupBy("day", "column").agg(F.sum("n").alias("records"), nulls.alias("nulls"))
    days = days.withColumns({f"{c}_before": F.sum(c).over(earlier("column")) for c in ("records", "nulls")}).where("records_before IS NOT NULL")
    is_new = F.col("value").isNotNull() & (F.col("n_before") == 0)
    in_common = F.least(F.col("n") / F.col("records"), F.col("n_before") / F.col("records_before"))
    compared = counts.join(days, ["day", "column"]).groupBy("day", "column", *days.columns[2:]).agg(
        F.count_if(is_new).alias("new_values"),
        F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).alias("new_records"),
        F.greatest(1 - F.sum(in_common), F.lit(0.0)).alias("drift"),
    )
    return compared.select(
        "day",
        "column",
        "records",
        (F.col("nulls") / F.col("records")).alias("null_share"),
        (F.col("nulls_before") / F.col("records_before")).alias("null_share_before"),
        "new_values",
        "new_records",
        "drift",
    )
