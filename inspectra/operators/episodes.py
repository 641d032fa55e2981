"""How long each violation at a business stays, from one inspection to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions import strip_whitespace
from inspectra.operators.ranking import global_rank
from inspectra.session import cut_lineage

# Results, in lower case, of visits at which something was inspected.
INSPECTED_RESULTS = ("pass", "pass w/ conditions", "fail")


def violation_episodes(df: DataFrame) -> DataFrame:
    """The longest unbroken runs of a license's inspections that all found the same violation code.

    One row per ``license_number``, ``code`` and ``episode`` (from 1 in time): ``first_seen``, ``last_seen``, the number of
    ``inspections``, ``cleared`` (the date of the next inspection, null if there is none yet) and ``days_open`` until then.
    Visits without an inspection, and rows without a license or date, do not count.

    All inspections get one numbering by license, date and id, so that neighbours in time have neighbouring numbers. A
    run starts where the inspection before has not got the code, and ends where the next has not, which is found before
    inspections are divided into their codes. Starts and ends, numbered in the same order, pair up. No step needs all inspections of one license in one task, however many it has.
    """
    inspected = F.lower(strip_whitespace(F.col("results"))).isin(*INSPECTED_RESULTS)
    dated = df.where(inspected & F.col("license_number").isNotNull() & F.col("inspection_date").isNotNull())
    codes = F.array_distinct(F.filter("violation_num_list", lambda code: code.isNotNull())).alias("codes")
    order = [F.col(c).asc() for c in ("license_number", "inspection_date", "inspection_id")]
    visits = cut_lineage(global_rank(dated.select("license_number", "inspection_date", "inspection_id", codes), order, "place"), "visits")
    before = visits.select("license_number", (F.col("place") + 1).alias("place"), F.col("codes").alias("codes_before"))
    after = visits.select("license_number", (F.col("place") - 1).alias("place"), F.col("codes").alias("codes_after"), F.col("inspection_date").alias("cleared"))
    beside = visits.join(before, ["license_number", "place"], "left").join(after, ["license_number", "place"], "left")
    lacking = lambda other: F.array_except("codes", F.coalesce(other, F.array().cast("array<int>"))).alias(other.replace("codes_", "none_"))
    edges = cut_lineage(beside.select("license_number", "inspection_date", "place", "cleared", lacking("codes_before"), lacking("codes_after")), "edges")

    def numbered(codes: str, *columns: Column) -> DataFrame:
        """The inspections at one end of a run, numbered by license, code and time."""
        found = edges.select("license_number", F.explode(codes).alias("code"), *columns)
        return global_rank(found, [F.col("license_number").asc(), F.col("code").asc(), found[found.columns[2]].asc()], "number")

    starts = numbered("none_before", F.col("place").alias("start"), F.col("inspection_date").alias("first_seen"))
    ends = numbered("none_after", F.col("place").alias("end"), F.col("inspection_date").alias("last_seen"), F.col("cleared"))
    runs = cut_lineage(starts.join(ends.drop("license_number", "code"), "number"), "runs")
    first = runs.groupBy("license_number", "code").agg(F.min("number").alias("first_number"))
    followed = runs.join(first, ["license_number", "code"])
    return followed.select(
        "license_number",
        "code",
        (F.col("number") - F.col("first_number") + 1).cast("int").alias("episode"),
        "first_seen",
        "last_seen",
        (F.col("end") - F.col("start") + 1).cast("bigint").alias("inspections"),
        "cleared",
        F.datediff("cleared", "first_seen").alias("days_open"),
    )
