"""Where each licensed business stands: its latest outcome, its risk of failing, and its neighbours.

All functions take the cleaned inspections table. A license is reduced to one
small row with partial aggregation before anything is joined.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.operators.analytics import is_failure
from inspectra.operators.joins import lookup_join
from inspectra.session import cut_lineage

EARTH_RADIUS_M = 6_371_000.0
DEFAULT_CUTOFF = dt.date(2025, 1, 1)


def latest_inspections(df: DataFrame) -> DataFrame:
    """The whole row of each license's latest dated inspection; ties go to the greatest id."""
    dated = df.filter(F.col("license_number").isNotNull() & F.col("inspection_date").isNotNull())
    latest = F.max_by(F.struct(*df.columns), F.struct("inspection_date", "inspection_id"))
    return dated.groupBy("license_number").agg(latest.alias("latest")).select("latest.*")


def failure_risk(df: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF, prior_weight: float = 10.0) -> DataFrame:
    """Each inspection on or after ``cutoff`` with its chance of failing, judged by what came before.

    ``(inspection_id, license_number, inspection_date, failed, probability)``.
    The probability is the license's earlier failure share, drawn towards the
    share of all licenses as if ``prior_weight`` average inspections had been
    added, so that one early failure does not mark a business for good and an
    unknown license gets the overall share. It is null when nothing is dated
    before ``cutoff``.
    """
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    dated = cut_lineage(
        df.filter(F.col("inspection_date").isNotNull()).select(
            "inspection_id",
            "license_number",
            "inspection_date",
            F.coalesce(is_failure(F.col("results")), F.lit(False)).alias("failed"),
        )
    )
    known = cut_lineage(
        dated.filter(F.col("inspection_date") < F.lit(cutoff))
        .groupBy("license_number")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("fails"))
    )
    overall = known.select(F.try_divide(F.sum("fails"), F.sum("n"))).scalar()
    scored = dated.filter(F.col("inspection_date") >= F.lit(cutoff))
    joined = lookup_join(scored, known, ["license_number"], "left", salt_from=["inspection_id"])
    fails, n = F.coalesce("fails", F.lit(0)), F.coalesce("n", F.lit(0))
    probability = (fails + F.lit(prior_weight) * overall) / (n + F.lit(prior_weight))
    return joined.select("inspection_id", "license_number", "inspection_date", "failed", probability.alias("probability"))


def failing_neighbours(df: DataFrame, radius: float = 500.0) -> DataFrame:
    """Per license, how many others lie within ``radius`` metres and how many of them failed last time.

    ``(license_number, neighbours, failing)``, from every license's latest
    inspection; licenses whose latest inspection has no valid coordinates are
    left out. Licenses at one spot are counted together first. The spots are
    points on a sphere in a grid of cubes as wide as the radius, so each meets
    only the spots of its own and the adjoining cubes, at the poles and across
    the date line too. How many spots a cube holds depends on how densely a
    place is built up, not on the number of inspections.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = cut_lineage(
        latest_inspections(df.select("license_number", "inspection_id", "inspection_date", "results", "latitude", "longitude"))
        .filter(valid)
        .select(
            "license_number", "latitude", "longitude", F.coalesce(is_failure(F.col("results")), F.lit(False)).cast("long").alias("failed")
        )
    )
    # The straight line through the sphere between two points that are `radius` apart on its surface.
    reach = 2 * EARTH_RADIUS_M * math.sin(min(radius / (2 * EARTH_RADIUS_M), math.pi / 2))
    width = max(reach, 1.0)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    spots = places.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("fails"))
    spots = spots.withColumns(
        {
            "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
            "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
            "z": EARTH_RADIUS_M * F.sin(latitude),
        }
    )
    cube = {f"cube_{axis}": F.floor(F.col(axis) / width) for axis in "xyz"}
    others = spots.select("n", "fails", *[F.col(axis).alias(f"other_{axis}") for axis in "xyz"], *[c.alias(k) for k, c in cube.items()])
    near = spots.drop("n", "fails").withColumns(cube)
    for name in cube:
        near = near.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    distance = F.sqrt(sum((F.pow(F.col(axis) - F.col(f"other_{axis}"), 2) for axis in "xyz"), F.lit(0.0)))
    around = (
        near.join(others, list(cube))
        # A millimetre for rounding keeps licenses at the same spot together for any radius.
        .filter(distance <= reach + 0.001)
        .groupBy("latitude", "longitude")
        .agg(F.sum("n").alias("n"), F.sum("fails").alias("fails"))
    )
    joined = lookup_join(places, around, ["latitude", "longitude"], "inner", salt_from=["license_number"])
    return joined.select("license_number", (F.col("n") - 1).alias("neighbours"), (F.col("fails") - F.col("failed")).alias("failing"))


def violation_pairs(df: DataFrame) -> DataFrame:
    """How often two violation codes occur in one inspection, against chance.

    ``(code, other, together, confidence, lift)`` for every ordered pair of
    different codes found together. ``confidence`` is the share of the
    inspections with ``code`` that also have ``other``; ``lift`` divides it by
    the share of all inspections with any code that have ``other``. Equal sets
    of codes are counted before their pairs are listed.
    """
    codes = F.array_sort(F.array_distinct(F.filter("violation_num_list", lambda code: code.isNotNull())))
    sets = cut_lineage(
        df.select(codes.alias("codes")).filter(F.size("codes") > 0).groupBy("codes").agg(F.count(F.lit(1)).alias("n")), "code-sets"
    )
    per_code = cut_lineage(sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("inspections")))
    inspections = sets.select(F.sum("n")).scalar()
    pairs = (
        sets.select("codes", "n", F.explode("codes").alias("code"))
        .select("code", "n", F.explode("codes").alias("other"))
        .filter(F.col("code") != F.col("other"))
        .groupBy("code", "other")
        .agg(F.sum("n").alias("together"))
    )
    joined = lookup_join(pairs, per_code.withColumnRenamed("inspections", "with_code"), ["code"], "inner", salt_from=["other"])
    joined = lookup_join(
        joined, per_code.select(F.col("code").alias("other"), F.col("inspections").alias("with_other")), ["other"], "inner", salt_from=["code"]
    )
    # One product of both counts, so that a pair and its reverse have exactly the same lift.
    lift = F.col("together") * inspections.cast("double") / (F.col("with_code").cast("double") * F.col("with_other").cast("double"))
    return joined.select("code", "other", "together", (F.col("together") / F.col("with_code")).alias("confidence"), lift.alias("lift"))
