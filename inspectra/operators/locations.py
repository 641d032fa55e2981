"""Places found by what is nearly known of them: a misspelt address, or coordinates without a ZIP."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.similarity import normalize_raw_city
from inspectra.operators.joins import lookup_join
from inspectra.operators.similar_names import pair_scores
from inspectra.session import cpu_partitions, cut_lineage

EARTH_RADIUS_KM = 6371.0
# The first cubes are about 12 km wide. The earth, taken as a ball of radius 1, fits into cubes of width 2.
FIRST_CUBE, LAST_CUBE = 2.0**-9, 2.0
# So many places at most are compared with a point at a time, on average.
PLACES_AT_ONCE = 512
# Street, town and the rest of an address; the last two commas part them.
_ADDRESS = r"(?s)^(.*),([^,]*),([^,]*)$"


def _address_parts(text: Column) -> dict[str, Column]:
    """The parts of an address that are compared, evened out in case and outer white space; null where a part is missing."""
    street, town, region = (normalize_raw_city(F.regexp_extract(text, _ADDRESS, k)) for k in (1, 2, 3))
    number, zip_code = F.regexp_extract(street, "^[0-9]+", 0), F.regexp_extract(region, r"[0-9]+\z", 0)
    return {
        "street": street,
        "town": F.when(text.rlike(_ADDRESS), town),
        "number": F.when(number != "", number),
        "zip": F.when(zip_code != "", zip_code),
        "whole": normalize_raw_city(text),
    }


def match_addresses(wanted: DataFrame, known: DataFrame, threshold: float = 90.0) -> DataFrame:
    """For each distinct address in ``text`` of ``wanted`` the most similar one of ``known``: ``text``, ``matched``, ``score``.

    Both must name the same town and house number, and the same ZIP unless one has none, and their streets
    must score at least ``threshold``. The score is that of the whole addresses; equal scores go to the
    first by code points. Addresses without a house number or without two commas match nothing and are left out,
    as is every one without a match.
    """
    sides = []
    for side, rows in (("wanted", wanted), ("known", known)):
        texts = rows.select("text").where("text IS NOT NULL").distinct()
        parts = {name if name in ("town", "number") else f"{side}_{name}": part for name, part in _address_parts(F.col("text")).items()}
        sides.append(texts.select(F.col("text").alias(side), *[part.alias(name) for name, part in parts.items()]))
    lengths = F.length("wanted_street"), F.length("known_street")
    # The shorter street bounds what both can have in common.
    possible = 200.0 * F.least(*lengths) >= threshold * (lengths[0] + lengths[1])
    same_zip = F.coalesce(F.col("wanted_zip") == F.col("known_zip"), F.lit(True))
    # A missing town or number is null and joins nothing.
    pairs = sides[0].join(sides[1], ["town", "number"]).where(same_zip & possible)
    texts = ["wanted_street", "known_street", "wanted_whole", "known_whole"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streets = pair_scores(*(batch.column(c).to_pylist() for c in texts[:2]))
            near = batch.filter(pa.array(streets >= threshold))
            scores = pair_scores(*(near.column(c).to_pylist() for c in texts[2:]))
            yield pa.record_batch([near.column("wanted"), near.column("known"), scores], ["text", "known", "score"])

    tasks = pairs.select("wanted", "known", *texts).repartition(cpu_partitions(wanted.sparkSession))
    scored = tasks.mapInArrow(score, "text string, known string, score double")
    best = scored.groupBy("text").agg(F.min(F.struct((-F.col("score")).alias("less"), "known")).alias("best"))
    return best.select("text", F.col("best.known").alias("matched"), (-F.col("best.less")).alias("score"))


def locate_missing_inspections(inspections: DataFrame, cache: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Coordinates for inspections without them, from known places whose address is spelt a little differently.

    ``inspections`` has ``inspection_id``, ``address_key``, ``latitude`` and ``longitude``; ``cache`` has the saved replies per
    ``query``. One row per inspection that has an address key but lacks a coordinate: ``inspection_id``, ``matched``,
    ``score``, ``latitude`` and ``longitude``, the last four null without a match. A matched address has the
    coordinates of its reply, or else those of its complete inspection with the smallest id.
    """
    rows = cut_lineage(inspections.select("inspection_id", "address_key", "latitude", "longitude").where("address_key IS NOT NULL"), "addresses")
    complete = "latitude IS NOT NULL AND longitude IS NOT NULL"
    replies = cache.where(complete).select(F.col("query").alias("text"), F.lit(None).cast("bigint").alias("source"), "latitude", "longitude")
    visited = rows.where(complete).select(F.col("address_key").alias("text"), F.col("inspection_id").alias("source"), "latitude", "longitude")
    # A null source comes first.
    first = F.min(F.struct("source", "latitude", "longitude")).alias("place")
    places = cut_lineage(replies.union(visited).groupBy("text").agg(first).select("text", "place.latitude", "place.longitude"), "places")
    missing = rows.where(f"NOT ({complete})").select("inspection_id", F.col("address_key").alias("text"))
    matches = match_addresses(missing, places, threshold)
    located = matches.join(places.withColumnRenamed("text", "matched"), "matched")
    return lookup_join(missing, located, ["text"], salt_from=["inspection_id"]).select("inspection_id", "matched", "score", "latitude", "longitude")


def _on_ball(df: DataFrame, *names: str) -> DataFrame:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return df.select(*names, "latitude", "longitude", *[axis.alias(name) for axis, name in zip(axes, "xyz", strict=True)])


def valid_coordinates(latitude: Column, longitude: Column) -> Column:
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct ``latitude`` and ``longitude`` of ``points`` the nearest place, however far: ``name`` and ``distance_km``.

    ``places`` has ``name``, ``latitude`` and ``longitude``; equal distances go to the smallest name. Rows whose coordinates are
    null or out of range take no part. Without any place the result is empty.

    Points and places lie on a ball in a grid of cubes, and a point meets the places of its own and the adjoining cubes.
    If one is closer than a cube is wide, no other place can be closer. The points without such
    a place go on to cubes twice as wide. Neither the poles nor the date line are special on a ball.
    The places around a cube come to a point as lists, so that its distances need no rows of their own.
    """
    valid = valid_coordinates(F.col("latitude"), F.col("longitude"))
    waiting = cut_lineage(_on_ball(points.select("latitude", "longitude").where(valid).distinct()), "points")
    targets = cut_lineage(_on_ball(places.where(valid), "name"), "places")
    targets = targets.select("name", *[F.col(c).alias(f"place_{c}") for c in ("latitude", "longitude", *"xyz")])
    lists = -(-targets.count() // PLACES_AT_ONCE)
    axes = [f"cube_{axis}" for axis in "xyz"]

    def half_line(place: Column) -> Column:
        """Half the straight line from the row's point to a place."""
        angles = [F.radians(place[f"place_{c}"]) - F.radians(c) for c in ("latitude", "longitude")]
        square = F.pow(F.sin(angles[0] / 2), 2) + F.cos(F.radians("latitude")) * F.cos(F.radians(place["place_latitude"])) * F.pow(F.sin(angles[1] / 2), 2)
        return F.least(F.sqrt(square), F.lit(1.0))

    found, width = None, FIRST_CUBE
    while not (waiting.isEmpty() or targets.isEmpty()):
        near = targets.withColumn("list", F.pmod(F.xxhash64("name"), F.lit(lists)))
        for axis in "xyz":
            cube = F.floor(F.col(f"place_{axis}") / width)
            near = near.withColumn(f"cube_{axis}", F.explode(F.sequence(cube - 1, cube + 1)))
        near = near.groupBy(*axes, "list").agg(F.collect_list(F.struct("name", "place_latitude", "place_longitude")).alias("places"))
        met = waiting.select("*", *[F.floor(F.col(axis) / width).alias(f"cube_{axis}") for axis in "xyz"]).join(near, axes)
        best = F.array_min(F.transform("places", lambda place: F.struct(half_line(place).alias("half"), place["name"].alias("name"))))
        nearest = met.select("latitude", "longitude", best.alias("best")).groupBy("latitude", "longitude").agg(F.min("best").alias("best"))
        # The straight line to a place is twice ``half``.
        sure = nearest.where((2 * F.col("best.half") < width) | F.lit(width >= LAST_CUBE))
        sure = cut_lineage(sure.select("latitude", "longitude", "best.name", (2 * EARTH_RADIUS_KM * F.asin("best.half")).alias("distance_km")), "nearest")
        found = sure if found is None else found.union(sure)
        if width >= LAST_CUBE:
            break
        waiting = cut_lineage(waiting.join(sure, ["latitude", "longitude"], "left_anti"), "points")
        width *= 2
    if found is None:
        return waiting.select("latitude", "longitude", F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("distance_km")).limit(0)
    return found
