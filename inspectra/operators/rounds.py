"""Rounds in which inspectors revisit businesses, with little travel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.operators.analytics import is_failure
from inspectra.operators.businesses import latest_inspections
from inspectra.operators.locations import valid_coordinates
from inspectra.operators.ranking import global_rank

# A round's stops are put in order together with those of so many rounds around it.
AREA_ROUNDS = 40
# Halvings of the map in each direction; the last are about a metre wide.
CURVE_STEPS = 25


def curve_places(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Where points lie along a Hilbert curve over the map: points close on the curve are close on the map."""
    y = ((latitude + 90) / 180 * (2**CURVE_STEPS - 1)).astype(np.int64)
    x = ((longitude + 180) / 360 * (2**CURVE_STEPS - 1)).astype(np.int64)
    place = np.zeros(len(x), np.int64)
    for step in range(CURVE_STEPS - 1, -1, -1):
        right, upper = (x >> step) & 1, (y >> step) & 1
        place = place * 4 + ((3 * right) ^ upper)
        # Each quarter holds the same curve, turned so that the four ends meet.
        mirrored = (upper == 0) & (right == 1)
        x, y = np.where(mirrored, ~x, x), np.where(mirrored, ~y, y)
        x, y = np.where(upper == 0, y, x), np.where(upper == 0, x, y)
    return place


def short_path(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """An order of the points in which going from one to the next is short, by undoing crossings while that helps.

    The given order is where it starts. A further point, at no distance from any other, closes the path to a circle
    and marks where it begins.
    """
    latitude, longitude = np.radians(latitude), np.radians(longitude)
    ball = np.column_stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
    count = len(ball)
    apart = np.zeros((count + 1, count + 1))
    apart[:count, :count] = np.sqrt(((ball[:, None] - ball) ** 2).sum(axis=2))
    order = np.arange(count + 1)
    later = np.triu(np.ones_like(apart, bool), 1)
    while True:
        following = np.roll(order, -1)
        lengths = apart[order, following]
        gain = lengths[:, None] + lengths - apart[np.ix_(order, order)] - apart[np.ix_(following, following)]
        first, last = np.unravel_index(np.where(later, gain, 0).argmax(), gain.shape)
        if gain[first, last] <= 1e-12 or first >= last:
            begin = int(np.flatnonzero(order == count)[0]) + 1
            return np.roll(order, -begin)[:count]
        order[first + 1 : last + 1] = order[first + 1 : last + 1][::-1].copy()


def reinspection_rounds(inspections: DataFrame, size: int = 12) -> DataFrame:
    """Every license whose latest inspection failed, as a ``stop`` of a ``round`` of at most ``size`` stops.

    There are as few rounds as possible. Licenses without valid coordinates have neither round nor stop. All stops are first
    put in order along a curve over the map; the stops of some rounds at a time, which lie close together, are then brought
    into a shorter order. So no task holds more than these, however many stops there are.
    """
    latest = latest_inspections(inspections.select("license_number", "inspection_id", "inspection_date", "results", "latitude", "longitude"))
    failed = latest.where(is_failure(F.col("results"))).select("license_number", "latitude", "longitude")
    valid = valid_coordinates(F.col("latitude"), F.col("longitude"))

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = curve_places(*(batch.column(c).to_numpy() for c in ("latitude", "longitude")))
            yield batch.append_column("curve", pa.array(places))

    columns = "license_number long, latitude double, longitude double"
    on_curve = failed.where(valid).mapInArrow(locate, f"{columns}, curve long")
    placed = global_rank(on_curve, [F.col("curve").asc(), F.col("license_number").asc()], "place")
    area = AREA_ROUNDS * size

    def arrange(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        order = short_path(*(table[c].to_numpy() for c in ("latitude", "longitude")))
        # Areas hold whole rounds, so only the last round of all can be short.
        places = table["place"][0].as_py() - 1 + np.arange(table.num_rows)
        numbers = [pa.array((n + 1).astype(np.int32)) for n in (places // size, places % size)]
        kept = table.select(["license_number", "latitude", "longitude"]).take(order)
        return kept.append_column("round", numbers[0]).append_column("stop", numbers[1])

    areas = placed.select("license_number", "latitude", "longitude", "place", F.floor((F.col("place") - 1) / area).alias("area"))
    rounds = areas.groupBy("area").applyInArrow(arrange, f"{columns}, round int, stop int")
    elsewhere = failed.where(~valid).select("*", F.lit(None).cast("int").alias("round"), F.lit(None).cast("int").alias("stop"))
    return rounds.unionByName(elsewhere)
