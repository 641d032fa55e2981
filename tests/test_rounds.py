"""Rounds for revisits: every stop once, few rounds, little travel."""

import datetime as dt
import random

import pytest

from inspectra.operators.rounds import reinspection_rounds
from tests.test_locations import distance


def spanning_tree_length(points):
    near = {p: distance(points[0], p) for p in points[1:]}
    total = 0.0
    while near:
        closest = min(near, key=near.get)
        total += near.pop(closest)
        for p in near:
            near[p] = min(near[p], distance(closest, p))
    return total


@pytest.mark.parametrize("spread", ["even", "towns"])
def test_rounds_are_few_and_short(spark, spread):
    rnd = random.Random(spread)
    towns = [(rnd.uniform(41, 42), rnd.uniform(-88, -87)) for _ in range(8)]
    place = lambda: (rnd.uniform(41, 42), rnd.uniform(-88, -87)) if spread == "even" else tuple(rnd.gauss(c, 0.02) for c in rnd.choice(towns))
    rows = [(k, k, dt.date(2024, 1, 1), " Fail", *place()) for k in range(700)]
    rows += [(k, k - 500, dt.date(2024, 1, 2), "Pass", 1.0, 1.0) for k in range(700, 800)] + [(900, 900, dt.date(2024, 1, 1), "FAIL", 91.0, 0.0)]
    schema = "inspection_id long, license_number long, inspection_date date, results string, latitude double, longitude double"
    found = reinspection_rounds(spark.createDataFrame(rows, schema)).collect()
    stops = {(r.round, r.stop): r for r in found}
    assert {r.license_number for r in found} == {*range(200), *range(300, 700), 900} and len(stops) == len(found)
    assert stops.pop((None, None)).license_number == 900
    assert stops.keys() == {(k // 12 + 1, k % 12 + 1) for k in range(600)}
    places = {key: (r.latitude, r.longitude) for key, r in stops.items()}
    travel = sum(distance(places[r, s], places[r, s + 1]) for r, s in places if (r, s + 1) in places)
    assert travel <= 1.3 * spanning_tree_length(list(places.values()))
