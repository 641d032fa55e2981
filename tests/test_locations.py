"""Places from misspelt addresses and nearest places against comparisons with all places."""

import math
import random
import re

import pytest

from inspectra.operators import locations
from inspectra.operators.locations import locate_missing_inspections, match_addresses, nearest_places
from tests.test_similar_names import score


def parts(text):
    found = re.fullmatch("(?s)(.*),([^,]*),([^,]*)", text)
    if not found:
        return None
    street, town, region = (p.lower().strip() for p in found.groups())
    number, zip_code = re.match("[0-9]*", street)[0], re.search("[0-9]*$", region)[0]
    return (street, town, number, zip_code) if number else None


def best_match(text, known, threshold):
    own, found = parts(text), []
    for other in known:
        place = parts(other)
        if own and place and own[1:3] == place[1:3] and (own[3] == place[3] or "" in (own[3], place[3])) and score(own[0], place[0]) >= threshold:
            found.append((-score(text, other), other))
    return (min(found)[1], -min(found)[0]) if found else None


def test_address_matches_equal_comparison_with_all(spark):
    rnd = random.Random(4)
    streets = ["N MAIN ST", "MAIN STREET", "W LAKE AVE", "LAKE AVENUE, SUITE 2", "é ROAD"]
    made_up = lambda: f"{rnd.choice(['12', '12', '7', ''])} {rnd.choice(streets)}, {rnd.choice(['Oak', 'oak ', 'Elm'])}, IL {rnd.choice(['60601', '60602', ''])}"
    spoil = lambda text: text[: (k := rnd.randrange(len(text)))] + rnd.choice(["", "X", " "]) + text[k + rnd.randint(0, 1) :]
    known = {made_up() for _ in range(120)} | {"no place", "1 A, B"}
    wanted = {spoil(rnd.choice(sorted(known))) for _ in range(200)} | {"12 MAIN", ""}
    table = lambda texts: spark.createDataFrame([(t, 1) for t in [*texts, None]], "text string, score int")
    found = {r.text: (r.matched, r.score) for r in match_addresses(table(wanted), table(known), 85).collect()}
    want = {text: match for text in wanted if (match := best_match(text, known, 85))}
    assert found == want and 50 < len(want) < len(wanted)


def test_located_inspections_take_replies_first(spark):
    place, near = "12 MAIN ST, Oak, IL 60601", "12 MAIN STT, Oak, IL 60601"
    other = "7 LAKE AVE, Oak, IL "
    rows = [(1, near, None, None), (2, place, 1.0, 1.0), (3, other, 5.0, 5.0), (4, other, 4.0, 4.0), (5, "7 LAKE AV, Oak, IL 60601", 9.0, None), (6, "9 X, Oak, IL ", None, None), (7, None, None, None)]
    inspections = spark.createDataFrame(rows, "inspection_id long, address_key string, latitude double, longitude double")
    cache = spark.createDataFrame([(place, 2.0, 3.0), (near, None, 1.0)], "query string, latitude double, longitude double")
    found = {r.inspection_id: (r.matched, r.latitude, r.longitude) for r in locate_missing_inspections(inspections, cache).collect()}
    assert found == {1: (place, 2.0, 3.0), 5: (other, 5.0, 5.0), 6: (None, None, None)}


def distance(a, b):
    (la, oa), (lb, ob) = ([math.radians(v) for v in p] for p in (a, b))
    half = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(math.sqrt(half), 1.0))


@pytest.mark.parametrize("at_once", [512, 5])
def test_nearest_places_equal_comparison_with_all(spark, monkeypatch, at_once):
    monkeypatch.setattr(locations, "PLACES_AT_ONCE", at_once)
    rnd = random.Random(6)
    places = [(f"{k:02d}", rnd.uniform(41, 43), rnd.uniform(-89, -87)) for k in range(40)]
    places += [("date line", 10.0, 179.9), ("pole", 89.9, 0.0), ("b", 41.5, -88.5), ("a", 41.5, -88.5), ("none", None, 1.0), ("far", 91.0, 0.0)]
    points = [(rnd.uniform(41, 43), rnd.uniform(-89, -87)) for _ in range(60)] + [(10.0, -179.9), (89.9, 180.0), (41.5, -88.5), (-60.0, 90.0), (-90.0, 0.0)]
    found = nearest_places(
        spark.createDataFrame(points * 2 + [(None, 1.0), (0.0, 181.0)], "latitude double, longitude double"),
        spark.createDataFrame(places, "name string, latitude double, longitude double"),
    ).collect()
    valid = [p for p in places if p[0] not in ("none", "far")]
    want = {p: min((distance(p, q[1:]), q[0]) for q in valid) for p in points}
    assert {(r.latitude, r.longitude): r.name for r in found} == {p: name for p, (_, name) in want.items()}
    assert all(r.distance_km == pytest.approx(want[r.latitude, r.longitude][0], abs=1e-6) for r in found) and len(found) == len(points)
    nowhere = spark.createDataFrame([], "name string, latitude double, longitude double")
    assert nearest_places(spark.createDataFrame(points, "latitude double, longitude double"), nowhere).count() == 0
