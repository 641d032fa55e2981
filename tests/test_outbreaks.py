"""Concentrations of failures against trying every area and period."""

import datetime as dt
import math
import random

import pytest

from inspectra.operators.outbreaks import failure_outbreaks
from tests.test_locations import distance


def fit(f, n):
    return sum(k * math.log(k / n) for k in (f, n - f) if k)


def plain_outbreaks(rows, places):
    zips = sorted({z for z, *_ in rows})
    months = sorted({y * 12 + m for _, (y, m), _ in rows})
    total, failed, found = len(rows), sum(f for *_, f in rows), {}
    for centre in zips:
        best = None
        for radius in sorted({distance(places[centre], places[z]) for z in zips}):
            inside = {z for z in zips if distance(places[centre], places[z]) <= radius}
            for length in range(1, 13):
                for first in range(months[0], months[-1] - length + 2):
                    chosen = [f for z, (y, m), f in rows if z in inside and first <= y * 12 + m < first + length]
                    n, f = len(chosen), sum(chosen)
                    if n and f * total > failed * n:
                        score = fit(f, n) + fit(failed - f, total - n) - fit(failed, total)
                        if best is None or score > best[-1] + 1e-9:
                            best = (radius, first, length, n, f, score)
        if best:
            found[centre] = best
    return found


def test_outbreaks_equal_trying_all(spark):
    rnd = random.Random(3)
    places = {"00501": (41.0, -88.0), "60601": (41.1, -88.0), "60602": (41.1, -88.0), "60603": (41.5, -88.3), "60604": (42.0, -87.0)}
    rows = [(z, (2020 + m // 12, m % 12 + 1), int(rnd.random() < (0.8 if z > "60602" and m in (11, 12) else 0.2))) for z in places for m in range(16) for _ in range(rnd.randint(0, 4))]
    given = [(z.lstrip("0"), dt.date(*month, 9), " FAIL" if f else "Pass") for z, month, f in rows] + [("9", dt.date(2020, 1, 1), "Fail"), ("60601", None, "Fail"), ("60601", dt.date(2020, 1, 1), None)]
    inspections = spark.createDataFrame(given, "zip string, inspection_date date, results string")
    centroids = spark.createDataFrame([(z, *p) for z, p in places.items()] + [("00009", None, 1.0)], "zip string, latitude double, longitude double")
    want = plain_outbreaks(rows, places)
    found = {r.zip: r for r in failure_outbreaks(inspections, centroids).collect()}
    assert found.keys() == want.keys() and len(want) == 5
    for z, (radius, first, length, n, f, score) in want.items():
        months = [(d.year * 12 + d.month) for d in (found[z].first_month, found[z].last_month)]
        assert (months[0], months[1] - months[0] + 1, found[z].inspections, found[z].failures) == (first, length, n, f)
        assert (found[z].radius_km, found[z].score) == pytest.approx((radius, score), abs=1e-6)
    assert failure_outbreaks(inspections.limit(0), centroids).count() == 0
