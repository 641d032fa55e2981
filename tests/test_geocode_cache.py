"""Which saved geocoder reply gives an address its coordinates, on made-up replies."""

import datetime as dt

from inspectra.operators.enrichment import geocode_cache, geocode_lookup
from tests.feed_rows import point_body, replies

NOON = dt.datetime(2024, 1, 1, 12)
LATER = NOON + dt.timedelta(hours=1)


def cached(spark, rows):
    return {r["query"]: (r.request_id, r.latitude, r.longitude) for r in geocode_cache(replies(spark, rows)).collect()}


def test_latest_usable_reply_wins(spark):
    found = cached(spark, [
        (1, "newer", NOON, 200, point_body(1.0, 2.0)),
        (2, "newer", LATER, 200, point_body(3.0, 4.0)),
        (3, "unusable later", NOON, 200, point_body(5.0, 6.0)),
        (4, "unusable later", LATER, 500, point_body(7.0, 8.0)),
        (5, "unusable later", LATER, 200, "not JSON"),
        (7, "same time", NOON, 200, point_body(9.0, 10.0)),
        (6, "same time", NOON, 200, point_body(11.0, 12.0)),
        (8, "failed", NOON, 404, point_body(1.0, 1.0)),
        (9, "later without a place", NOON, 200, point_body(1.0, 1.0)),
        (10, "later without a place", LATER, 200, '{"features": []}'),
    ])
    assert found == {
        "newer": (2, 4.0, 3.0),
        "unusable later": (3, 6.0, 5.0),
        "same time": (7, 10.0, 9.0),
        "later without a place": (10, None, None),
    }


def test_a_reply_is_one_object_with_a_list_of_features(spark):
    bodies = {
        "numbers": '{"features": [1]}',
        "null feature": '{"features": [null]}',
        "half a pair": '{"features": [{"geometry": {"coordinates": [null, 41.5]}}]}',
        "spaced": f" {point_body(1.5, 2.5)} \n",
        "text after": point_body(1.0, 2.0) + " x",
        "two objects": point_body(1.0, 2.0) + "," + point_body(1.0, 2.0),
        "no features": "{}",
        "features is text": '{"features": "none"}',
        "list": "[]",
        "empty": "",
        "null": None,
    }
    found = cached(spark, [(k, name, NOON, 200, body) for k, (name, body) in enumerate(bodies.items())])
    assert found == {"numbers": (0, None, None), "null feature": (1, None, None), "half a pair": (2, None, None), "spaced": (3, 2.5, 1.5)}


def test_lookup_finds_only_complete_pairs(spark):
    cache = geocode_cache(replies(spark, [(1, "a", NOON, 200, point_body(1.0, 2.0)), (2, "b", NOON, 200, '{"features": []}')]))
    wanted = spark.createDataFrame([("a",), ("b",), ("c",)], "address_key string")
    found = {r.address_key: (r.latitude, r.longitude, r.found) for r in geocode_lookup(wanted, cache).collect()}
    assert found == {"a": (2.0, 1.0, True), "b": (None, None, False), "c": (None, None, False)}
