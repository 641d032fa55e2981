"""Builders for small, made-up feed records used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inspectra.schema import FEED_FIELDS, RAW_SCHEMA

# A made-up, valid example record; each test case changes a few fields.
EXAMPLE = {
    "inspection_id": "1001",
    "dba_name": "Acme Foods LLC",
    "aka_name": "Acme Diner",
    "license_number": "2001",
    "facility_type": "Restaurant",
    "risk": "Risk 1 (High)",
    "address": "1 W MAIN ST",
    "city": "CHICAGO",
    "state": "IL",
    "zip": "60601",
    "inspection_date": "2020-01-02T00:00:00.000",
    "inspection_type": "Canvass",
    "results": "Pass",
    "violations": "3. HAND SINK",
    "latitude": "41.88",
    "longitude": "-87.63",
}

# A made-up vocabulary in list order (the order breaks score ties).
VOCABULARY = ["Chicago", "Evanston", "Oak Park", "Oak Lawn", "Chicago Heights", "Worth"]


def feed(spark: SparkSession, changes: list[dict]) -> DataFrame:
    rows = []
    for seq, change in enumerate(changes):
        record = {**EXAMPLE, **change}
        rows.append((seq, *[record[f] for f in FEED_FIELDS]))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def vocabulary(spark: SparkSession, names: list[str] = VOCABULARY) -> DataFrame:
    return spark.createDataFrame(list(enumerate(names)), "ordinal int, canonical string")


def replies(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(request_id, query, requested_at, http_status, body)`` rows."""
    return spark.createDataFrame(rows, "request_id long, query string, requested_at timestamp, http_status int, body string")


def point_body(lon: float, lat: float, features: int = 1) -> str:
    feature = '{"type": "Feature", "geometry": {"type": "Point", "coordinates": [%s, %s]}}' % (lon, lat)
    return '{"type": "FeatureCollection", "features": [%s]}' % ", ".join([feature] * features)
