"""Geocoder reply parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts of a GeoJSON feature collection that the lookup reads; features are kept as text until one is needed.
COLLECTION_SCHEMA = "array<struct<features: array<string>>>"
FEATURE_SCHEMA = "geometry struct<coordinates: array<double>>"


def parse_reply(body: Column) -> Column:
    """The parsed reply, or null unless the whole text is one JSON object.

    The parser stops after the first value; as the only element of a list, an
    object that other text follows is an error.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), COLLECTION_SCHEMA)
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def reply_is_usable(http_status: Column, parsed: Column) -> Column:
    """A reply counts when it succeeded and holds a ``features`` array."""
    return (http_status == 200) & parsed.isNotNull() & parsed["features"].isNotNull()


def geojson_point(parsed: Column) -> Column:
    """``struct(latitude, longitude)`` of the first feature.

    GeoJSON stores ``[longitude, latitude]``; both are null when there is no
    feature or the first one lacks two coordinates.
    """
    coords = F.from_json(F.get(parsed["features"], 0), FEATURE_SCHEMA)["geometry"]["coordinates"]
    complete = F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()
    return F.struct(
        F.when(complete, F.get(coords, 1)).alias("latitude"),
        F.when(complete, F.get(coords, 0)).alias("longitude"),
    )
