"""Coordinate enrichment from saved geocoder replies, and ZIP centroids.

Replies are fetched once, saved, and reduced to one coordinate pair per
address query (:func:`geocode_cache`); the cleaning then joins that cache
instead of calling a service row by row, so a task retry can never see a
different answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import address_key, geojson_point, pad_zip, reply_is_usable
from inspectra.functions.geo import parse_reply
from inspectra.operators.joins import (
    DEFAULT_MAX_BROADCAST_ROWS,
    SizedFrame,
    salted_join,
    sized,
)
from inspectra.session import cut_lineage


def geocode_cache(replies: DataFrame) -> DataFrame:
    """``(query, request_id, latitude, longitude)`` from the latest usable reply per query.

    A reply is usable when its status is 200 and its body is a JSON object
    with a ``features`` array; the latest is the one with the greatest
    ``requested_at``, then ``request_id``. Its first feature gives the
    coordinates (null when it has none). Queries without a usable reply are absent.
    """
    parsed = replies.select(
        "query", "request_id", "requested_at", "http_status", parse_reply(F.col("body")).alias("reply")
    ).filter(reply_is_usable(F.col("http_status"), F.col("reply")))
    latest = parsed.groupBy("query").agg(
        F.max(
            F.struct(
                F.col("requested_at"),
                F.col("request_id"),
                geojson_point(F.col("reply")).alias("point"),
            )
        ).alias("latest")
    )
    return latest.select(
        "query",
        F.col("latest.request_id").alias("request_id"),
        F.col("latest.point.latitude").alias("latitude"),
        F.col("latest.point.longitude").alias("longitude"),
    )


def with_address_key(df: DataFrame) -> DataFrame:
    """Add ``address_key`` built from address, city, state and stored ZIP."""
    return df.withColumn(
        "address_key", address_key(F.col("address"), F.col("city"), F.col("state"), F.col("zip"))
    )


def coordinates_missing(df: DataFrame) -> F.Column:
    """True when the raw latitude or longitude text is null."""
    return F.col("raw_latitude").isNull() | F.col("raw_longitude").isNull()


def backfill_coordinates(
    df: DataFrame,
    cache: DataFrame | SizedFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Final ``latitude``/``longitude`` and ``backfilled`` for rows with raw coordinate text.

    ``df`` carries ``raw_latitude``, ``raw_longitude``, ``address_key`` and
    ``ingest_seq``. Rows with both raw values keep them, parsed as doubles.
    Rows missing either take both values from the cache entry of their
    address key, so a present value is overwritten too and a miss leaves both
    null; the row always stays.

    A cache of checked size is broadcast and joined in place. A larger one is
    joined with salting; rows that need nothing from it spread evenly.
    """
    table = sized(cache).select(
        F.col("query").alias("address_key"),
        F.col("latitude").alias("_geo_lat"),
        F.col("longitude").alias("_geo_lon"),
    )
    lookup, rows = table.df, table.rows

    def finish(joined: DataFrame) -> DataFrame:
        missing = coordinates_missing(joined)
        found = F.col("_geo_lat").isNotNull() & F.col("_geo_lon").isNotNull()
        return joined.withColumns(
            {
                "latitude": F.when(missing, F.when(found, F.col("_geo_lat"))).otherwise(
                    F.col("raw_latitude").try_cast("double")
                ),
                "longitude": F.when(missing, F.when(found, F.col("_geo_lon"))).otherwise(
                    F.col("raw_longitude").try_cast("double")
                ),
                "backfilled": missing,
            }
        ).drop("_geo_lat", "_geo_lon")

    if rows <= max_broadcast_rows:
        return finish(df.join(F.broadcast(lookup), "address_key", "left"))
    # A complete row, or one without an address, gets a key of its own that no entry has.
    own_key = F.concat(F.lit("\0"), F.col("ingest_seq").cast("string"))
    key = F.coalesce(F.when(coordinates_missing(df), F.col("address_key")), own_key)
    named = lookup.withColumnRenamed("address_key", "_geo_key")
    return finish(salted_join(df.withColumn("_geo_key", key), named, ["_geo_key"], "left", ["ingest_seq"]).drop("_geo_key"))


def geocode_requests(missing: DataFrame) -> DataFrame:
    """Distinct non-null address keys of incomplete rows, with how many rows need each."""
    return (
        missing.filter(F.col("address_key").isNotNull())
        .groupBy("address_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def geocode_lookup(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Coordinates per needed key; ``found`` when the cache has the key with both values."""
    joined = requests.select("address_key").join(
        cache.select(F.col("query").alias("address_key"), "latitude", "longitude"), "address_key", "left"
    )
    found = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return joined.select(
        "address_key",
        F.when(found, F.col("latitude")).alias("latitude"),
        F.when(found, F.col("longitude")).alias("longitude"),
        found.alias("found"),
    )


def zip_centroid_join(summary: DataFrame, centroids: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach centroids to per-ZIP rows; ZIPs without a centroid with coordinates are dropped."""
    known = centroids.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "zip", "latitude", "longitude"
    )
    side = F.broadcast(known) if centroids.count() <= max_rows else known
    return summary.join(side, "zip", "inner")


def padded_zip(df: DataFrame) -> DataFrame:
    """Rows with a stored ZIP, with ``padded`` zero-filled to five characters."""
    return df.filter(F.col("zip").isNotNull()).select("inspection_id", "zip", pad_zip(F.col("zip")).alias("padded"))


def resolve_addresses(keys: DataFrame, resolver, path: str, column: str = "address_key") -> DataFrame:
    """Resolve address keys with a caller-supplied geocoder and save the answers.

    ``resolver`` takes a list of key texts and returns, for each, a
    ``(latitude, longitude)`` pair or ``None``. It runs inside tasks on
    batches of distinct keys (``mapInPandas``), so requests spread over the
    cluster and each key is asked once. The answers are written to ``path``
    and read back before anything joins them: a task that Spark reruns can
    never hand a different answer to a later stage. The result has the
    cache's columns (``query``, ``latitude``, ``longitude``) and can be
    unioned with :func:`geocode_cache` output.
    """
    import pandas as pd

    def resolve(batches):
        for batch in batches:
            texts = batch["query"].tolist()
            answers = resolver(texts)
            if len(answers) != len(texts):
                raise ValueError("the resolver must answer every key")
            yield pd.DataFrame(
                {
                    "query": texts,
                    "latitude": [None if a is None else float(a[0]) for a in answers],
                    "longitude": [None if a is None else float(a[1]) for a in answers],
                }
            )

    distinct = keys.select(F.col(column).alias("query")).filter(F.col("query").isNotNull()).distinct()
    distinct.mapInPandas(resolve, "query string, latitude double, longitude double").write.parquet(path)
    return keys.sparkSession.read.schema("query string, latitude double, longitude double").parquet(path)
