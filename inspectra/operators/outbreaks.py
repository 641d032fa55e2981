"""Where and when failed inspections were most concentrated."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import pad_zip
from inspectra.operators.analytics import is_failure
from inspectra.operators.enrichment import zip_centroid_join
from inspectra.operators.locations import EARTH_RADIUS_KM
from inspectra.session import cpu_partitions

LONGEST_PERIOD = 12


def _fit(failures: np.ndarray, visits: np.ndarray) -> np.ndarray:
    """The log-likelihood of the failures at their own rate; 0 where none or all failed."""
    share = np.divide(failures, visits, out=np.zeros(np.shape(failures)), where=visits > 0)
    parts = [np.where(n > 0, n * np.log(np.where(n > 0, p, 1.0)), 0.0) for n, p in ((failures, share), (visits - failures, 1 - share))]
    return parts[0] + parts[1]


def densest_period(distances: np.ndarray, visits: np.ndarray, failures: np.ndarray) -> tuple[float, int, int, int, int, float] | None:
    """The area around one ZIP and the months in which failures stand out most against all other places and times.

    ``distances`` are those of all ZIPs from it; ``visits`` and ``failures`` have a row per ZIP and a column per month. Returns the radius, the
    first month and the number of months, visits, failures and score, or None if no area has more than the common share.
    Equal scores go to the smallest radius, then the fewest months, then the earliest.
    """
    order = np.argsort(distances, kind="stable")
    radii = distances[order]
    # ZIPs at one distance come into an area together.
    last = np.flatnonzero(np.append(radii[1:] != radii[:-1], True))
    months = visits.shape[1]
    longest = min(LONGEST_PERIOD, months)
    sums = []
    for table in (visits, failures):
        until = np.zeros((len(last), months + 1))
        until[:, 1:] = table[order].cumsum(axis=0)[last].cumsum(axis=1)
        inside = np.zeros((len(last), longest, months))
        for length in range(1, longest + 1):
            inside[:, length - 1, : months - length + 1] = until[:, length:] - until[:, :-length]
        sums.append(inside)
    n, f = sums
    all_n, all_f = float(visits.sum()), float(failures.sum())
    scores = _fit(f, n) + _fit(all_f - f, all_n - n) - _fit(np.array(all_f), np.array(all_n))
    scores[~(f * all_n > all_f * n)] = -np.inf
    area, length, first = np.unravel_index(scores.argmax(), scores.shape)
    if scores[area, length, first] == -np.inf:
        return None
    at = area, length, first
    return float(radii[last[area]]), int(first), int(length) + 1, int(n[at]), int(f[at]), float(scores[at])


def failure_outbreaks(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """For each ZIP the area around it and the period of up to a year in which failures were most concentrated.

    Compares the failures inside with those of all other places and times by the likelihood ratio of Kulldorff's scan
    statistic. Rows without a result or date, or whose ZIP has no centroid, do not count. Returns ``zip``, ``radius_km``,
    ``first_month``, ``last_month``, ``inspections``, ``failures`` and ``score``; ZIPs without an area of more than
    the common share of failures are left out.

    The inspections are first counted by ZIP and month. Only these counts, whose number the centroid table and the
    calendar limit, reach Spark's driver and from there every task.
    """
    spark = df.sparkSession
    rows = df.where("results IS NOT NULL AND inspection_date IS NOT NULL AND zip IS NOT NULL")
    month = (F.year("inspection_date") * 12 + F.month("inspection_date") - 1).alias("month")
    counts = rows.groupBy(pad_zip(F.col("zip")).alias("zip"), month).agg(F.count("*").alias("n"), F.count_if(is_failure(F.col("results"))).alias("f"))
    counts = zip_centroid_join(counts, centroids).orderBy("zip").toPandas()
    zips, owner = np.unique(counts["zip"].to_numpy(str), return_inverse=True)
    first_month = int(counts["month"].min()) if len(counts) else 0
    tables = np.zeros((2, len(zips), int(counts["month"].max()) - first_month + 1 if len(counts) else 1))
    for table, column in zip(tables, ("n", "f"), strict=True):
        table[owner, counts["month"] - first_month] = counts[column]
    latitude, longitude = (np.radians(counts.groupby("zip")[c].first().to_numpy(float)) for c in ("latitude", "longitude"))
    shared = spark.sparkContext.broadcast((zips, latitude, longitude, tables))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zips, latitude, longitude, (visits, failures) = shared.value
        for batch in batches:
            found = []
            for k in batch.column("id").to_pylist():
                half = np.sin((latitude - latitude[k]) / 2) ** 2 + np.cos(latitude[k]) * np.cos(latitude) * np.sin((longitude - longitude[k]) / 2) ** 2
                best = densest_period(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))), visits, failures)
                if best:
                    found.append((str(zips[k]), *best))
            columns = list(zip(*found, strict=True)) or [[]] * len(schema)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema.names)

    integers = ["first", "months", "inspections", "failures"]
    schema = pa.schema([("zip", pa.string()), ("radius_km", pa.float64()), *[(c, pa.int64()) for c in integers], ("score", pa.float64())])
    ids = spark.range(0, len(zips), 1, min(cpu_partitions(spark), max(len(zips), 1)))
    best = ids.mapInArrow(search, f"zip string, radius_km double, {', '.join(f'{c} long' for c in integers)}, score double")
    day = lambda month: F.make_date((month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    start = F.col("first") + first_month
    return best.select(
        "zip", "radius_km", day(start).alias("first_month"), day(start + F.col("months") - 1).alias("last_month"), "inspections", "failures", "score"
    )
