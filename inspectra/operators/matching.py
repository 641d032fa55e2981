"""Fuzzy standardization of town names against a canonical vocabulary.

Raw cities are matched by value, not by row: the distinct raw texts (a few
thousand even when the feed holds billions of rows) are scored against the
vocabulary once, and the resulting map is joined back to the rows through a
size-checked broadcast, so the main town, which carries most rows, never
lands in a single shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.similarity import (
    char_masks,
    lcs_length,
    normalize_canonical,
    normalize_raw_city,
)
from inspectra.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, SizedFrame, lookup_join, sized
from inspectra.session import cpu_partitions

DEFAULT_THRESHOLD = 80
# Largest vocabulary that is broadcast; a longer one is joined by length band with a shuffle.
MAX_VOCABULARY_ROWS = 100_000


def prepare_vocabulary(city_names: DataFrame) -> DataFrame:
    """``(ordinal, canonical, norm, norm_len, masks)``, one row per canonical name."""
    norm = normalize_canonical(F.col("canonical"))
    return city_names.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("canonical"),
        norm.alias("norm"),
    ).select("ordinal", "canonical", "norm", F.length("norm").alias("norm_len"), char_masks(F.col("norm")).alias("masks"))


def distinct_raw_cities(feed: DataFrame, column: str = "city", partitions: int | None = None) -> DataFrame:
    """Distinct non-null raw city texts with their normalized form.

    The distinct texts are few bytes but each costs one similarity
    computation per vocabulary entry, so they are dealt round-robin over
    ``partitions`` tasks (a fixed count that adaptive execution does not
    coalesce) instead of the one or two partitions their byte size would get.
    """
    cities = feed.select(F.col(column).alias("raw_city")).filter(F.col("raw_city").isNotNull()).distinct()
    cities = cities.repartition(partitions or cpu_partitions(feed.sparkSession))
    norm = normalize_raw_city(F.col("raw_city"))
    return cities.select("raw_city", norm.alias("raw_norm")).withColumn("raw_len", F.length("raw_norm"))


def _score(pairs: DataFrame) -> DataFrame:
    lcs = lcs_length(F.col("raw_norm"), F.col("norm"), F.col("masks"))
    total = F.col("raw_len") + F.col("norm_len")
    return pairs.withColumn("lcs", lcs).withColumn(
        "score", F.when(total == 0, F.lit(0.0)).otherwise(F.lit(200.0) * F.col("lcs") / total)
    )


def _vocabulary_side(vocabulary: DataFrame, city_names: DataFrame) -> DataFrame:
    """Broadcast the prepared vocabulary when the name table is within the size limit.

    The limit is checked on the name table itself (a metadata count for a
    stored table), since preparing it adds at most a bounded number of rows
    per name.
    """
    return F.broadcast(vocabulary) if city_names.count() <= MAX_VOCABULARY_ROWS else vocabulary


def city_similarity(feed: DataFrame, city_names: DataFrame) -> DataFrame:
    """Every distinct raw city scored against every canonical name.

    The output is the full score matrix, one row per (raw city, name) pair,
    so its size is the number of distinct raw cities times the vocabulary.
    """
    cities = distinct_raw_cities(feed)
    vocab = _vocabulary_side(prepare_vocabulary(city_names), city_names)
    pairs = cities.join(vocab, how="inner", on=F.lit(True))
    return _score(pairs).select("raw_city", "ordinal", "score")


def _length_bands(vocabulary: DataFrame, threshold: float) -> DataFrame:
    """Each vocabulary row repeated for every raw length that can still reach ``threshold``.

    ``200 * LCS / (la + lb) >= t`` needs ``200 * min(la, lb) >= t * (la + lb)``,
    i.e. ``la`` between ``t * lb / (200 - t)`` and ``lb * (200 - t) / t``.
    """
    t = float(threshold)
    # The band is widened by a hair so that rounding can only add candidates;
    # the exact integer test after scoring removes them again.
    lo = F.ceil(F.col("norm_len") * F.lit(t / (200.0 - t)) - F.lit(1e-6)).cast("int")
    hi = F.floor(F.col("norm_len") * F.lit((200.0 - t) / t) + F.lit(1e-6)).cast("int")
    return vocabulary.filter(F.col("norm_len") > 0).withColumn(
        "raw_len", F.explode(F.sequence(F.greatest(lo, F.lit(1)), F.greatest(hi, F.lit(1))))
    )


def city_map(feed: DataFrame, city_names: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(raw_city, city, score)``: the best canonical name of each raw city scoring at least ``threshold``.

    The best name has the highest score, ties going to the smallest ordinal.
    Candidate pairs are generated by an equi-join on the raw length, limited
    to the lengths that can reach the threshold; pairs outside that band
    cannot qualify, so the pruning never changes the answer.
    """
    cities = distinct_raw_cities(feed)
    vocab = prepare_vocabulary(city_names)
    if 0 < threshold < 200:
        pairs = cities.join(_vocabulary_side(_length_bands(vocab, threshold), city_names), "raw_len")
    else:
        pairs = cities.join(_vocabulary_side(vocab, city_names), how="inner", on=F.lit(True))
    # The threshold test rides inside the maximum instead of filtering the
    # pairs, so the LCS is evaluated once per pair (a filter would be pushed
    # into the join condition and evaluated again for the projection).
    scored = _score(pairs).withColumn(
        "qualifies", F.lit(200) * F.col("lcs") >= F.lit(threshold) * (F.col("raw_len") + F.col("norm_len"))
    )
    best = scored.groupBy("raw_city").agg(
        F.max(
            F.struct(
                F.col("qualifies"), F.col("score"), (-F.col("ordinal")).alias("neg_ordinal"), F.col("canonical")
            )
        ).alias("best")
    )
    return best.filter(F.col("best.qualifies")).select(
        "raw_city", F.col("best.canonical").alias("city"), F.col("best.score").alias("score")
    )


def fuzzy_standardize_cities(
    df: DataFrame,
    mapping: DataFrame | SizedFrame,
    column: str = "city",
    keep_raw: str | None = "raw_city",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace each row's city by its mapped canonical name; rows without a match are dropped."""
    renamed = df.withColumnRenamed(column, "raw_city")
    joined = lookup_join(
        renamed,
        sized(mapping).select("raw_city", F.col("city").alias("_canonical"), F.col("score").alias("city_score")),
        ["raw_city"],
        "inner",
        salt_from=["ingest_seq"] if "ingest_seq" in df.columns else None,
        max_broadcast_rows=max_broadcast_rows,
    )
    joined = joined.withColumn(column, F.col("_canonical")).drop("_canonical")
    if keep_raw is None:
        return joined.drop("raw_city")
    if keep_raw != "raw_city":
        joined = joined.withColumnRenamed("raw_city", keep_raw)
    return joined


def city_match_audit(feed: DataFrame, city_names: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per distinct raw city (null as one group): records, best score and the chosen name.

    ``canonical`` is null when the best score is under ``threshold``, i.e.
    when the records are dropped. Best score and choice come from one
    scoring pass over the full score matrix: the pair with the highest score
    (ties to the smallest ordinal) is the choice exactly when it reaches the
    threshold.
    """
    records = feed.groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("records"))
    cities = distinct_raw_cities(feed)
    vocab = _vocabulary_side(prepare_vocabulary(city_names), city_names)
    scored = _score(cities.join(vocab, how="inner", on=F.lit(True))).withColumn(
        "qualifies", F.lit(200) * F.col("lcs") >= F.lit(threshold) * (F.col("raw_len") + F.col("norm_len"))
    )
    best = scored.groupBy("raw_city").agg(
        F.max(
            F.struct(F.col("score"), (-F.col("ordinal")).alias("neg_ordinal"), F.col("canonical"), F.col("qualifies"))
        ).alias("best")
    )
    chosen = best.select(
        "raw_city",
        F.when(F.col("best.qualifies"), F.col("best.canonical")).alias("canonical"),
        F.col("best.score").alias("best_score"),
    )
    return records.join(chosen, "raw_city", "left").select("raw_city", "records", "canonical", "best_score")
