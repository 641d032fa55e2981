"""Cleaning audit: which rule removed each feed record.

Every feed record is attributed to the first cleaning rule it fails, in the
order the cleaning applies them; records that pass all rules are ``kept``
and are exactly the published rows. The attribution is a single pass over
the feed plus two lookups: the first copy of each id (a semi-aggregated key
table joined on the unique ``ingest_seq``) and the broadcast city map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import to_whole_number
from inspectra.operators.cleaning import result_kept
from inspectra.operators.joins import lookup_join
from inspectra.operators.matching import DEFAULT_THRESHOLD, city_map
from inspectra.plans.clean import raw_records

# The cleaning rules, in the order they are applied, with their step numbers.
RULES = [
    ("null type", 1),
    ("bad id", 2),
    ("later copy", 3),
    ("null license", 4),
    ("zero license", 5),
    ("null facility type", 6),
    ("null risk", 7),
    ("state", 8),
    ("city", 9),
    ("null zip", 10),
    ("excluded result", 11),
    ("kept", 12),
]


def attribute_records(feed: DataFrame, city_names: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every feed record with the ``rule`` and ``step`` that removed it (or ``kept``, 12)."""
    raw = raw_records(feed)
    parsed = raw.withColumn("_id", to_whole_number(F.col("inspection_id")))
    firsts = (
        parsed.filter(F.col("inspection_type").isNotNull() & F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.min("ingest_seq").alias("ingest_seq"))
        .select("ingest_seq", F.lit(True).alias("_first"))
    )
    with_first = parsed.join(firsts, "ingest_seq", "left")
    mapping = city_map(raw, city_names, threshold).select(F.col("raw_city").alias("city"), F.lit(True).alias("_matched"))
    flagged = lookup_join(with_first, mapping, ["city"], "left", salt_from=["ingest_seq"])
    license_value = to_whole_number(F.col("license_number"))
    rule = (
        F.when(F.col("inspection_type").isNull(), F.lit("null type"))
        .when(F.col("_id").isNull(), F.lit("bad id"))
        .when(F.col("_first").isNull(), F.lit("later copy"))
        .when(F.col("license_number").isNull(), F.lit("null license"))
        .when(license_value.eqNullSafe(0), F.lit("zero license"))
        .when(F.col("facility_type").isNull(), F.lit("null facility type"))
        .when(F.col("risk").isNull(), F.lit("null risk"))
        .when(~F.coalesce(F.col("state") == "IL", F.lit(False)), F.lit("state"))
        .when(F.col("_matched").isNull(), F.lit("city"))
        .when(F.col("zip").isNull(), F.lit("null zip"))
        .when(~result_kept(F.col("results")), F.lit("excluded result"))
        .otherwise(F.lit("kept"))
    )
    steps = F.create_map(*[x for name, step in RULES for x in (F.lit(name), F.lit(step))])
    return flagged.withColumn("rule", rule).withColumn("step", steps[F.col("rule")].cast("int"))


def cleaning_drop_report(feed: DataFrame, city_names: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(rule, step, dropped)`` for every rule, zeros included, plus ``kept`` as step 12."""
    counts = attribute_records(feed, city_names, threshold).groupBy("rule").agg(F.count(F.lit(1)).alias("dropped"))
    rules = feed.sparkSession.createDataFrame(RULES, "rule string, step int")
    return (
        rules.join(F.broadcast(counts), "rule", "left")
        .select("rule", "step", F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"))
        .orderBy("step")
    )


def quarantine_rejects(feed: DataFrame, city_names: DataFrame, path: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Write every dropped feed record with its first failed rule to Parquet at ``path``; read it back."""
    rejects = (
        attribute_records(feed, city_names, threshold)
        .filter(F.col("rule") != "kept")
        .select("ingest_seq", "inspection_id", "rule", "step")
    )
    rejects.write.mode("errorifexists").parquet(path)
    return feed.sparkSession.read.parquet(path)
