"""From raw documents to packed training sequences, one stage after another.

Each stage takes the stored result of the one before it and returns what it
keeps, with the columns of ``documents``; the last returns the places of all
pieces in the training sequences.

Rows are told apart by their place in the stored table, so ids may repeat or be
null: every row is judged on its own, and of equal rows one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.exact_duplicates import exact_duplicates
from inspectra.llm.near_duplicates import near_duplicates
from inspectra.llm.quality import quality_verdicts, without_lines
from inspectra.llm.queries import pack_table
from inspectra.llm.secrets import fit_secret_model, redacted
from inspectra.llm.tables import read_table
from inspectra.session import cut_lineage


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the place of each row, under a name that no column starts with."""
    name = "row_place"
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _ranked_id(place: str) -> Column:
    """Orders rows by ``doc_id`` (null last), then by place."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(place).alias("place"))


def _with_text(docs: DataFrame, text: Column, like: DataFrame) -> DataFrame:
    """``docs`` with a new text and its length, in the columns of ``like``."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType)).select(like.columns)


def _keep(docs: DataFrame, place: str, kept: DataFrame) -> DataFrame:
    return docs.join(kept.toDF(place), place, "left_semi").drop(place)


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the lines that a host repeats from the others."""
    numbered, place = _numbered(docs)
    lines = f"{place}_lines"
    kept = quality_verdicts(numbered, id_column=place).where("kept").select("doc_id", "common_lines").toDF(place, lines)
    joined = numbered.join(kept, place)
    return _with_text(joined, without_lines(F.col("text"), F.col(lines)), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is equal apart from white space."""
    docs, place = _numbered(docs)
    ranked = docs.select(_ranked_id(place).alias("doc_id"), "text")
    return _keep(docs, place, exact_duplicates(ranked).where("kept").select("doc_id.place"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    docs, place = _numbered(docs)
    ranked = docs.select(_ranked_id(place).alias("doc_id"), "text")
    return _keep(docs, place, near_duplicates(ranked).where("doc_id = component_id").select("doc_id.place"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return _with_text(docs, redacted(F.col("text"), fit_secret_model(docs)), docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents into training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
