"""Reading the corpus tables and typing the results of Arrow functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and text, under fixed names, so that no other column of ``docs`` can clash."""
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))


def with_id(docs: DataFrame, fields: str) -> T.StructType:
    """The schema of ``docs``' first column followed by the ``fields`` of a DDL string."""
    return T.StructType([docs.schema[0], *T._parse_datatype_string(fields)]) if fields else T.StructType([docs.schema[0]])
