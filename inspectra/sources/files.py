"""File sources and sinks: raw JSON, JSON arrays, and the cleaned CSV export."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from inspectra.schema import INSPECTIONS_SCHEMA, RAW_SCHEMA

# CSV options that keep text exactly: quotes doubled, outer spaces kept,
# multi-line values allowed. Null is written as an unquoted empty field and
# empty text as a quoted one (""). On reading, the parser already returns
# null for an unquoted empty field; the null marker is set to a NUL
# character so that a quoted "" stays empty text.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000"}

_LIST_COLUMNS = {"violations_list": "array<string>", "violation_num_list": "array<int>"}


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save records as JSON lines, one file per partition; null fields are left out."""
    df.write.mode(mode).json(path)


def write_json_arrays(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save records as JSON array files: each partition becomes one file holding one array.

    Every file is a complete JSON document, so a reader with ``multiLine``
    can read them in parallel. The text is produced one Arrow batch at a
    time (the opening bracket, the elements joined by commas, the closing
    bracket on its own line), so a partition is never held in memory whole.
    A single file needs a single partition.
    """
    lines = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))

    def wrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = False
        for batch in batches:
            if batch.empty:
                continue
            prefix = "," if opened else "["
            opened = True
            yield pd.DataFrame({"value": [prefix + ",\n".join(batch["value"].tolist())]})
        yield pd.DataFrame({"value": ["]" if opened else "[]"]})

    lines.mapInPandas(wrap, "value string").write.mode(mode).text(path)


def read_json(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, array: bool = False) -> DataFrame:
    """Read JSON lines (or JSON array files) under an explicit schema; absent keys read as null."""
    return spark.read.schema(schema).option("multiLine", str(array).lower()).json(path)


def export_inspections_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write inspections as CSV with a header; list columns become JSON list text."""
    out = df.withColumns({c: F.to_json(F.col(c)) for c in _LIST_COLUMNS if c in df.columns})
    out.write.mode(mode).options(**_CSV_WRITE_OPTIONS).csv(path)


def restore_list(c: str, element_type: str) -> F.Column:
    """Parse list text back into an array; missing text gives ``[]``, unparsable text fails the job."""
    parsed = F.from_json(F.col(c), element_type, {"mode": "FAILFAST"})
    return F.coalesce(parsed, F.array().cast(element_type))


def read_inspections_csv(spark: SparkSession, path: str, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read an inspections CSV export under the table schema, restoring the list columns.

    Text such as ``NA`` or ``None`` is kept as text; list any tokens that
    should read as null in ``null_tokens`` (they apply to text columns).
    """
    text_schema = StructType(
        [f if f.name not in _LIST_COLUMNS else StructField(f.name, StringType(), True) for f in INSPECTIONS_SCHEMA.fields]
    )
    raw = spark.read.schema(text_schema).options(**_CSV_READ_OPTIONS).csv(path)
    if null_tokens:
        tokens = list(null_tokens)
        text_columns = [
            f.name for f in INSPECTIONS_SCHEMA.fields if f.dataType == StringType() and f.name not in _LIST_COLUMNS
        ]
        raw = raw.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in text_columns})
    return raw.withColumns({c: restore_list(c, t) for c, t in _LIST_COLUMNS.items()}).withColumn(
        "violations", F.when(F.col("violations") != "", F.col("violations"))
    )
