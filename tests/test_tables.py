"""Unions of record batches and appends to a published table."""

import uuid

import pytest

from inspectra.operators.setops import union_batches
from inspectra.schema import INSPECTIONS_SCHEMA

# A made-up inspection; each test changes a few fields.
INSPECTION = dict.fromkeys(INSPECTIONS_SCHEMA.fieldNames()) | {"inspection_id": 1, "dba_name": "A", "inspection_type": "Canvass", "violation_num_list": [3, None]}


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def inspections(spark, changes):
    return spark.createDataFrame([tuple((INSPECTION | c)[f] for f in INSPECTIONS_SCHEMA.fieldNames()) for c in changes], INSPECTIONS_SCHEMA)


def test_union_keeps_all_rows_and_fields(spark):
    saved = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], "id long, name string, old string")
    batch = spark.createDataFrame([("b", 2, None), (None, 1, 5)], "name string, id long, new int")
    assert rows_of(union_batches(saved, batch), "id", "name", "old", "new") == [
        (1, "a", "x", None), (1, "a", "x", None), (1, None, None, 5), (2, "b", None, None)
    ]
    assert union_batches(saved, batch.limit(0)).count() == 2
