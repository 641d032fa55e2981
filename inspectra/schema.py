"""Schemas and fixed names of the inspection data model.

The raw feed is read as text exactly as the open-data service delivers it; the
published ``inspections`` table has a fixed, typed layout of 19 columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of a feed record that the jobs read, in delivery order.
FEED_FIELDS = [
    "inspection_id",
    "dba_name",
    "aka_name",
    "license_number",
    "facility_type",
    "risk",
    "address",
    "city",
    "state",
    "zip",
    "inspection_date",
    "inspection_type",
    "results",
    "violations",
    "latitude",
    "longitude",
]

# Columns the service adds that no job reads.
UNREAD_FEED_COLUMNS = ["location"] + [f"computed_region_{i}" for i in range(1, 6)]

# Raw records: the feed position plus every field as nullable text.
RAW_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in FEED_FIELDS]
)

# The published table, in column order.
INSPECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("inspection_id", T.LongType(), False),
        T.StructField("dba_name", T.StringType()),
        T.StructField("aka_name", T.StringType()),
        T.StructField("license_number", T.LongType()),
        T.StructField("facility_type", T.StringType()),
        T.StructField("risk", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("inspection_date", T.DateType()),
        T.StructField("inspection_type", T.StringType()),
        T.StructField("results", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("violations", T.StringType()),
        T.StructField("facility_type_clean", T.StringType()),
        T.StructField("violations_list", T.ArrayType(T.StringType())),
        T.StructField("violation_num_list", T.ArrayType(T.IntegerType())),
    ]
)

INSPECTION_COLUMNS = [f.name for f in INSPECTIONS_SCHEMA.fields]

# Maximum character lengths the table declares for its text columns.
LENGTH_LIMITS = {
    "dba_name": 255,
    "aka_name": 255,
    "facility_type": 255,
    "risk": 100,
    "city": 100,
    "state": 2,
    "zip": 10,
    "inspection_type": 255,
    "results": 100,
    "facility_type_clean": 255,
}

# Results of closed or unlocatable businesses; such records are not published.
EXCLUDED_RESULTS = ["Out of Business", "Business Not Located"]

# Outcomes offered by the yearly volume report.
DEFAULT_OUTCOMES = ["Pass", "Fail", "Pass w/ Conditions", "Not Ready", "No Entry"]

# Fields a record must carry for the cleaning to use it.
REQUIRED_FIELDS = [
    "inspection_type",
    "inspection_id",
    "license_number",
    "facility_type",
    "risk",
    "zip",
]


def inspections_ddl() -> str:
    """The table schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INSPECTIONS_SCHEMA.fields)
