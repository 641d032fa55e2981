"""Businesses as connected components of licenses linked by shared names.

Two licenses belong to one business when some inspections carry the same
business name with each. Each license is linked to the smallest one that
shares a name with it, so a name held by many licenses gives one link per
license, and the components of these links are the businesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.operators.components import connected_components
from inspectra.session import cut_lineage


def license_name_edges(df: DataFrame) -> DataFrame:
    """Distinct ``(license_number, dba_name)`` pairs with both present."""
    return (
        df.filter(F.col("license_number").isNotNull() & F.col("dba_name").isNotNull())
        .select("license_number", "dba_name")
        .distinct()
    )


def business_license_components(df: DataFrame) -> DataFrame:
    """``(license_number, business_id, licenses)``: the smallest license of each component and its size."""
    edges = cut_lineage(license_name_edges(df))
    first = edges.groupBy("dba_name").agg(F.min("license_number").alias("first"))
    linked = edges.join(first, "dba_name").select("license_number", "first")
    labels = cut_lineage(connected_components(linked)).toDF("license_number", "business_id")
    sizes = labels.groupBy("business_id").agg(F.count(F.lit(1)).alias("licenses"))
    return labels.join(sizes, "business_id").select("license_number", "business_id", "licenses")
