"""Facility categories by ordered keyword rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The category rules, in priority order: a lower-cased facility type takes the
# category of the first rule whose pattern occurs anywhere in it.
FACILITY_RULES = [
    ("restaurant", "restaurant|restu"),
    ("daycare", "daycare|after school|children.*services|1023|combo"),
    ("school", "school|cafeteria|university|college"),
    ("grocery store", "grocery|taqueria|butcher"),
    ("bakery", "bakery|pastry"),
    ("coffee shop", "coffee|tea|cafe"),
    ("ice cream", "ice cream|paleteria|frozen dessert|gelato"),
    ("tavern/bar", "tavern|bar|liquor|lounge"),
    ("mobile vendor", "mobile|push cart|vending machine"),
    ("church", "chur"),
    ("event/catering", "banquet|cater|event|venue"),
    ("shared kitchen", "shared kitchen|commissary"),
    ("healthcare", "hospital|nursing|rehab|senior|care"),
    ("retail store", "convenience|dollar|store|retail"),
    ("fitness", "gym|fitness|health club|nutrition"),
]


def classify_facility(c: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """Category of the first matching rule; ``other`` if none matches, ``unknown`` for null.

    Rules match substrings, so ``steak house`` contains ``tea`` and is a coffee shop.
    """
    lowered = F.lower(c)
    expr = F.when(c.isNull(), F.lit("unknown"))
    for label, pattern in rules or FACILITY_RULES:
        expr = expr.when(lowered.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit("other"))
