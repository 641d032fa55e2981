"""Column expressions: every function takes and returns a Spark ``Column``.

They compile to built-in Catalyst expressions, so they stay inside the JVM and
whole-stage code generation; none of them is a Python UDF.
"""

from inspectra.functions.dates import parse_feed_date
from inspectra.functions.facility import FACILITY_RULES, classify_facility
from inspectra.functions.geo import geojson_point, reply_is_usable
from inspectra.functions.numbers import rounded_ratio, to_real_number, to_whole_number
from inspectra.functions.similarity import (
    lcs_length,
    normalize_canonical,
    normalize_raw_city,
    similarity_score,
)
from inspectra.functions.text import (
    address_key,
    normalize_facility,
    pad_zip,
    strip_whitespace,
)
from inspectra.functions.violations import split_violations, violation_codes

__all__ = [
    "FACILITY_RULES",
    "address_key",
    "classify_facility",
    "geojson_point",
    "lcs_length",
    "normalize_canonical",
    "normalize_facility",
    "normalize_raw_city",
    "pad_zip",
    "parse_feed_date",
    "reply_is_usable",
    "rounded_ratio",
    "to_real_number",
    "similarity_score",
    "split_violations",
    "strip_whitespace",
    "to_whole_number",
    "violation_codes",
]
