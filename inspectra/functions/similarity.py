"""Insert/delete similarity between two texts.

The score is ``200 * LCS(a, b) / (len(a) + len(b))``, where LCS is the length
of the longest common subsequence: 100 for equal texts, 0 for texts with no
character in common (and for two empty texts). It is computed with built-in
higher-order functions, so it runs inside the JVM without a Python UDF.

For a canonical text of at most 62 characters the LCS uses the bit-parallel
method of Allison and Dix (1986) as refined by Crochemore et al. (2001) and
Hyyrö (2004): one 64-bit word holds a row of the dynamic program, and each
character of the other text costs four word operations. Longer texts fall
back to the plain row-by-row dynamic program over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inspectra.functions.text import strip_whitespace

# Longest canonical text the single-word bit-parallel method handles.
MAX_BITPARALLEL_LENGTH = 62


def normalize_raw_city(c: Column) -> Column:
    """Upper-case, then lower-case, then strip outer white space (as the matcher compares them).

    Upper-casing turns ``ß`` into ``SS``. Spark drops it where ``lower`` follows directly, hence the empty text between them.
    """
    return strip_whitespace(F.lower(F.concat(F.upper(c), F.lit(""))))


def normalize_canonical(c: Column) -> Column:
    """Lower-case, then strip outer white space."""
    return strip_whitespace(F.lower(c))


def _bit(j: Column) -> Column:
    """``2 ** j`` as a bigint (exact for j up to 62)."""
    return F.pow(F.lit(2.0), j).cast("bigint")


def _chars(c: Column) -> Column:
    return F.filter(F.split(c, ""), lambda ch: ch != "")


def char_masks(b: Column) -> Column:
    """``map<char, bigint>``: for each character of ``b``, the bit set of its positions.

    Empty for empty text and for texts too long for one 64-bit word.
    """
    m = F.length(b)
    entries = F.transform(
        F.array_distinct(_chars(b)),
        lambda ch: F.struct(
            ch.alias("key"),
            F.aggregate(
                F.sequence(F.lit(0), m - 1),
                F.lit(0).cast("bigint"),
                lambda acc, j: acc.bitwiseOR(
                    F.when(F.substring(b, j + 1, 1) == ch, _bit(j)).otherwise(F.lit(0).cast("bigint"))
                ),
            ).alias("value"),
        ),
    )
    return F.when(
        (m > 0) & (m <= MAX_BITPARALLEL_LENGTH), F.map_from_entries(entries)
    ).otherwise(F.create_map().cast("map<string,bigint>"))


def _lcs_bitparallel(a: Column, m: Column, masks: Column) -> Column:
    full = _bit(m) - F.lit(1).cast("bigint")

    def step(v: Column, ch: Column) -> Column:
        u = v.bitwiseAND(F.coalesce(F.try_element_at(masks, ch), F.lit(0).cast("bigint")))
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    v = F.aggregate(_chars(a), full, step)
    return m - F.bit_count(v)


def _lcs_rows(a: Column, b: Column) -> Column:
    m = F.length(b)

    def row(prev: Column, ca: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), m),
            F.array(F.lit(0)),
            lambda cur, j: F.concat(
                cur,
                F.array(
                    F.when(F.substring(b, j, 1) == ca, F.get(prev, j - 1) + 1).otherwise(
                        F.greatest(F.get(prev, j), F.get(cur, j - 1))
                    )
                ),
            ),
        )

    return F.get(F.aggregate(_chars(a), F.array_repeat(F.lit(0), m + 1), row), m)


def lcs_length(a: Column, b: Column, masks: Column | None = None) -> Column:
    """Length of the longest common subsequence of ``a`` and ``b``.

    ``masks`` may carry ``char_masks(b)`` precomputed once per ``b``.
    """
    m = F.length(b)
    if masks is None:
        masks = char_masks(b)
    return (
        F.when((F.length(a) == 0) | (m == 0), F.lit(0))
        .when(m <= MAX_BITPARALLEL_LENGTH, _lcs_bitparallel(a, m, masks))
        .otherwise(_lcs_rows(a, b))
    )


def similarity_score(a: Column, b: Column, lcs: Column | None = None) -> Column:
    """``200 * LCS / (len(a) + len(b))`` as a double; 0 when both are empty."""
    total = F.length(a) + F.length(b)
    if lcs is None:
        lcs = lcs_length(a, b)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(200.0) * lcs / total)
