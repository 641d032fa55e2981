"""The bit-parallel LCS score against a textbook dynamic program."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inspectra.functions.similarity import lcs_length, similarity_score


def textbook_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_known_scores(spark):
    pairs = [("lakemnot", "lakemont", 87.5), ("chicgao", "chicago", 200 * 6 / 14), ("", "", 0.0), ("abc", "", 0.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(similarity_score(F.col("a"), F.col("b"))).collect()]
    assert got == [s for _, _, s in pairs]


words = st.text(alphabet="abcde fghé", max_size=20)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(words, st.text(alphabet="abcde fghé", max_size=70)), min_size=50, max_size=80))
def test_lcs_matches_textbook(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(lcs_length(F.col("a"), F.col("b"))).collect()]
    assert got == [textbook_lcs(a, b) for a, b in pairs]
