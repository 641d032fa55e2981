"""The cleaning of a feed in many splits stays one stage whose generated code the JVM compiles."""

from inspectra.plans.clean import clean_inspections
from tests.feed_rows import feed, replies, vocabulary

# The JVM interprets longer methods instead of compiling them.
LONGEST_COMPILED_METHOD = 8000


def test_cleaning_compiles(spark, scratch):
    feed(spark, [{"inspection_id": str(k)} for k in range(8)]).repartition(4).write.parquet(f"{scratch}/feed")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleaned = clean_inspections(spark.read.parquet(f"{scratch}/feed"), vocabulary(spark), replies(spark, []))
        stages = cleaned._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # A stage that does not compile at all has a size of -1.
    assert len(sizes) > 1 and all(0 < size <= LONGEST_COMPILED_METHOD for size in sizes), sizes
