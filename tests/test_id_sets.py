"""Sets of ids in bitmaps against Python sets."""

import random

from pyspark.sql import functions as F

from inspectra.operators.id_sets import STORE_DDL, id_bitmaps, without_known


def test_unknown_ids_are_kept(spark):
    rnd = random.Random(3)
    draw = lambda n: [rnd.choice([rnd.randint(-40, 40), rnd.randint(32_700, 32_800), rnd.randint(-(2**62), 2**62)]) for _ in range(n)]
    first, second, asked = draw(60), draw(60), draw(300)
    asked += first[:20] + second[:20] + [0, 1, -1, 32_768, None]
    ids = lambda values: spark.createDataFrame([(v,) for v in values], "id long")
    store = id_bitmaps(ids(first)).withColumn("epoch", F.lit(0)).unionByName(id_bitmaps(ids(second)).withColumn("epoch", F.lit(1)))
    found = [r.id for r in without_known(ids(asked), store).collect()]
    assert sorted(found, key=str) == sorted((v for v in asked if v not in {*first, *second}), key=str)
    assert without_known(ids(asked), spark.createDataFrame([], STORE_DDL)).count() == len(asked)
