"""Session helpers: lineage cuts and spreading of small inputs."""

from inspectra.session import checkpoint_root, cut_lineage, spread, work_dir


def test_cut_lineage_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, [1, 2])], "k long, t string, a array<int>")
    cut = cut_lineage(df)
    assert cut.schema == df.schema
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert cut.inputFiles() and all(checkpoint_root(spark).split(":")[-1] in f for f in cut.inputFiles())


def test_spread_only_small_inputs(spark):
    wide = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(wide) is wide
    narrow = spark.range(0, 100, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))


def test_work_dirs_are_fresh(spark):
    assert work_dir(spark, "x") != work_dir(spark, "x")
