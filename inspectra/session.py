"""Session helpers: shared work folders and lineage cuts.

Jobs that land files, keep streaming progress or cut long lineages write under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, or an error if none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def newest_number(spark: SparkSession, folder: str) -> int | None:
    """The highest of the whole numbers that name files or folders in ``folder``; None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return max((int(name) for name in names if name.isdecimal()), default=None)


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint folder and read it back.

    The result has no lineage to recompute: it survives the loss of any
    executor, unlike a cached or locally checkpointed frame. Writing Parquet
    computes the frame once (an RDD checkpoint computes it twice unless it is
    cached first), and the files carry row counts and column statistics, so
    a later ``count()`` or size check reads only their footers.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``minimum`` partitions when it has fewer.

    A large input already arrives in many file splits and is returned as is;
    a small or unsplittable one (say, a single Parquet row group) would
    otherwise pin every downstream step to one task. ``minimum`` defaults to
    the session's default parallelism. Counting partitions only plans the
    scan; it runs no job.
    """
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def cpu_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy steps over small data (at least the default parallelism)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)
