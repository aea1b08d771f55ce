"""Session settings the jobs read: the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later passes read it instead of recomputing it.

    The frame is written once as a Parquet table in a new folder below the
    shared checkpoint folder and read back: the plan runs a single time, the
    written table survives the loss of executors, and its real file sizes
    guide later join planning. Without a checkpoint folder the frame is
    persisted to memory and disk instead.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's default parallelism when its scan yields fewer partitions.

    For per-row work that is expensive (tokenizing text): a table stored in
    fewer splits than there are cores would otherwise run it in a few
    tasks. Inputs with enough splits - every large input - pass unchanged,
    so no shuffle is added where the scan already spreads the work.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
