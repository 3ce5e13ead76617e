"""Session-level helpers: the shared checkpoint folder, lineage cuts and size checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder of this session.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster must name a
    folder every executor can reach (HDFS, S3, ...).  A folder set earlier with
    ``SparkContext.setCheckpointDir`` is used as is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and multi-step jobs need a "
            "checkpoint folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for tables a job writes itself."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally-checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def materialize(df: DataFrame, name: str = "state") -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the checkpoint folder and read it
    back.

    Used between rounds of iterative jobs: it cuts lineage like a checkpoint, and the
    re-read table carries its real size, so size estimates (and broadcast decisions)
    do not compound from round to round.  Unlike ``cut_lineage`` it does not keep the
    partition order of ``df``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
