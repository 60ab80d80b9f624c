"""Session helpers: shared work folders and small checked collects."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their side outputs (quarantines, checkpoints, exports) below it, so the
    folder must be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; loomnet needs a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/loomnet/{name}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, max_rows: int, what: str):
    """Collect a result whose size is bounded by a model or a parameter, never by data.

    Raises instead of silently pulling a large table to the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and
    read it back.

    This cuts the lineage: the jobs that follow read the written table instead of
    recomputing its shuffles, and a lost executor costs a re-read, not a recomputation. The
    shuffle files of the write are deleted as soon as it ends, since nothing reads them again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give compute-heavy Python work at least one partition per core.

    When the input has fewer partitions than the cluster's default parallelism (a few
    large files, one row group), rows are dealt round-robin over that many partitions;
    otherwise the partitions stay as they are and nothing is shuffled. Streams keep the
    partitioning of their micro-batches.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
