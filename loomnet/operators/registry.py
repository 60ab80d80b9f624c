"""Published models: every version in a folder of its own, and a pointer to the live one.

The pointer is a small table that only grows. A row is added after all files of its version are
written, in one file that appears at once, so whenever a run stops, readers find a complete model:
the one named last.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.operators.params import params_frame


def save_version(spark: SparkSession, folder: str, params: dict, encoding) -> str:
    """Write the parameters and the fitted encoding (class lists, scaler statistics) of one version."""
    encoding.save(spark, f"{folder}/encoding")
    params_frame(spark, params).write.mode("overwrite").parquet(f"{folder}/params")
    return folder


def publish(spark: SparkSession, registry: str, folder: str) -> None:
    """Make the complete version in ``folder`` the live one."""
    row = spark.createDataFrame([(time.time_ns(), folder)], "published_ns long, folder string")
    row.coalesce(1).write.mode("append").parquet(f"{registry}/live")


def live_version(spark: SparkSession, registry: str) -> str | None:
    """Folder of the live version, or None before the first."""
    try:
        return spark.read.parquet(f"{registry}/live").agg(F.max_by("folder", "published_ns")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def version_params(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/params")
