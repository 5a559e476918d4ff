"""Versioned outputs of streaming jobs.

Each micro-batch writes its output under ``v=<batch id>`` (overwriting, so a
replayed batch rewrites the same folder) and then appends one row to a
small version log.  Readers take the highest logged version, so they never
see a half-written output, and nothing needs listing or renaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Record ``version`` as complete (idempotent: the log keeps the maximum)."""
    spark.createDataFrame([(version,)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        log_path(root))


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path(root))
        return not log.where(F.col("version") == version).isEmpty()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def latest(spark: SparkSession, root: str) -> int | None:
    """Highest committed version, or None when nothing was committed yet."""
    try:
        row = spark.read.schema(LOG_SCHEMA).parquet(log_path(root)).agg(
            F.max("version")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return None if row is None else row[0]
