"""Publishing the ten summary tables and reading them back."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.operators import summaries
from disputelens.schema import SUMMARIES
from disputelens.streaming import versions

OVERVIEW = "summary_overview"


def summary_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_summaries(current: DataFrame, root: str,
                      as_of: dt.datetime | str | None = None) -> list[str]:
    """Build the ten summary tables from current disputes and store them under ``root``.

    The disputes are counted once, per provider, state and specialty and per payer,
    state and quarter; these small counts are stored beside the summaries and all ten
    are rolled up from them.
    Every publication goes to a folder of its own and is logged once it is
    complete; readers take the newest logged one, never a partial build.
    Earlier publications stay.
    """
    spark = current.sparkSession
    version = max((versions.latest(spark, root) or 0) + 1, time.time_ns() // 1000)
    folder = versions.version_path(root, version)
    base_path = summary_path(folder, "_counts")
    counts = summaries.dispute_counts_by_side(current)
    counts.write.partitionBy("by_payer").parquet(base_path)
    stored = spark.read.schema(counts.schema).parquet(base_path)
    written = []
    for name, table in summaries.tables_from_base(
            stored.where(~F.col("by_payer")), as_of, stored.where("by_payer")).items():
        if name == OVERVIEW:
            table = table.coalesce(1)
        table.write.parquet(summary_path(folder, name))
        written.append(name)
    versions.commit(spark, root, version)
    return written


def newest(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete publication (``root`` itself before the first)."""
    version = versions.latest(spark, root)
    return root if version is None else versions.version_path(root, version)


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One summary table of the publication in ``folder``, with its declared schema."""
    return spark.read.schema(SUMMARIES[name]).parquet(summary_path(folder, name))


def read_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All columns of one summary table, as last published under ``root``."""
    return read_stored(spark, newest(spark, root), name)


def read_summary_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored summary; a missing table reads as empty, a missing or empty overview is an error."""
    try:
        df = read_summary(spark, root, name)
        if name == OVERVIEW and df.isEmpty():
            raise RuntimeError(f"the overview under {root} is empty; publish the summaries first")
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        if name == OVERVIEW:
            raise RuntimeError(f"no overview under {root}; publish the summaries first") from err
        return spark.createDataFrame([], SUMMARIES[name])


def published_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """One row per stored table: its name and stored row count."""
    folder = newest(spark, root)
    counts = [read_stored(spark, folder, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
