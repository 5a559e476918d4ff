"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from disputelens.schema import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``root``, never schema-inferred."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(root, name))


def read_filings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dispute_filings")
