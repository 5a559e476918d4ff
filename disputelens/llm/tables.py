"""Small helpers shared by the operators: written tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from disputelens.session import run_folder

ROWS_AT_ONCE = 256


def stored(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: computed once, lineage cut.

    ``rows_per_file`` keeps files of very large rows short, as a reader holds many rows of one at a time.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_few_rows(spark: SparkSession) -> None:
    """Send few rows at a time to Python workers, as whole texts can be long.

    Spark's default of 10,000 texts is held several times over, in the executor
    and in the worker.  A batch size that the session sets itself stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, "0") == "0":
        spark.conf.set(setting, str(2 * ROWS_AT_ONCE))


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python workers in what runs inside."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def pieces(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, so that Python objects of only a few rows exist at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
