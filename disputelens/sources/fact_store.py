"""The typed fact store: delivered rows, partitioned by quarter, with their load checks.

Every delivered row is stored once with ``reasons``, the load rules it
breaks: valid rows (no reasons) form the fact table, and the rest form the
quarantine, kept with all their columns.  Both live in one table written in
a single pass (no caching of the delivery), partitioned by the quarter taken
from the delivered file's name.  Writes use dynamic partition overwrite, so
loading a quarter again replaces exactly that quarter, valid and quarantined
rows together (no stale quarantine survives a corrected delivery), every
other quarter's files stay as they were, and loading the same rows twice
gives the same store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from disputelens.functions import rules
from disputelens.operators import quality
from disputelens.schema import FILING_COLUMNS, FILINGS, UNREAD
from disputelens.session import files_side_by_side, run_folder

STORED = T.StructType(FILINGS.fields + [T.StructField("reasons", T.ArrayType(T.StringType())), UNREAD])

UNREADABLE = "unreadable"


def _write_by_quarter(df: DataFrame, path: str) -> None:
    # No shuffle by quarter: a quarter can hold a large share of all rows, so
    # every input task writes its own file into each quarter it holds.
    with files_side_by_side(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("quarter").parquet(path))


def _quarter() -> Column:
    """The quarter a row is stored under: that of its file's name, else its own."""
    return F.coalesce(rules.quarter_from_file(F.col("source_file")), F.col("quarter"))


def _checked(deliveries: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Delivered rows as they are stored; text that could not be read is a reason of its own."""
    if "unread" not in deliveries.columns:
        deliveries = deliveries.withColumn("unread", F.array().cast(UNREAD.dataType))
    lost = F.when(F.size("unread") > 0, F.array(F.lit(UNREADABLE))).otherwise(F.array().cast("array<string>"))
    checked = (quality.with_reasons(deliveries, state_codes)
               .withColumn("reasons", F.concat("reasons", lost)).withColumn("quarter", _quarter()))
    return checked.select(*[f.name for f in STORED.fields])


def load_deliveries(deliveries: DataFrame, state_codes: DataFrame, store: str) -> None:
    """Check delivered rows and store them by quarter, invalid ones set aside with reasons.

    ``quarter`` is taken from the delivered file's name.  Every quarter that
    occurs in ``deliveries`` is replaced whole.
    """
    _write_by_quarter(_checked(deliveries, state_codes), store)


def add_deliveries(deliveries: DataFrame, state_codes: DataFrame, store: str) -> None:
    """Add delivered files to an existing store, such as a supplement that arrives alone.

    Rows of the same quarters from other files stay; a file that is delivered
    again replaces its earlier rows.  Only the delivered quarters are read from the
    store.  Their new contents are staged first, since they are partly read from what
    they replace.
    """
    spark = deliveries.sparkSession
    staged = run_folder(spark, "added-deliveries")
    _checked(deliveries, state_codes).write.parquet(f"{staged}/new")
    new = spark.read.schema(STORED).parquet(f"{staged}/new")
    names = new.select("quarter", "source_file").distinct().collect()  # one or two for each file
    quarters = [r.quarter for r in names if r.quarter is not None]
    replaced = F.col("quarter").isin(quarters)
    if len(quarters) < len(names):
        replaced |= F.col("quarter").isNull()
    again = F.col("source_file").isin([r.source_file for r in names if r.source_file is not None])
    kept = _stored(spark, store).where(replaced & ~F.coalesce(again, F.lit(False)))
    new.unionByName(kept).write.parquet(f"{staged}/quarters")
    _write_by_quarter(spark.read.schema(STORED).parquet(f"{staged}/quarters"), store)


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The valid stored rows with the declared column order and types."""
    return _stored(spark, store).where(F.size("reasons") == 0).select(*FILING_COLUMNS)


def read_delivered(spark: SparkSession, store: str) -> DataFrame:
    """All stored rows that could be read, also those that break a load rule."""
    return _stored(spark, store).where(~F.array_contains("reasons", UNREADABLE)).select(*FILING_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The stored rows that break a load rule, with all their columns and the reasons."""
    return _stored(spark, store).where(F.size("reasons") > 0)


def reload_quarter(deliveries: DataFrame, state_codes: DataFrame, store: str,
                   quarter: str) -> None:
    """Replace one quarter of the store with a corrected delivery of that quarter.

    Only the rows that are stored under that quarter are loaded; the partition
    overwrite is dynamic, so no other quarter's files are touched.
    """
    rows = deliveries.where(_quarter() == quarter)
    load_deliveries(rows, state_codes, store)


def quarter_counts(stored: DataFrame) -> DataFrame:
    """Per stored quarter: rows, and how many came from a supplement file."""
    return stored.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("source_file").contains("_supplement")).alias("supplement_rows"))
