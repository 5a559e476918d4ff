"""Delivered CSV files read line by line, each line under its own file's header.

Lines are split on the cluster, so one large file is read by many tasks, and a
line that can't be read in full keeps its text and names its faults.  No field
may hold a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.functions.delivered_text import csv_fields, typed
from disputelens.functions.rules import quarter_from_file
from disputelens.schema import FILING_COLUMNS, FILINGS

# Known from the delivery itself, never from its lines.
DELIVERY_COLUMNS = ("quarter", "source_file", "received_at")
FIELD_COUNT = "field_count"


def folder_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``source_file, received_at, header, line`` of every file in ``folder`` whose name fits ``pattern``.

    The first line of a file is its header; lines that repeat it hold no data.  A
    file was received when it was last modified, unless folders below ``folder``
    say otherwise: ``received_at=<time>/`` and ``source_file=<name>/`` may hold a
    delivery in one or several files.
    """
    text = spark.read.option("pathGlobFilter", pattern).text(folder)
    name = F.col("source_file").cast("string") if "source_file" in text.columns else F.col("_metadata.file_name")
    received = F.col("received_at") if "received_at" in text.columns else F.col("_metadata.file_modification_time")
    lines = text.select(name.alias("source_file"), received.cast("timestamp").alias("received_at"),
                        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("line"))
    headers = (lines.withColumn("nth", F.monotonically_increasing_id()).where("block = 0")
               .groupBy("path").agg(F.min_by("line", "nth").alias("header")))
    # One row per file; Spark holds the list of files in the same place.
    return (lines.join(F.broadcast(headers), "path").where(F.col("line") != F.col("header"))
            .select("source_file", "received_at", "header", "line"))


def read_lines(lines: DataFrame) -> DataFrame:
    """The dispute columns of every line, then ``line`` as delivered and its ``faults``.

    ``lines`` has ``source_file, received_at, header, line``.  Values go by the
    names in the header: a column that it lacks is null, and one that disputes
    don't have is ignored.  An empty field is null.  ``faults`` is empty for a line
    that was read in full.  It is ``field_count`` alone if the line has more or
    fewer fields than the header, else the columns whose text isn't written in
    their type's form; a missing ``dispute_id`` is a fault too.
    """
    split = lines.select("source_file", "received_at", "line", csv_fields(F.col("header")).alias("names"),
                         csv_fields(F.col("line")).alias("fields"))
    complete = F.size("fields") == F.size("names")
    body = [f for f in FILINGS.fields if f.name not in DELIVERY_COLUMNS]
    texts = {f.name: F.get("fields", F.array_position("names", f.name).cast("int") - 1) for f in body}
    split = split.select("source_file", "received_at", "line", complete.alias("complete"), *[
        F.when(complete & (text != ""), text).alias(f"text_{name}") for name, text in texts.items()])
    values = {f.name: typed(F.col(f"text_{f.name}"), f.dataType) for f in body}
    failed = {name: value.isNull() & F.col(f"text_{name}").isNotNull() for name, value in values.items()}
    failed["dispute_id"] = F.col("text_dispute_id").isNull()
    faults = F.when(~F.col("complete"), F.array(F.lit(FIELD_COUNT))).otherwise(
        F.array_compact(F.array(*[F.when(bad, name) for name, bad in failed.items()])))
    values |= {"quarter": quarter_from_file(F.col("source_file")), "source_file": F.col("source_file"),
               "received_at": F.col("received_at")}
    return split.select(*[values[c].alias(c) for c in FILING_COLUMNS], "line", faults.alias("faults"))


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line, faults`` of every line that can't be read in full."""
    return read_lines(lines).where(F.size("faults") > 0).select("source_file", "line", "faults")
