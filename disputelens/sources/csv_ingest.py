"""Load raw quarterly CSV deliveries into the typed dispute facts.

Delivered files may order (or name) their columns differently, and a
multi-file CSV read binds columns by position, so each delivery is read on
its own with its header, renamed to the fact columns and converted with
``delivered_text.typed``, and the deliveries are then stacked by column name.  What can't
be read is kept as delivered in ``unread``: values that are not of their
column's type, and whole lines with too many or too few fields.  The fact store
sets such rows aside.  The quarter comes from the delivered file's name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from disputelens.functions.delivered_text import typed
from disputelens.functions.rules import quarter_from_file
from disputelens.schema import FILING_COLUMNS, FILINGS, UNREAD

BROKEN_LINE = "_broken_line"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def union_quarters(*frames: DataFrame) -> DataFrame:
    """Stack deliveries by column name; a column missing from one is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_dispute_csv(spark: SparkSession, path: str, file_name: str | None = None,
                     column_map: Mapping[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """One delivery (a CSV file, or a folder of parts sharing one header).

    ``column_map`` maps delivered header names to fact column names;
    ``file_name`` is the delivered file's name when ``path`` does not end in it.
    ``multi_line`` allows line breaks inside quotes; without it Spark splits a
    large file over many tasks.
    """
    options = READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    header = spark.read.options(**options).csv(path).columns
    fields = [T.StructField(c, T.StringType()) for c in [*header, BROKEN_LINE]]
    raw = (spark.read.schema(T.StructType(fields)).options(**options)
           .option("columnNameOfCorruptRecord", BROKEN_LINE).csv(path))
    raw = raw.select(*[F.col(f"`{c}`").alias((column_map or {}).get(c, c)) for c in raw.columns])
    present = set(raw.columns)
    name = F.lit(file_name) if file_name else F.col("_metadata.file_name")
    columns, texts = [], {"line": F.col(BROKEN_LINE)}
    for field in FILINGS.fields:
        if field.name in present:
            value = typed(F.col(field.name), field.dataType)
            if not isinstance(field.dataType, T.StringType):  # any text can be read as text
                texts[field.name] = F.col(field.name)
        elif field.name == "source_file":
            value = name
        elif field.name == "quarter":
            value = quarter_from_file(F.col("source_file") if "source_file" in present else name)
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    read = raw.select(*columns, *[text.alias(f"text_{c}") for c, text in texts.items()])
    lost = {c: F.col("text_line").isNotNull() if c == "line" else F.col(c).isNull() & F.col(f"text_{c}").isNotNull() for c in texts}
    # Few rows have anything unread, so the others don't build the list.
    listed = F.array_compact(F.array(*[
        F.when(is_lost, F.struct(F.lit(c).alias("column"), F.col(f"text_{c}").alias("value"))) for c, is_lost in lost.items()]))
    unread = F.when(reduce(or_, lost.values()), listed).otherwise(F.array().cast(UNREAD.dataType))
    return read.select(*FILING_COLUMNS, unread.alias("unread"))


def read_dispute_csvs(spark: SparkSession, deliveries: Iterable[tuple[str, str | None]],
                      column_map: Mapping[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """All deliveries, each given as ``(path, delivered file name or None)``."""
    frames = [read_dispute_csv(spark, p, n, column_map, multi_line) for p, n in deliveries]
    if not frames:
        return spark.createDataFrame([], T.StructType([*FILINGS.fields, UNREAD]))
    return union_quarters(*frames).select(*FILING_COLUMNS, "unread")


def read_dispute_folder(spark: SparkSession, folder: str, pattern: str = "*.csv",
                        column_map: Mapping[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """Every delivered file in ``folder`` whose name fits ``pattern``, on any storage Spark reads."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    paths = sorted(r.path for r in found.collect())  # one name per delivery; contents aren't read
    return read_dispute_csvs(spark, [(p, None) for p in paths], column_map, multi_line)
