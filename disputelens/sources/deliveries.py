"""Take newly delivered CSV files into the stored disputes and tell what they changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from disputelens.operators import id_marks
from disputelens.operators.dedupe import VERSION_ORDER, current_disputes
from disputelens.schema import FILING_COLUMNS, FILINGS, UNREAD
from disputelens.session import run_folder
from disputelens.sources import csv_lines, fact_store, summary_store

COMPARED = [c for c in FILING_COLUMNS if c not in csv_lines.DELIVERY_COLUMNS]


def _delivered(lines: DataFrame) -> DataFrame:
    """Rows as the store takes them; an unreadable line is kept with its text and faults in ``unread``."""
    read = csv_lines.read_lines(lines)

    def note(column, value):
        return F.struct(column.alias("column"), value.cast("string").alias("value"))

    notes = F.concat(F.array(note(F.lit("line"), F.col("line"))), F.transform("faults", lambda f: note(f, F.lit(None))))
    unread = F.when(F.size("faults") > 0, notes).otherwise(F.array().cast(UNREAD.dataType))
    return read.select(*FILING_COLUMNS, unread.alias("unread"))


def changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The current record of every delivered dispute after the load, and its ``change``.

    ``new``: nothing stored has its id.  ``changed``: the record differs from the
    one before in more than its quarter, file and receipt.  Else ``same``.  Stored
    rows of a file that is delivered again no longer count after the load.
    """
    files = [r[0] for r in delivered.select("source_file").distinct().collect()]  # a few names
    # Marks of the delivered numbers keep most stored rows out of the shuffle for the join.
    # Both use the same distinct numbers; as the join drops nulls, Spark makes them only once.
    ids = delivered.select("dispute_id").where(F.col("dispute_id").isNotNull()).distinct()
    candidates, _ = id_marks.split(stored, id_marks.marks_of(ids))
    known = candidates.join(ids, "dispute_id", "left_semi")
    both = known.withColumn("old", F.lit(True)).unionByName(delivered.select(*FILING_COLUMNS).withColumn("old", F.lit(False)))
    version = F.struct(*VERSION_ORDER)
    replaced = F.col("old") & F.col("source_file").isin(files)
    found = both.groupBy("dispute_id").agg(
        F.max(F.when(F.col("old"), version)).alias("before"), F.max(F.when(~replaced, version)).alias("after"))

    def compared(record: str):
        return F.struct(*[F.col(record)[c] for c in COMPARED])

    change = (F.when(F.col("before").isNull(), "new").when(compared("before").eqNullSafe(compared("after")), "same")
              .otherwise("changed"))
    return found.select(*[F.col("after")[c].alias(c) for c in FILING_COLUMNS], change.alias("change"))


def apply_folder(spark: SparkSession, folder: str, state_codes: DataFrame, store: str, summaries: str,
                 pattern: str = "*") -> DataFrame:
    """Load every delivered file in ``folder``, republish the summaries and return the ``changes``.

    Other files of the same quarters stay in the store.  A file that is loaded again
    replaces its own rows, so loading twice, or in another order, gives the same
    store.  Lines that can't be read go to the store's quarantine.  The ten summary
    tables are built from all readable rows and published under ``summaries``.
    """
    staged = run_folder(spark, "deliveries")
    _delivered(csv_lines.folder_lines(spark, folder, pattern)).write.parquet(f"{staged}/rows")
    rows = spark.read.schema(T.StructType([*FILINGS.fields, UNREAD])).parquet(f"{staged}/rows")
    # The changes compare with the store as it is before the load.
    found = changes(fact_store.read_delivered(spark, store), rows.where(F.size("unread") == 0))
    found.write.parquet(f"{staged}/changes")
    fact_store.add_deliveries(rows, state_codes, store)
    summary_store.publish_summaries(current_disputes(fact_store.read_delivered(spark, store)), summaries)
    return spark.read.schema(found.schema).parquet(f"{staged}/changes")
