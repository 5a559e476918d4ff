"""Additive dispute counts kept current from a stream of deliveries.

Two append-only logs, each with one folder per micro-batch, hold all state:
the versions of disputes that were current after it, and signed count deltas.  A batch
looks up the earlier versions of its own disputes, keeps them in a folder of its own,
compares them with the delivered rows and counts the versions that are
current now with a plus sign, those that were current before with a minus
sign.  A late row is thus added to its own quarter, and a dispute delivered
again under a later quarter (or with another outcome) is taken out where it
was.  Readers sum the deltas.

A batch writes its own folders only; earlier files stay as they are.  It depends on
earlier batches alone, so a batch that is run again after a crash gives the same
deltas; once committed, running it again does nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from disputelens.operators import id_marks
from disputelens.operators.dedupe import current_disputes, latest_versions
from disputelens.operators.summaries import ADDITIVE, dispute_counts, roll_up
from disputelens.schema import FILING_COLUMNS, FILINGS, MONEY_SUM
from disputelens.streaming import versions


def signed_counts(before: DataFrame, after: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Counts per ``dims`` of the versions in ``after``, and of those in ``before`` with a minus sign.

    Both may hold the same group: whoever reads the deltas sums them anyway.
    """
    removed = dispute_counts(before, *dims).select(
        *dims, *[(-F.col(c)).alias(c) for c in ADDITIVE],
        (-F.col("fee_sum")).cast(MONEY_SUM).alias("fee_sum"),
        F.lit(None).cast("timestamp").alias("last_received"))
    return dispute_counts(after, *dims).unionByName(removed)


def versions_log(root: str) -> str:
    return f"{root.rstrip('/')}/disputes"


def counts_log(root: str) -> str:
    return f"{root.rstrip('/')}/counts"


def _earlier_versions(spark: SparkSession, root: str, arrived: DataFrame, batch_id: int) -> DataFrame:
    """The versions of the arrived disputes that were current before the batch.

    Marks of the arrived numbers drop nearly all of the log before the join, which
    would otherwise shuffle everything delivered so far in every batch.  The join compares
    hashes, so the marks and the join share one shuffle of the numbers.  Should another
    dispute have the same hash, it is current before and after the batch and changes nothing.
    """
    if versions.latest(spark, counts_log(root)) is None:
        return spark.createDataFrame([], FILINGS)
    stored = T.StructType([*FILINGS.fields, T.StructField("batch", T.LongType())])
    log = spark.read.schema(stored).parquet(versions_log(root))
    ids = arrived.select("dispute_id").repartition(F.xxhash64("dispute_id"))
    candidates, _ = id_marks.split(log.where(F.col("batch") < batch_id), id_marks.marks_of(ids))
    same = F.xxhash64(candidates["dispute_id"]) == F.xxhash64(ids["dispute_id"])
    found = latest_versions(candidates.join(ids, same, "left_semi"))
    own = f"{root.rstrip('/')}/replaced/batch={batch_id}"
    found.write.mode("overwrite").parquet(own)
    return spark.read.schema(FILINGS).parquet(own)


def batch_handler(root: str, dims: Sequence[str],
                  after_counts: Callable[[SparkSession, DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function maintaining counts per ``dims`` under ``root``.

    ``after_counts(spark, counts, batch_id)`` runs once the batch's deltas are
    written (for example to republish tables from the counts), before the commit.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if versions.is_committed(spark, counts_log(root), batch_id):
            return
        arrived = batch.select(*FILING_COLUMNS)
        before = _earlier_versions(spark, root, arrived, batch_id)
        own = f"{versions_log(root)}/batch={batch_id}"
        current_disputes(before.unionByName(arrived)).write.mode("overwrite").parquet(own)
        after = spark.read.schema(FILINGS).parquet(own)
        signed_counts(before, after, dims).write.mode("overwrite").parquet(
            f"{counts_log(root)}/batch={batch_id}")
        if after_counts is not None:
            after_counts(spark, counts_up_to(spark, root, dims, batch_id), batch_id)
        versions.commit(spark, counts_log(root), batch_id)
    return handle


def run(spark: SparkSession, inbox: str, checkpoint: str, handler,
        max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``inbox`` (oldest first) with ``handler``; return when done."""
    reader = spark.readStream.schema(FILINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(inbox).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def counts_up_to(spark: SparkSession, root: str, dims: Sequence[str], batch_id: int) -> DataFrame:
    """Counts after a batch; keys whose disputes all moved away disappear.

    ``last_received`` is the latest receipt ever counted for the key (it is
    not retracted).
    """
    deltas = spark.read.option("basePath", counts_log(root)).parquet(f"{counts_log(root)}/batch=*")
    return roll_up(deltas.where(F.col("batch") <= batch_id), *dims).where(F.col("n") != 0)


def latest_counts(spark: SparkSession, root: str, dims: Sequence[str]) -> DataFrame | None:
    """Counts after the last complete batch (None before the first)."""
    last = versions.latest(spark, counts_log(root))
    return None if last is None else counts_up_to(spark, root, dims, last)
