"""Per-quarter dispute volume, win and batch rates, kept current from a stream.

Deliveries stream in from an inbox in arrival order.  Counts per quarter are
maintained incrementally (see ``incremental``): each micro-batch adds the
new versions of its disputes and retracts the versions they replace, so
late rows count toward their own quarter and a dispute re-delivered under a
later quarter moves there.  All work is JVM-side DataFrame operations; no
per-dispute Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.schema import SUMMARIES
from disputelens.streaming import incremental

DIMS = ("quarter",)


def stream_quarter_volume(spark: SparkSession, inbox: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``inbox`` (oldest first) and return when done."""
    incremental.run(spark, inbox, checkpoint, incremental.batch_handler(root, DIMS),
                    max_files_per_trigger)


def quarter_volume(spark: SparkSession, root: str) -> DataFrame:
    """The current per-quarter volume and rates (quarters with disputes only)."""
    counts = incremental.latest_counts(spark, root, DIMS)
    if counts is None:
        return spark.createDataFrame([], SUMMARIES["summary_quarterly"])
    return counts.select(
        "quarter", F.col("n").alias("total_disputes"),
        M.rate(F.col("won"), F.col("decided")).alias("win_rate"),
        M.rate(F.col("batched"), F.col("n")).alias("batch_rate"))
