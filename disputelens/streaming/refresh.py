"""Keep the published summaries current as delivered files arrive.

Deliveries stream in from an inbox in arrival order.  Counts at the finest
grain the ten summary tables share are maintained incrementally (see
``incremental``): each micro-batch adds the new versions of its disputes
and retracts the versions they replace.  After each batch they are summed up to
two far smaller tables; all ten summaries are rolled up from these and published
as a new version.  Readers take the newest committed version, so they never see a
partial build.  An arrival adds its own disputes and count changes to the logs and
rewrites no earlier file.

Progress lives in the stream's checkpoint: a replayed batch leaves a version that
readers already use alone, so a restart neither loses nor double-counts a row, and a run
with no new file starts no batch and changes nothing.  The overview's build
time defaults to the latest receipt counted so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from disputelens.operators import summaries
from disputelens.schema import SUMMARIES
from disputelens.sources import summary_store
from disputelens.streaming import incremental, versions


def published_root(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def _publisher(root: str, as_of: dt.datetime | None):
    def publish(spark: SparkSession, counts: DataFrame, batch_id: int) -> None:
        if versions.is_committed(spark, published_root(root), batch_id):
            return
        target = versions.version_path(published_root(root), batch_id)
        by_provider = incremental.counts_up_to(spark, root, summaries.PROVIDER_GRAIN, batch_id)
        by_payer = summaries.roll_up(counts, *summaries.PAYER_GRAIN)
        # Fees and receipts are read by payer only; the missing columns are null when read back.
        by_provider.drop("fee_sum", "last_received").write.mode("overwrite").parquet(f"{target}/provider_counts")
        by_payer.write.mode("overwrite").parquet(f"{target}/payer_counts")
        sides = [spark.read.schema(side.schema).parquet(f"{target}/{name}_counts")
                 for name, side in (("provider", by_provider), ("payer", by_payer))]
        for name, table in summaries.tables_from_base(sides[0], as_of, sides[1]).items():
            table.write.mode("overwrite").parquet(summary_store.summary_path(target, name))
        versions.commit(spark, published_root(root), batch_id)
    return publish


def refresh_summaries(spark: SparkSession, inbox: str, root: str, checkpoint: str,
                      as_of: dt.datetime | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``inbox`` (oldest first) and return when done."""
    handler = incremental.batch_handler(root, summaries.BASE_GRAIN, _publisher(root, as_of))
    incremental.run(spark, inbox, checkpoint, handler, max_files_per_trigger)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest complete publication (empty before the first)."""
    v = versions.latest(spark, published_root(root))
    if v is None:
        return spark.createDataFrame([], SUMMARIES[name])
    return summary_store.read_stored(spark, versions.version_path(published_root(root), v), name)
