"""Reduce delivered rows to the current record of each dispute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.operators import id_marks
from disputelens.schema import FILING_COLUMNS

# The kept version of a dispute is the greatest row under this order: latest
# quarter label, then latest receipt, then every other column in table order
# with null lowest.  Exact repeats compare equal and collapse to one row.
VERSION_ORDER = ["quarter", "received_at"] + [
    c for c in FILING_COLUMNS if c not in ("quarter", "received_at")]


def latest_versions(filings: DataFrame) -> DataFrame:
    """One row per ``dispute_id``: its latest delivered version, all rows grouped by their number.

    Written as a grouped ``max`` over a struct rather than a ranking window so
    that Spark combines versions map-side before the shuffle: a dispute that
    arrives in millions of copies is reduced inside each input task instead
    of landing whole in one reducer.  The grouping leads with a 64-bit hash
    of the id (a function of it, so the groups are unchanged): dispute numbers
    share long common prefixes, and a numeric leading key lets the sorts of
    the sort-based aggregation compare by prefix instead of whole strings.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (filings.withColumn("_id_hash", F.xxhash64("dispute_id"))
            .groupBy("_id_hash", "dispute_id")
            .agg(F.max(version).alias("_v"))
            .select(*[F.col("_v").getField(c).alias(c) for c in FILING_COLUMNS]))


def current_disputes(filings: DataFrame) -> DataFrame:
    """One row per ``dispute_id``: its latest delivered version, columns unchanged.

    A dispute that was delivered once is current as it is.  Only the rows of the
    others are sorted and shuffled to compare them, so ``filings`` is read more than
    once; store it first where that is dear.  Running it on its own output is a no-op.
    """
    filings = filings.select(*FILING_COLUMNS)
    repeated, single = id_marks.split(filings, id_marks.marks_of_repeated(filings))
    return single.unionByName(latest_versions(repeated))


def current_disputes_where(filings: DataFrame, condition: Column) -> DataFrame:
    """The current disputes for which ``condition`` is true, without deduplicating all others.

    A dispute's current record is one of its delivered rows, so only disputes with a
    row that meets the condition can be in the result.  Spark pushes the condition
    down to the files to find their numbers, and only their rows are shuffled.
    """
    found = filings.where(condition).select(F.col("dispute_id").alias("found_id")).distinct()
    candidates = filings.join(found, F.col("dispute_id").eqNullSafe(F.col("found_id")), "left_semi")
    return latest_versions(candidates).where(condition)
