"""What changed in a dispute from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.operators import id_marks
from disputelens.operators.dedupe import VERSION_ORDER
from disputelens.schema import FILING_COLUMNS

# A delivery alone makes no new version; something it says about the dispute does.
COMPARED = [c for c in FILING_COLUMNS if c not in ("dispute_id", "quarter", "source_file", "received_at")]


def dispute_history(filings: DataFrame) -> DataFrame:
    """One row per version of a dispute: the row that started it, its number and what it changed.

    Rows are taken in the order that also decides the current record.  One that
    differs from the row before in more than its quarter, file and receipt starts a
    new version; ``changed_columns`` names the differences.  A dispute that was
    delivered once has one version; only the rows of the others are brought together,
    after their exact copies are merged.
    """
    filings = filings.select(*FILING_COLUMNS)
    repeated, single = id_marks.split(filings, id_marks.marks_of_repeated(filings))
    in_order = Window.partitionBy("dispute_id").orderBy(*VERSION_ORDER)
    rows = repeated.distinct().withColumn("before", F.lag(F.struct(*COMPARED)).over(in_order))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), c) for c in COMPARED]))
    first = F.col("before").isNull()
    versions = (rows.withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed))
                .where(first | (F.size("changed_columns") > 0)))
    numbered = versions.select(
        *FILING_COLUMNS, F.row_number().over(in_order).cast("bigint").alias("version"), "changed_columns",
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"))
    return numbered.unionByName(single.select(
        "*", F.lit(1).cast("bigint").alias("version"), F.array().cast("array<string>").alias("changed_columns"),
        F.lit(True).alias("is_current")))
