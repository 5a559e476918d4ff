"""Providers whose filing volume rose to a level that lasts, however slowly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.functions.calendar import quarter_index


def _quarter_counts(current: DataFrame) -> DataFrame:
    """Per provider an array of its disputes in every covered quarter, and the first quarter's index."""
    counts = (current.where(F.col("provider_name").isNotNull())
              .groupBy("provider_name", quarter_index(F.col("quarter")).alias("at")).agg(F.count(F.lit(1)).alias("n"))
              .where("at IS NOT NULL"))
    covered = current.agg(F.min(quarter_index(F.col("quarter"))).alias("first"), F.max(quarter_index(F.col("quarter"))).alias("last"))
    # A provider has at most one entry per quarter.
    filed = counts.groupBy("provider_name").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("filed"))
    every = F.transform(F.sequence("first", "last"), lambda at: F.coalesce(F.element_at("filed", at), F.lit(0)))
    return filed.join(F.broadcast(covered)).select("provider_name", "first", every.alias("counts"))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, n: total + n)


def lasting_volume_rises(current: DataFrame, pct: int = 200) -> DataFrame:
    """``provider_name, since_quarter, before_avg, after_avg`` of every provider with a lasting rise.

    It has one since a quarter if every count from then on is above every earlier
    one, with two quarters or more on each side, and the average more than ``pct``
    percent above the earlier average.  Of several such quarters the one with the
    greatest difference of the averages is taken, the earliest if they tie.  Averages
    are compared as fractions of whole numbers, so ties are exact.
    """
    counts, quarters = F.col("counts"), F.size("counts")

    def split(k: Column) -> Column:
        """The counts before and from the ``k``-th quarter (from 0) on."""
        before, after = F.slice(counts, F.lit(1), k), F.slice(counts, k + 1, quarters - k)
        return F.struct(k.alias("k"), _total(before).alias("before"), _total(after).alias("after"),
                        (F.array_min(after) > F.array_max(before)).alias("above"))

    def rises(s: Column) -> Column:
        enough = s["after"] * s["k"] * 100 > s["before"] * (quarters - s["k"]) * (100 + pct)
        return s["above"] & (s["before"] > 0) & enough

    def greater(a: Column, b: Column) -> Column:
        """Whether the averages of ``a`` differ by more than those of ``b``."""
        def parts(s: Column) -> tuple[Column, Column]:
            return s["after"] * s["k"] - s["before"] * (quarters - s["k"]), s["k"] * (quarters - s["k"])
        (difference, size), (other, other_size) = parts(a), parts(b)
        return difference * other_size > other * size

    splits = F.when(quarters >= 4, F.filter(F.transform(F.sequence(F.lit(2), quarters - 2), split), rises))
    found = _quarter_counts(current).withColumn("splits", splits).where(F.size("splits") > 0)
    best = F.aggregate("splits", F.col("splits")[0], lambda best, s: F.when(greater(s, best), s).otherwise(best))
    at = F.col("first") + F.col("best.k")
    return found.withColumn("best", best).select(
        "provider_name", F.format_string("%04d-Q%d", F.floor(at / 4), at % 4 + 1).alias("since_quarter"),
        (F.col("best.before") / F.col("best.k")).alias("before_avg"),
        (F.col("best.after") / (quarters - F.col("best.k"))).alias("after_avg"))
