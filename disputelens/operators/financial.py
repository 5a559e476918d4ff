"""Pricing against the benchmark price, arbitrator fees and insurer exposure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.schema import MONEY_SUM


def pricing_measures() -> list:
    """Average price and offers, and each side's offers as a percentage of the price."""
    return [
        F.avg(F.col("qpa").cast("double")).alias("mean_qpa"),
        F.avg(F.col("provider_offer").cast("double")).alias("mean_provider_offer"),
        F.avg(F.col("payer_offer").cast("double")).alias("mean_payer_offer"),
        M.offer_pct_of_qpa("provider_offer").alias("provider_offer_pct_of_qpa"),
        M.offer_pct_of_qpa("payer_offer").alias("payer_offer_pct_of_qpa"),
    ]


def qpa_offer_analysis(current: DataFrame, by: Sequence[str] = ("specialty",)) -> DataFrame:
    """Per group: average benchmark price and offers, offers as a share of the price."""
    return current.groupBy(*by).agg(*pricing_measures())


def fee_tracking(current: DataFrame) -> DataFrame:
    """Per quarter: fee count, exact total, average and running total of arbitrator fees."""
    per_quarter = current.groupBy("quarter").agg(
        F.count("idre_fee").alias("fee_disputes"),
        F.sum("idre_fee").cast(MONEY_SUM).alias("total_fees"),
        F.avg(F.col("idre_fee").cast("double")).alias("mean_fee"))
    # One row per quarter label reaches this window.
    running = F.sum(F.coalesce(F.col("total_fees"), F.lit(0).cast(MONEY_SUM))).over(
        Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_quarter.withColumn("running_total_fees", running.cast(MONEY_SUM))


# Exposure levels: name and the grouping columns present at that level.
EXPOSURE_LEVELS = {
    "payer": ("payer_name",),
    "payer_specialty": ("payer_name", "specialty"),
    "payer_state": ("payer_name", "state"),
    "payer_specialty_state": ("payer_name", "specialty", "state"),
}


def payer_exposure(current: DataFrame) -> DataFrame:
    """Disputes and loss rate per payer, per payer and specialty, per payer and state, and per all three.

    The disputes are aggregated once at the finest grain; the coarser levels
    are grouping sets over those few counted rows, so the raw rows are not
    replicated once per level.
    """
    finest = current.groupBy("payer_name", "specialty", "state").agg(
        M.rows().alias("n"), M.wins().alias("won"), M.decided().alias("decided"))
    cols = ["payer_name", "specialty", "state"]
    rolled = finest.groupingSets(
        [list(v) for v in EXPOSURE_LEVELS.values()], *cols
    ).agg(F.sum("n").alias("disputes"), F.sum("won").alias("won"),
          F.sum("decided").alias("decided"), F.grouping_id().alias("_gid"))
    # grouping_id bits, most significant first: payer_name, specialty, state.
    level = (F.when(F.col("_gid") == 0, "payer_specialty_state")
             .when(F.col("_gid") == 1, "payer_specialty")
             .when(F.col("_gid") == 2, "payer_state")
             .when(F.col("_gid") == 3, "payer"))
    return rolled.select(level.alias("level"), *cols,
                         F.col("disputes").cast("bigint"),
                         M.rate(F.col("won"), F.col("decided")).alias("loss_rate"))


def network_contract_priorities(current: DataFrame) -> DataFrame:
    """Per insurer, its providers by what the disputes it lost to them cost beyond its own offers.

    ``priority`` 1 is the provider to offer a network contract first.
    """
    named = current.where(F.col("payer_name").isNotNull() & F.col("provider_name").isNotNull())
    extra = F.when(F.col("provider_won"), F.col("provider_offer") - F.col("payer_offer"))
    costs = named.groupBy("payer_name", "provider_name").agg(
        M.rows().alias("disputes"), M.wins().alias("lost_disputes"),
        F.coalesce(F.sum(extra), F.lit(0)).cast(MONEY_SUM).alias("extra_cost"))
    dearest = Window.partitionBy("payer_name").orderBy(F.desc("extra_cost"), F.desc("lost_disputes"), "provider_name")
    return costs.withColumn("priority", F.row_number().over(dearest).cast("bigint"))
