"""Stored figures behind the dashboard's four filters: quarter, specialty, state and payer.

Totals and rates add up from ``filter_cube``.  Distinct providers don't add up, so
``reach_sketches`` stores a mergeable sketch of the names instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.operators.search import filter_disputes
from disputelens.schema import MONEY_SUM

FILTERS = ("quarter", "specialty", "state", "payer_name")
# Registers of a sketch, as a power of two: a standard error of 0.8%, so 5% is six of them.
SKETCH_BITS = 14


def filter_cube(current: DataFrame) -> DataFrame:
    """Additive figures per combination of the four filter columns (null is a value of its own)."""
    priced = M.priced("provider_offer")

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)

    return current.groupBy(*FILTERS).agg(
        M.rows().alias("disputes"), M.decided().alias("decided"), M.wins().alias("provider_wins"),
        M.batched().alias("batched"), total(F.col("idre_fee")).alias("total_fees"),
        total(F.when(priced, F.col("qpa"))).alias("priced_qpa"),
        total(F.when(priced, F.col("provider_offer"))).alias("priced_offers"))


def reach_sketches(current: DataFrame) -> DataFrame:
    """Disputes and a sketch of the provider names per combination of the four filter columns."""
    return current.groupBy(*FILTERS).agg(
        M.rows().alias("disputes"), F.hll_sketch_agg("provider_name", SKETCH_BITS).alias("providers"))


def _merged():
    estimate = F.hll_sketch_estimate(F.hll_union_agg("providers")).cast("double")
    return F.coalesce(F.sum("disputes"), F.lit(0)).alias("disputes"), F.coalesce(estimate, F.lit(0.0)).alias("providers_est")


def provider_reach(sketches: DataFrame, quarters: Sequence[str] | None = None, specialties: Sequence[str] | None = None,
                   states: Sequence[str] | None = None, payers: Sequence[str] | None = None) -> DataFrame:
    """Disputes and distinct providers that pass filters set to any number of values (one row)."""
    return filter_disputes(sketches, quarters, specialties, states, payers).agg(*_merged())


def every_provider_reach(sketches: DataFrame) -> DataFrame:
    """The same for every way to set each filter to one value or none (null) that a dispute passes."""
    settings = sketches.cube(*FILTERS).agg(*_merged(), *[F.grouping(c).alias(f"any_{c}") for c in FILTERS])
    for c in FILTERS:  # a dispute without a value passes no filter on it
        settings = settings.where((F.col(f"any_{c}") == 1) | F.col(c).isNotNull())
    return settings.select(*FILTERS, "disputes", "providers_est")
