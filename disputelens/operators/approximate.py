"""Approximate aggregates for reach maps and price-ratio distributions at scale.

Both use fixed-size mergeable sketches (HyperLogLog++ and Greenwald-Khanna),
so a state or specialty holding a third of all disputes costs the same
memory as any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.functions import measures as M

# Relative standard deviation of the distinct-provider sketch; five standard
# deviations fit inside a 5% tolerance.
REACH_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_provider_reach(current: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Per (state, quarter): exact disputes and an estimate of distinct filing providers."""
    return current.groupBy("state", "quarter").agg(
        M.rows().alias("disputes"),
        F.approx_count_distinct("provider_name", rsd).cast("double").alias("providers_est"))


def offer_ratio_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per specialty: approximate median and 90th percentile of provider offer / benchmark price."""
    priced = current.where(M.priced("provider_offer")).select(
        "specialty", (F.col("provider_offer").cast("double") / F.col("qpa").cast("double"))
        .alias("ratio"))
    q = F.percentile_approx("ratio", [0.5, 0.9], accuracy)
    return priced.groupBy("specialty").agg(M.rows().alias("priced_disputes"), q.alias("_q")).select(
        "specialty", "priced_disputes", F.col("_q")[0].alias("p50_ratio"),
        F.col("_q")[1].alias("p90_ratio"))
