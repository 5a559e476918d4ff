"""Top-k and ranked listings over the summary tables.

"Largest" always means most disputes; ties go to the lower name in
code-point order with null last, so every ranking is total and repeatable.
Ranks are computed with ``row_number`` under a rank filter, which Spark
plans as a per-partition group limit ahead of the shuffle: each task sends
at most ``n`` rows per group, however skewed the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def volume_order(key: str, count_col: str = "total_disputes") -> list[Column]:
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_n(df: DataFrame, order: Sequence[Column], n: int | None,
          partition_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per partition (all rows when ``n`` is None), numbered from 1."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked


def by_volume(table: DataFrame, key: str) -> DataFrame:
    """A summary sorted largest first (a sorted plan, for display or export)."""
    return table.orderBy(*volume_order(key))


def by_quarter(table: DataFrame) -> DataFrame:
    """A quarterly table oldest first; quarters without rows are not filled in."""
    return table.orderBy("quarter")


def top_states(states: DataFrame, n: int = 10) -> DataFrame:
    return top_n(states, volume_order("state"), n).select("rank", "state", "total_disputes")


def top_providers(providers: DataFrame, n: int = 15) -> DataFrame:
    return top_n(providers, volume_order("provider_name"), n).select(
        "rank", "provider_name", "total_disputes")


def top_specialties(specialties: DataFrame, n: int = 10) -> DataFrame:
    return top_n(specialties, volume_order("specialty"), n).select(
        "rank", "specialty", "total_disputes", "win_rate")


def top_payers(payers: DataFrame, n: int = 15) -> DataFrame:
    return top_n(payers, volume_order("payer_name"), n).select(
        "rank", "payer_name", "total_disputes")


def _largest_then_by_rate(table: DataFrame, key: str, rate_col: str, n: int) -> DataFrame:
    largest = top_n(table, volume_order(key), n, rank_col="_size_rank")
    by_rate = [F.col(rate_col).desc_nulls_last(), F.col("total_disputes").desc(),
               F.col(key).asc_nulls_last()]
    return top_n(largest, by_rate, None).select("rank", key, rate_col, "total_disputes")


def specialty_win_rates(specialties: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest specialties, ordered by win rate (not the ``n`` best rates)."""
    return _largest_then_by_rate(specialties, "specialty", "win_rate", n)


def payer_loss_rates(payers: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest payers, ordered by loss rate (not the ``n`` worst rates)."""
    return _largest_then_by_rate(payers, "payer_name", "loss_rate", n)


def _state_top(table: DataFrame, key: str, n: int | None, state: str | None) -> DataFrame:
    if state is not None:
        table = table.where(F.col("state") == state)
    return top_n(table, volume_order(key), n, partition_by=["state"]).select(
        "state", "rank", key, "total_disputes")


def state_top_providers(state_providers: DataFrame, n: int = 20,
                        state: str | None = None) -> DataFrame:
    """The ``n`` largest providers of every state (or of one state)."""
    return _state_top(state_providers, "provider_name", n, state)


def state_top_specialties(state_specialties: DataFrame, n: int = 10,
                          state: str | None = None) -> DataFrame:
    return _state_top(state_specialties, "specialty", n, state)


def state_top_payers(state_payers: DataFrame, n: int = 15,
                     state: str | None = None) -> DataFrame:
    return _state_top(state_payers, "payer_name", n, state)


def specialty_mix(specialties: DataFrame, n: int = 10) -> DataFrame:
    """Each of the ``n`` largest specialties as a share of those ``n``."""
    chosen = top_n(specialties, volume_order("specialty"), n)
    # At most n rows reach this unpartitioned window.
    share = F.round(F.try_divide(F.lit(100.0) * F.col("total_disputes"),
                                 F.sum("total_disputes").over(Window.partitionBy())), 1)
    return chosen.select(F.col("rank").cast("int"), "specialty", "total_disputes",
                         share.alias("share"))


def state_specialty_mix(state_specialties: DataFrame, n: int = 10) -> DataFrame:
    """Per state, its ``n`` largest specialties as shares of those ``n``."""
    chosen = top_n(state_specialties, volume_order("specialty"), n, partition_by=["state"])
    share = F.round(F.try_divide(F.lit(100.0) * F.col("total_disputes"),
                                 F.sum("total_disputes").over(Window.partitionBy("state"))), 1)
    return chosen.select("state", F.col("rank").cast("int"), "specialty", "total_disputes",
                         share.alias("share"))
