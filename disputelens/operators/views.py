"""Dashboard views: display projections, headline values and one-state lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.functions import formatting as X
from disputelens.operators.ranking import by_quarter, top_n, volume_order


def state_slice(table: DataFrame, state: str) -> DataFrame:
    """Rows of a drill-down table for exactly one state value (pushed to the scan)."""
    return table.where(F.col("state") == state)


def overview_kpis(overview: DataFrame) -> DataFrame:
    """The six headline values, formatted as displayed."""
    return overview.limit(1).select(
        X.format_count(F.col("total_disputes")).alias("total_disputes"),
        X.format_percent(F.col("provider_win_rate")).alias("provider_win_rate"),
        X.format_percent(F.col("batch_rate")).alias("batch_rate"),
        X.format_dollars(F.col("total_idre_fees")).alias("total_idre_fees"),
        F.col("quarters_covered"),
        X.sync_date(F.col("last_updated")).alias("last_sync"))


def provider_table(providers: DataFrame) -> DataFrame:
    """Provider listing under the display headings PROVIDER, DISPUTES, WIN %, BATCH %, STATES, SPECIALTY."""
    return providers.select(
        F.col("provider_name").alias("provider"), F.col("total_disputes").alias("disputes"),
        F.col("win_rate").alias("win_pct"), F.col("batch_rate").alias("batch_pct"),
        F.col("states_count").alias("states"), F.col("top_specialty").alias("specialty"))


def state_table(states: DataFrame) -> DataFrame:
    """State listing under the display headings STATE, DISPUTES, WIN %, % NATIONAL, TOP PROVIDER."""
    return states.select(
        "state", F.col("total_disputes").alias("disputes"), F.col("win_rate").alias("win_pct"),
        F.col("pct_of_total").alias("national_pct"), "top_provider")


def state_share(states: DataFrame, state: str = "TX") -> DataFrame:
    """One state's stored national share; no row when the state is absent."""
    return state_slice(states, state).select("state", "pct_of_total")


def state_profile(states: DataFrame, state: str = "TX") -> DataFrame:
    """Disputes, win rate and national share of one state, formatted."""
    return state_slice(states, state).select(
        "state", X.format_count(F.col("total_disputes")).alias("disputes"),
        X.format_percent(F.col("win_rate")).alias("win_rate"),
        X.format_percent(F.col("pct_of_total")).alias("national_share"))


def state_options(states: DataFrame) -> DataFrame:
    """Every state value, largest first, numbered."""
    return top_n(states, volume_order("state"), None).select(
        F.col("rank").cast("int"), "state")


def state_trend(state_quarterly: DataFrame, state: str = "TX") -> DataFrame:
    """One state's quarterly counts, oldest first; gaps are not filled."""
    return by_quarter(state_slice(state_quarterly, state).select(
        "state", "quarter", "total_disputes"))


def provider_concentration(providers: DataFrame, n: int = 20) -> DataFrame:
    """Sum of the stored, rounded shares of the ``n`` largest providers.

    The stored values are summed on purpose: the dashboard reports the total
    of the displayed shares, which may differ by 0.1 from the raw share.
    """
    chosen = top_n(providers, volume_order("provider_name"), n)
    # Summed as decimals, so the total is exact before rounding.
    share = F.coalesce(F.col("pct_of_total").cast("decimal(30,10)"), F.lit(0).cast("decimal(30,10)"))
    return chosen.agg(
        F.count(F.lit(1)).alias("top_n"),
        X.one_decimal(F.coalesce(F.sum(share), F.lit(0).cast("decimal(30,10)")))
        .cast("double").alias("pct_top"))
