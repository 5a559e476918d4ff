"""The ten dashboard summary tables, computed from current disputes.

Every summary is a roll-up of additive dispute counts (disputes, wins,
decided disputes, batched disputes, fee sum, latest receipt).  A single
query counts at exactly the grain it needs; publishing all ten tables counts
once at the finest grain they share (provider, state, specialty, payer,
quarter) and rolls every table up from that much smaller table, so the
disputes are read once for all ten.

Every grouping uses map-side partial aggregation, so a provider or state
holding a third of all rows is pre-combined inside every input task before
the shuffle.  National shares divide by the total of the (small) grouped
counts, taken as a scalar subquery.  Most-frequent values are picked from
pre-counted pairs with constant memory per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.schema import MONEY_SUM

# The finest grain shared by the ten tables.
BASE_GRAIN = ("provider_name", "state", "specialty", "payer_name", "quarter")
# Two coarser grains that serve all ten tables as well, and are far smaller together.
PROVIDER_GRAIN = ("provider_name", "state", "specialty")
PAYER_GRAIN = ("payer_name", "state", "quarter")
ADDITIVE = ("n", "won", "decided", "batched")


def _counts() -> list[Column]:
    return [M.rows().alias("n"), M.wins().alias("won"), M.decided().alias("decided"),
            M.batched().alias("batched"),
            F.sum("idre_fee").cast(MONEY_SUM).alias("fee_sum"),
            F.max("received_at").alias("last_received")]


def dispute_counts(current: DataFrame, *dims: str) -> DataFrame:
    """Additive counts of current disputes per combination of ``dims``."""
    return current.groupBy(*dims).agg(*_counts())


def dispute_counts_by_side(current: DataFrame) -> DataFrame:
    """Counts at ``PROVIDER_GRAIN`` and at ``PAYER_GRAIN`` in one pass; ``by_payer`` tells them apart."""
    keys = list(dict.fromkeys((*PROVIDER_GRAIN, *PAYER_GRAIN)))
    return current.groupingSets([list(PROVIDER_GRAIN), list(PAYER_GRAIN)], *keys).agg(
        *_counts(), (F.grouping("provider_name") == 1).alias("by_payer"))


def roll_up(counts: DataFrame, *dims: str) -> DataFrame:
    """Re-aggregate counts to a coarser grain (a subset of their dimensions)."""
    return counts.groupBy(*dims).agg(
        *[F.sum(c).alias(c) for c in ADDITIVE],
        F.sum("fee_sum").cast(MONEY_SUM).alias("fee_sum"),
        F.max("last_received").alias("last_received"))


def with_share(grouped: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each group's share of all disputes in ``counts``.

    The total comes from counts, not from the groups, so it doesn't repeat the
    grouping and its joins.
    """
    total = counts.select(F.sum("n")).scalar()
    return grouped.withColumn("pct_of_total", M.rate(F.col("total_disputes"), total))


def _as_of(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        # Deterministic default: the summaries are as of the latest delivery.
        return F.max("last_received")
    return F.lit(as_of).cast("timestamp")


def _rates(won: str = "win_rate") -> list[Column]:
    return [F.sum("n").alias("total_disputes"),
            M.rate(F.sum("won"), F.sum("decided")).alias(won)]


# -- from counts -------------------------------------------------------------------------

def overview_from_counts(counts: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One headline row (also on empty input) from counts that include ``quarter``."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_disputes"),
        M.rate(F.sum("won"), F.sum("decided")).alias("provider_win_rate"),
        M.rate(F.sum("batched"), F.sum("n")).alias("batch_rate"),
        F.sum("fee_sum").cast(MONEY_SUM).alias("total_idre_fees"),
        F.count_distinct("quarter").alias("quarters_covered"),
        _as_of(as_of).alias("last_updated"))


def providers_from_counts(by_specialty: DataFrame, by_state: DataFrame,
                          all_counts: DataFrame | None = None) -> DataFrame:
    """Provider summary from counts per (provider, specialty) and per (provider, state).

    ``by_state`` holds one row per (provider, state), so counting its rows
    counts distinct states exactly.  ``all_counts``, here and below, are any counts of
    the same disputes; give the smallest ones, as shares need only their total.
    """
    totals = by_specialty.groupBy("provider_name").agg(
        *_rates(), M.rate(F.sum("batched"), F.sum("n")).alias("batch_rate"),
        M.most_frequent("specialty").alias("top_specialty"))
    reach = (by_state.where(F.col("state").isNotNull())
             .groupBy(F.col("provider_name").alias("_p"))
             .agg(F.count(F.lit(1)).alias("_states")))
    joined = totals.join(reach, F.col("provider_name").eqNullSafe(F.col("_p")), "left")
    out = joined.select(
        "provider_name", "total_disputes", "win_rate", "batch_rate",
        F.coalesce(F.col("_states"), F.lit(0)).alias("states_count"), "top_specialty")
    return with_share(out, by_specialty if all_counts is None else all_counts)


def states_from_counts(by_provider: DataFrame, all_counts: DataFrame | None = None) -> DataFrame:
    """State summary from counts per (state, provider)."""
    out = by_provider.groupBy("state").agg(
        *_rates(), M.most_frequent("provider_name").alias("top_provider"))
    return with_share(out, by_provider if all_counts is None else all_counts).select(
        "state", "total_disputes", "win_rate", "pct_of_total", "top_provider")


def specialties_from_counts(counts: DataFrame, all_counts: DataFrame | None = None) -> DataFrame:
    return with_share(counts.groupBy("specialty").agg(*_rates()), counts if all_counts is None else all_counts)


def payers_from_counts(counts: DataFrame) -> DataFrame:
    """Per insurer; a provider win is a payer loss."""
    return counts.groupBy("payer_name").agg(*_rates("loss_rate"))


def quarterly_from_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("quarter").agg(
        *_rates(), M.rate(F.sum("batched"), F.sum("n")).alias("batch_rate"))


def pairs_from_counts(counts: DataFrame, other: str) -> DataFrame:
    return counts.groupBy("state", other).agg(F.sum("n").alias("total_disputes"))


# -- from current disputes -------------------------------------------------------------------

def summary_overview(current: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Dispute count, win and batch rates, fees, quarters covered and build time."""
    return overview_from_counts(dispute_counts(current, "quarter"), as_of)


def summary_providers(current: DataFrame) -> DataFrame:
    """Per provider name (exact text): volume, rates, reach, top specialty, share."""
    base = dispute_counts(current, "provider_name", "state", "specialty")
    return providers_from_counts(roll_up(base, "provider_name", "specialty"),
                                 roll_up(base, "provider_name", "state"))


def summary_states(current: DataFrame) -> DataFrame:
    """Per state value (exact text): volume, win rate, share, most frequent provider."""
    return states_from_counts(dispute_counts(current, "state", "provider_name"))


def summary_specialties(current: DataFrame) -> DataFrame:
    return specialties_from_counts(dispute_counts(current, "specialty"))


def summary_payers(current: DataFrame) -> DataFrame:
    return payers_from_counts(dispute_counts(current, "payer_name"))


def summary_quarterly(current: DataFrame) -> DataFrame:
    return quarterly_from_counts(dispute_counts(current, "quarter"))


def state_providers(current: DataFrame) -> DataFrame:
    return pairs_from_counts(dispute_counts(current, "state", "provider_name"), "provider_name")


def state_specialties(current: DataFrame) -> DataFrame:
    return pairs_from_counts(dispute_counts(current, "state", "specialty"), "specialty")


def state_payers(current: DataFrame) -> DataFrame:
    return pairs_from_counts(dispute_counts(current, "state", "payer_name"), "payer_name")


def state_quarterly(current: DataFrame) -> DataFrame:
    return pairs_from_counts(dispute_counts(current, "state", "quarter"), "quarter")


def tables_from_base(base: DataFrame, as_of: dt.datetime | str | None = None,
                     by_payer: DataFrame | None = None) -> dict[str, DataFrame]:
    """All ten tables from counts, the overview last.

    ``base`` are counts at ``BASE_GRAIN``, or at ``PROVIDER_GRAIN`` if those at
    ``PAYER_GRAIN`` are given too.
    """
    by_payer = base if by_payer is None else by_payer
    by_state_provider = roll_up(base, "state", "provider_name")
    return {
        "summary_providers": providers_from_counts(
            roll_up(base, "provider_name", "specialty"), by_state_provider, by_payer),
        "summary_states": states_from_counts(by_state_provider, by_payer),
        "summary_specialties": specialties_from_counts(base, by_payer),
        "summary_payers": payers_from_counts(by_payer),
        "summary_quarterly": quarterly_from_counts(by_payer),
        "state_providers": pairs_from_counts(by_state_provider, "provider_name"),
        "state_specialties": pairs_from_counts(base, "specialty"),
        "state_payers": pairs_from_counts(by_payer, "payer_name"),
        "state_quarterly": pairs_from_counts(by_payer, "quarter"),
        "summary_overview": overview_from_counts(by_payer, as_of),
    }
