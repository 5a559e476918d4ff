"""Filing-pattern detectors beyond the four dashboard rules, and the 0-100 score.

Every detector first aggregates the disputes to a small grain (provider,
provider-quarter, provider-state or provider-payer) with map-side partial
aggregation; windows then run per provider over those few aggregated rows,
never over raw disputes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.functions.calendar import quarter_index
from disputelens.operators.risk import RiskRules, score_columns
from disputelens.schema import MONEY_SUM

PROVIDER = "provider_name"


# The grain all detectors share: their inputs roll up from counts at it.
PATTERN_GRAIN = (PROVIDER, "quarter", "state", "payer_name")


def pattern_counts(current: DataFrame, *dims: str) -> DataFrame:
    """Additive counts per ``dims`` (default ``PATTERN_GRAIN``) for the detectors.

    Counting once at the shared grain lets a job run every detector from one
    small table instead of one pass over the disputes per detector.
    """
    ok = M.priced("provider_offer")
    return current.groupBy(*(dims or PATTERN_GRAIN)).agg(
        M.rows().alias("n"), M.wins().alias("won"), M.decided().alias("decided"),
        M.batched().alias("batched"), F.count_if(ok).alias("priced"),
        F.sum(F.when(ok, F.col("provider_offer"))).cast(MONEY_SUM).alias("offer_sum"),
        F.sum(F.when(ok, F.col("qpa"))).cast(MONEY_SUM).alias("qpa_sum"))


def rule_inputs(counts: DataFrame) -> DataFrame:
    """Per provider: the summary values the four dashboard rules read."""
    return counts.groupBy(PROVIDER).agg(
        F.sum("n").alias("total_disputes"),
        M.rate(F.sum("won"), F.sum("decided")).alias("win_rate"),
        M.rate(F.sum("batched"), F.sum("n")).alias("batch_rate"),
        F.count_distinct("state").alias("states_count"))


def pricing_from_counts(counts: DataFrame, pct: float = 500) -> DataFrame:
    per = counts.groupBy(PROVIDER).agg(
        F.sum("priced").alias("priced_disputes"),
        M.money_pct(F.sum("offer_sum"), F.sum("qpa_sum")).alias("offer_pct_of_qpa"))
    return per.where((F.col("priced_disputes") > 0) & (F.col("offer_pct_of_qpa") > pct))


def extreme_pricing(current: DataFrame, pct: float = 500) -> DataFrame:
    """Providers whose offers, summed over priced disputes, exceed ``pct``% of the summed price."""
    return pricing_from_counts(pattern_counts(current, PROVIDER), pct)


def provider_quarter_counts(counts: DataFrame) -> DataFrame:
    """Per (provider, quarter): disputes ``n`` and the count of the previous calendar quarter.

    ``prev`` is null when the provider had no disputes in that quarter.
    """
    per = (counts.groupBy(PROVIDER, "quarter").agg(F.sum("n").alias("n"))
           .withColumn("_qi", quarter_index(F.col("quarter"))))
    w = Window.partitionBy(PROVIDER).orderBy("_qi").rangeBetween(-1, -1)
    # A label that names no quarter has no previous one.
    return per.withColumn("prev", F.when(F.col("_qi").isNotNull(), F.sum("n").over(w)))


def spikes_from_counts(counts: DataFrame, pct: float = 200) -> DataFrame:
    c = provider_quarter_counts(counts)
    spike = (F.col("prev") > 0) & (F.col("n") * 100 > F.col("prev") * F.lit(100 + pct))
    return c.where(spike).select(
        PROVIDER, "quarter", F.col("n").alias("disputes"), F.col("prev").alias("prev_disputes"),
        M.rate(F.col("n") - F.col("prev"), F.col("prev")).alias("growth_pct"))


def volume_spikes(current: DataFrame, pct: float = 200) -> DataFrame:
    """Provider-quarters whose count grew by more than ``pct``% over the previous calendar quarter."""
    return spikes_from_counts(pattern_counts(current, PROVIDER, "quarter"), pct)


def expansion_from_counts(counts: DataFrame, new_states: int = 5) -> DataFrame:
    first_seen = (counts.where(F.col("state").isNotNull())
                  .groupBy(PROVIDER, "state").agg(F.min("quarter").alias("quarter")))
    per_quarter = first_seen.groupBy(PROVIDER, "quarter").agg(
        F.count(F.lit(1)).alias("new_states"))
    first = F.min("quarter").over(Window.partitionBy(PROVIDER))
    return (per_quarter.withColumn("_first", first)
            .where((F.col("quarter") > F.col("_first")) & (F.col("new_states") > new_states))
            .select(PROVIDER, "quarter", "new_states"))


def geographic_expansion(current: DataFrame, new_states: int = 5) -> DataFrame:
    """Provider-quarters after the provider's first that add more than ``new_states`` new states."""
    return expansion_from_counts(pattern_counts(current, PROVIDER, "state", "quarter"), new_states)


def targeting_from_counts(counts: DataFrame, pct: float = 50) -> DataFrame:
    pairs = counts.groupBy(PROVIDER, "payer_name").agg(F.sum("n").alias("disputes"))
    total = F.sum("disputes").over(Window.partitionBy(PROVIDER))
    return (pairs.withColumn("provider_disputes", total)
            .where(F.col("payer_name").isNotNull()
                   & (F.col("disputes") * 100 > F.col("provider_disputes") * pct))
            .select(PROVIDER, "payer_name", "disputes", "provider_disputes",
                    M.rate(F.col("disputes"), F.col("provider_disputes")).alias("share_pct")))


def payer_targeting(current: DataFrame, pct: float = 50) -> DataFrame:
    """Provider-payer pairs holding more than ``pct``% of the provider's disputes."""
    return targeting_from_counts(pattern_counts(current, PROVIDER, "payer_name"), pct)


def provider_quarter_gaps(current: DataFrame) -> DataFrame:
    """Covered quarters in which a (named) provider filed nothing.

    The covered quarters are a scalar array (one entry per quarter label),
    so each provider's gaps are a set difference of two small arrays rather
    than a provider-by-quarter cross product.
    """
    covered = current.select(F.collect_set("quarter")).scalar()
    filed = (current.where(F.col(PROVIDER).isNotNull())
             .groupBy(PROVIDER).agg(F.collect_set("quarter").alias("_filed")))
    return filed.select(PROVIDER, F.explode(F.array_except(covered, F.col("_filed")))
                        .alias("quarter"))


def extended_risk_scores(scores: DataFrame, pricing: DataFrame, spikes: DataFrame,
                         expansion: DataFrame, targeting: DataFrame,
                         pricing_points: int = 10, pattern_points: int = 5) -> DataFrame:
    """Base score plus 10 for extreme pricing and 5 for each pattern detector that fired."""
    hits = (pricing.select(PROVIDER, F.lit("pricing").alias("kind"))
            .unionByName(spikes.select(PROVIDER, F.lit("spike").alias("kind")))
            .unionByName(expansion.select(PROVIDER, F.lit("expansion").alias("kind")))
            .unionByName(targeting.select(PROVIDER, F.lit("targeting").alias("kind")))
            .groupBy(F.col(PROVIDER).alias("_p"))
            .agg((F.max(F.when(F.col("kind") == "pricing", 1).otherwise(0)) * pricing_points)
                 .alias("_pricing"),
                 (F.count_distinct(F.when(F.col("kind") != "pricing", F.col("kind")))
                  * pattern_points).alias("_pattern")))
    joined = scores.join(hits, F.col(PROVIDER).eqNullSafe(F.col("_p")), "left")
    pricing_col = F.coalesce(F.col("_pricing"), F.lit(0)).cast("int")
    pattern_col = F.coalesce(F.col("_pattern"), F.lit(0)).cast("int")
    return joined.select(
        PROVIDER, F.col("risk_score").alias("base_score"), pricing_col.alias("pricing_points"),
        pattern_col.alias("pattern_points"),
        (F.col("risk_score") + pricing_col + pattern_col).cast("int").alias("extended_score"))


def provider_risk_trend(current: DataFrame, rules=None) -> DataFrame:
    """Each provider's four-rule score on its disputes to date, quarter by quarter.

    For every quarter in which a provider filed, the provider summary is
    recomputed over its disputes of that quarter and all earlier ones
    (running sums per provider over quarter rows, and a running count of
    states first seen), then scored with the dashboard rules, so one can see
    in which quarter a provider crossed the flag cut-off.
    """
    rules = rules or RiskRules()
    per_quarter = current.groupBy(PROVIDER, "quarter").agg(
        M.rows().alias("n"), M.wins().alias("won"), M.decided().alias("decided"),
        M.batched().alias("batched"))
    first_seen = (current.where(F.col("state").isNotNull())
                  .groupBy(PROVIDER, "state").agg(F.min("quarter").alias("quarter"))
                  .groupBy(F.col(PROVIDER).alias("_p"), F.col("quarter").alias("_q"))
                  .agg(F.count(F.lit(1)).alias("new_states")))
    joined = per_quarter.join(
        first_seen, F.col(PROVIDER).eqNullSafe(F.col("_p")) & (F.col("quarter") == F.col("_q")),
        "left")
    to_date = Window.partitionBy(PROVIDER).orderBy("quarter").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = joined.select(
        PROVIDER, "quarter",
        F.sum("n").over(to_date).alias("total_disputes"),
        M.rate(F.sum("won").over(to_date), F.sum("decided").over(to_date)).alias("win_rate"),
        M.rate(F.sum("batched").over(to_date), F.sum("n").over(to_date)).alias("batch_rate"),
        F.coalesce(F.sum("new_states").over(to_date), F.lit(0)).cast("bigint")
        .alias("states_count"))
    score, labels = score_columns(rules)
    return running.select(
        PROVIDER, "quarter", "total_disputes", "win_rate", "batch_rate", "states_count",
        score.alias("risk_score"), labels.alias("indicators"),
        (score >= rules.min_score).alias("flagged"))
