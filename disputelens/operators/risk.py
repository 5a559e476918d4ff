"""Rule-based risk scoring of filing providers.

Four transparent rules on the stored provider summary, with strict ``>``
comparisons on the stored (already rounded) values.  A null or NaN rate
never fires a rule.  Scores run from 0 to 75; 30 or more is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.functions import formatting as X

# Rule labels, in the order they are listed.
EXTREME_VOLUME = "EXTREME VOLUME"
HIGH_VOLUME = "HIGH VOLUME"
BATCH_EXPLOITATION = "BATCH EXPLOITATION"
MULTI_JURISDICTION = "MULTI-JURISDICTION"
ANOMALOUS_WIN_RATE = "ANOMALOUS WIN RATE"


@dataclass(frozen=True)
class RiskRules:
    """Thresholds and points of the four rules and the flag cut-off."""
    extreme_volume: int = 10000
    extreme_volume_points: int = 30
    high_volume: int = 1000
    high_volume_points: int = 15
    batch_rate: float = 90.0
    batch_points: int = 20
    states: int = 10
    states_points: int = 15
    win_rate: float = 95.0
    win_points: int = 10
    min_score: int = 30


def _number(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def _fired(rules: RiskRules) -> list[tuple[Column, int, str]]:
    total = F.col("total_disputes")
    return [
        (total > rules.extreme_volume, rules.extreme_volume_points, EXTREME_VOLUME),
        ((total > rules.high_volume) & ~(total > rules.extreme_volume),
         rules.high_volume_points, HIGH_VOLUME),
        (_number("batch_rate") > rules.batch_rate, rules.batch_points, BATCH_EXPLOITATION),
        (F.col("states_count") > rules.states, rules.states_points, MULTI_JURISDICTION),
        (_number("win_rate") > rules.win_rate, rules.win_points, ANOMALOUS_WIN_RATE),
    ]


def _flag(providers: DataFrame, index: int, name: str, rules: RiskRules) -> DataFrame:
    fired = _fired(rules)
    parts = [fired[index]] if index else fired[:2]
    points = sum((F.when(c, F.lit(p)).otherwise(F.lit(0)) for c, p, _ in parts), F.lit(0))
    label = F.coalesce(*[F.when(c, F.lit(lbl)) for c, _, lbl in parts])
    return providers.withColumns({f"{name}_points": points.cast("int"), f"{name}_label": label})


def flag_volume(providers: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Extreme volume (30 points) or else high volume (15 points), never both."""
    return _flag(providers, 0, "volume", rules)


def flag_batching(providers: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Batch rate over 90: 20 points."""
    return _flag(providers, 2, "batching", rules)


def flag_multi_state(providers: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """More than ten states: 15 points."""
    return _flag(providers, 3, "multi_state", rules)


def flag_win_rate(providers: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Win rate over 95: 10 points, with no minimum volume."""
    return _flag(providers, 4, "win_rate", rules)


def score_columns(rules: RiskRules = RiskRules()) -> tuple[Column, Column]:
    """(risk score, indicators) as column expressions over a provider summary."""
    fired = _fired(rules)
    score = sum((F.when(cond, F.lit(points)).otherwise(F.lit(0)) for cond, points, _ in fired),
                F.lit(0))
    labels = X.join_indicators(*[F.when(cond, F.lit(label)) for cond, _, label in fired])
    return score.cast("int"), labels


def risk_scores(providers: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Points and fired indicators for every provider, flagged or not."""
    score, labels = score_columns(rules)
    return providers.select(
        "provider_name", score.alias("risk_score"), labels.alias("indicators")
    ).withColumn("flagged", F.col("risk_score") >= rules.min_score)


def risk_flag_report(providers: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Providers scoring at least the cut-off, under the report headings.

    Sorted by threat level, then disputes (both descending), then name.
    """
    score, labels = score_columns(rules)
    report = providers.select(
        F.col("provider_name").alias("entity"), F.col("total_disputes").alias("disputes"),
        X.format_percent(F.col("win_rate")).alias("win_rate_text"),
        score.alias("threat_level"), labels.alias("indicators"))
    return report.where(F.col("threat_level") >= rules.min_score).orderBy(*report_order())


def report_order() -> list[Column]:
    """Rank order of the report: threat level and disputes descending, then name."""
    return [F.col("threat_level").desc(), F.col("disputes").desc(),
            F.col("entity").asc_nulls_last()]

# Display headings of the report columns, in order.
REPORT_HEADINGS = {
    "entity": "ENTITY", "disputes": "DISPUTES", "win_rate_text": "WIN RATE",
    "threat_level": "THREAT LEVEL", "indicators": "INDICATORS",
}


def flagged_count(report: DataFrame) -> DataFrame:
    """Number of flagged providers; one row, 0 when none."""
    return report.agg(F.count(F.lit(1)).alias("flagged"))
