"""Delivery checks: load rules, per-file audit, late deliveries, unknown provider numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.functions import rules
from disputelens.schema import FILING_COLUMNS

LATE_AFTER_SECONDS = 30 * 24 * 3600


def with_reasons(filings: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every filing row with ``reasons``: the labels of the load rules it breaks, in order."""
    codes = state_codes.select(F.col("code").alias("_code"), F.lit(True).alias("_known"))
    joined = filings.join(codes, filings["state"] == codes["_code"], "left")
    checks = [rules.bad_file(), rules.bad_npi(), rules.bad_state(F.col("_known")),
              rules.negative_amount()]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(label))
                                        for c, label in zip(checks, rules.RULE_ORDER)]))
    return joined.select(*[filings[c] for c in filings.columns], reasons.alias("reasons"))


def quarantine(filings: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with all their columns and the reasons."""
    return with_reasons(filings, state_codes).where(F.size("reasons") > 0)


def validate_dispute_rows(filings: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per invalid delivered row: its id, file, receipt time and broken rules."""
    return quarantine(filings, state_codes).select(
        "dispute_id", "source_file", "received_at", "reasons")


def valid_rows(filings: DataFrame, state_codes: DataFrame) -> DataFrame:
    return with_reasons(filings, state_codes).where(F.size("reasons") == 0).drop("reasons")


def load_audit(filings: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct disputes, exact repeats, invalid rows, receipt span.

    Identical rows are first collapsed with a count (combined map-side), so
    the rule checks and the per-file roll-up run over distinct rows only.
    """
    distinct_rows = filings.groupBy(*FILING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    checked = with_reasons(distinct_rows, state_codes)
    return checked.groupBy("source_file").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("dispute_id").alias("distinct_disputes"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.size("reasons") > 0, F.col("_copies"))), F.lit(0))
        .cast("bigint").alias("invalid_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).select("source_file", F.col("rows").cast("bigint"), "distinct_disputes",
             F.col("repeated_rows").cast("bigint"), "invalid_rows", "first_received",
             "last_received")


def late_filings(filings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per quarter: rows delivered more than 30 days after the quarter's first delivery.

    The first deliveries are one small map (an entry per quarter) read by every
    task, so the filings are not shuffled by quarter to find them.
    """
    first = (filings.groupBy("quarter").agg(F.unix_micros(F.min("received_at")).alias("first_us"))
             .select(F.map_from_entries(F.collect_list(F.struct("quarter", "first_us")))).scalar())
    delay = F.unix_micros(F.col("received_at")) - F.element_at(first, F.col("quarter"))
    late = delay > F.lit(late_after_seconds * 1_000_000)
    return (filings.groupBy("quarter").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.count_distinct(F.when(late, F.col("dispute_id"))).alias("late_disputes"),
                F.coalesce(F.max(F.floor(delay / F.lit(86_400_000_000))), F.lit(0))
                .cast("bigint").alias("max_delay_days")))


def unregistered_npi_filings(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Provider numbers on disputes that the registry does not know, or had withdrawn by then.

    Disputes are pre-aggregated per (number, initiation date) before the
    registry join, so the join input is far smaller than the disputes.
    """
    per_day = (current.where(rules.valid_npi(F.col("provider_npi")))
               .groupBy("provider_npi", "initiated_on")
               .agg(F.count(F.lit(1)).alias("n"), F.min("quarter").alias("q_min"),
                    F.max("quarter").alias("q_max")))
    joined = per_day.join(registry.select("npi", "deactivated_on"),
                          F.col("provider_npi") == F.col("npi"), "left")
    status = (F.when(F.col("npi").isNull(), F.lit("unregistered"))
              .when(F.col("deactivated_on").isNotNull()
                    & (F.col("initiated_on") > F.col("deactivated_on")), F.lit("deactivated")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .groupBy("provider_npi", "status")
            .agg(F.sum("n").cast("bigint").alias("disputes"),
                 F.min("q_min").alias("first_quarter"), F.max("q_max").alias("last_quarter")))
