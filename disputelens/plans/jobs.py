"""Jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``dispute_filings.parquet`` and its neighbours) and returns the result as a
lazy DataFrame; nothing is collected.  Jobs that write (exports, the fact
store, published summaries) write under the shared root of the session and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.functions.rules import valid_npi
from disputelens.operators import (approximate, behaviour, dedupe, entity_groups, filters, financial, history,
                                   investigate, lasting_rises, mill_model, patterns, quality,
                                   ranking, registry_match, risk, search, summaries, typo_search,
                                   views)
from disputelens.schema import RISK_REPORT, SUMMARIES
from disputelens.session import run_folder
from disputelens.sources import csv_export, csv_lines, fact_store, summary_store
from disputelens.sources.tables import read_filings, read_table

# Defaults of the state drill-down and the provider search box.
DEFAULT_STATE = "TX"
DEFAULT_TERM = "radiology"
DEFAULT_PATTERN = "(?i)imaging"
DEFAULT_FILTER_STATES = ("TX",)
DEFAULT_FILTER_QUARTERS = ("2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current disputes: the latest delivered version of every dispute."""
    return dedupe.current_disputes(read_filings(spark, data_dir))


def current_of(spark: SparkSession, data_dir: str, provider: str | None) -> DataFrame:
    """Current disputes of one provider (exact name), or of all; one provider's are found without reducing the others."""
    if provider is None:
        return current(spark, data_dir)
    return dedupe.current_disputes_where(read_filings(spark, data_dir), F.col("provider_name") == provider)


def providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider summary over current disputes, the input of most provider views."""
    return summaries.summary_providers(current(spark, data_dir))


# -- deduplication and the ten summaries ------------------------------------

def dedupe_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current disputes: the latest delivered version of every dispute."""
    return current(spark, data_dir)


def dispute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dispute's successive versions and what each changed."""
    return history.dispute_history(read_filings(spark, data_dir))


def summary_overview(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """One headline row: disputes, provider win rate, batch rate, total fees, quarters covered, build time."""
    return summaries.summary_overview(current(spark, data_dir), as_of)


def summary_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing provider: disputes, win and batch rates, states reached, top specialty, national share."""
    return providers(spark, data_dir)


def summary_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state value: disputes, win rate, national share and the provider filing most there."""
    return summaries.summary_states(current(spark, data_dir))


def summary_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty: disputes, win rate and national share."""
    return summaries.summary_specialties(current(spark, data_dir))


def summary_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer: disputes brought against it and its loss rate."""
    return summaries.summary_payers(current(spark, data_dir))


def summary_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: disputes, win rate and batch rate."""
    return summaries.summary_quarterly(current(spark, data_dir))


def state_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute count per (state, provider)."""
    return summaries.state_providers(current(spark, data_dir))


def state_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute count per (state, specialty)."""
    return summaries.state_specialties(current(spark, data_dir))


def state_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute count per (state, payer)."""
    return summaries.state_payers(current(spark, data_dir))


def state_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute count per (state, quarter)."""
    return summaries.state_quarterly(current(spark, data_dir))


# -- rankings and views --------------------------------------------------------

def top_states(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` states with the most disputes, ranked."""
    return ranking.top_states(summary_states(spark, data_dir), n)


def top_providers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` providers with the most disputes, ranked."""
    return ranking.top_providers(providers(spark, data_dir), n)


def top_specialties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` specialties with the most disputes, ranked, with win rates."""
    return ranking.top_specialties(summary_specialties(spark, data_dir), n)


def specialty_win_rates(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Win rates of the ``n`` largest specialties, highest rate first."""
    return ranking.specialty_win_rates(summary_specialties(spark, data_dir), n)


def top_payers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` insurers facing the most disputes, ranked."""
    return ranking.top_payers(summary_payers(spark, data_dir), n)


def payer_loss_rates(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Loss rates of the ``n`` largest insurers, highest rate first."""
    return ranking.payer_loss_rates(summary_payers(spark, data_dir), n)


def state_top_providers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """For every state, its ``n`` largest providers, ranked."""
    return ranking.state_top_providers(state_providers(spark, data_dir), n)


def state_top_specialties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every state, its ``n`` largest specialties, ranked."""
    return ranking.state_top_specialties(state_specialties(spark, data_dir), n)


def state_top_payers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """For every state, its ``n`` largest insurers, ranked."""
    return ranking.state_top_payers(state_payers(spark, data_dir), n)


def specialty_mix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest specialties as shares of those ``n``."""
    return ranking.specialty_mix(summary_specialties(spark, data_dir), n)


def state_specialty_mix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per state, its ``n`` largest specialties as shares of those ``n``."""
    return ranking.state_specialty_mix(state_specialties(spark, data_dir), n)


def overview_kpis(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """The six headline values formatted for display."""
    return views.overview_kpis(summary_overview(spark, data_dir, as_of))


def provider_concentration(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Sum of the stored shares of the ``n`` largest providers."""
    return views.provider_concentration(providers(spark, data_dir), n)


def state_share(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's stored national share (none when absent)."""
    return views.state_share(summary_states(spark, data_dir), state)


def state_profile(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's disputes, win rate and national share, formatted."""
    return views.state_profile(summary_states(spark, data_dir), state)


def state_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state value, largest first, for the drill-down selector."""
    return views.state_options(summary_states(spark, data_dir))


def provider_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider summary under display headings."""
    return views.provider_table(providers(spark, data_dir))


def state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state summary under display headings."""
    return views.state_table(summary_states(spark, data_dir))


def state_trend(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """One state's quarterly dispute counts, oldest first."""
    return views.state_trend(state_quarterly(spark, data_dir), state)


# -- search --------------------------------------------------------------------

def search_providers(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Provider-summary rows whose name contains ``term`` (ignoring case; % and _ are wildcards)."""
    return search.search_providers(providers(spark, data_dir), term)


def search_preview(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                   n: int = 5) -> DataFrame:
    """Match count and the first ``n`` matching names, cut to 35 characters."""
    return search.search_preview(providers(spark, data_dir), term, n)


def search_by_pattern(spark: SparkSession, data_dir: str,
                      pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Provider-summary rows whose name matches a regular expression."""
    return search.search_by_pattern(providers(spark, data_dir), pattern)


def filtered_provider_summary(spark: SparkSession, data_dir: str,
                              quarters=DEFAULT_FILTER_QUARTERS, specialties=None,
                              states=DEFAULT_FILTER_STATES, payers=None) -> DataFrame:
    """The provider summary over disputes narrowed by quarter, specialty, state and payer lists."""
    passing = search.filter_condition(quarters, specialties, states, payers)
    return summaries.summary_providers(dedupe.current_disputes_where(read_filings(spark, data_dir), passing))


def typo_tolerant_search(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Every typed search with the filing names it may mean, up to ``max_edits`` typing errors away."""
    return typo_search.typo_tolerant_search(read_table(spark, data_dir, "name_searches"), current(spark, data_dir), max_edits)


def match_registered_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current dispute's registered provider number, found by number or else by name."""
    return registry_match.match_registered(current(spark, data_dir), read_table(spark, data_dir, "provider_registry"))


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive figures for every combination of quarter, specialty, state and payer."""
    return filters.filter_cube(current(spark, data_dir))


def filtered_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct providers, estimated, behind every setting of the four filters."""
    return filters.every_provider_reach(materialise(spark, filters.reach_sketches(current(spark, data_dir)), "reach-sketches"))


# -- risk ------------------------------------------------------------------------

def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule points and fired indicators for every provider."""
    return risk.risk_scores(providers(spark, data_dir))


def risk_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged providers as a DataFrame, without writing the export."""
    return risk.risk_flag_report(providers(spark, data_dir))


def flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many providers the risk report flags (one row)."""
    return risk.flagged_count(risk_flag_table(spark, data_dir))


def risk_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag providers and write the report as a CSV export; returns the exported rows."""
    return csv_export_report(spark, risk_flag_table(spark, data_dir), "risk_flags")


def extreme_pricing(spark: SparkSession, data_dir: str, pct: float = 500) -> DataFrame:
    """Providers whose offers exceed ``pct``% of the benchmark price."""
    return patterns.extreme_pricing(current(spark, data_dir), pct)


def volume_spikes(spark: SparkSession, data_dir: str, pct: float = 200) -> DataFrame:
    """Provider-quarters growing more than ``pct``% over the previous calendar quarter."""
    return patterns.volume_spikes(current(spark, data_dir), pct)


def lasting_volume_rises(spark: SparkSession, data_dir: str, pct: int = 200) -> DataFrame:
    """Providers whose quarterly volume rose for good by more than ``pct``%, slowly or at once."""
    return lasting_rises.lasting_volume_rises(current(spark, data_dir), pct)


def geographic_expansion(spark: SparkSession, data_dir: str, new_states: int = 5) -> DataFrame:
    """Provider-quarters, after the first, adding more than ``new_states`` states."""
    return patterns.geographic_expansion(current(spark, data_dir), new_states)


def payer_targeting(spark: SparkSession, data_dir: str, pct: float = 50) -> DataFrame:
    """Provider-payer pairs holding more than ``pct``% of the provider's disputes."""
    return patterns.payer_targeting(current(spark, data_dir), pct)


def extended_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-100 score: rule points plus pricing and pattern points.

    The disputes are counted once at the grain the detectors share and the
    counts stored; the rules and all four detectors read that small table.
    """
    counts = materialise(spark, patterns.pattern_counts(current(spark, data_dir)),
                         "pattern-counts")
    return patterns.extended_risk_scores(
        risk.risk_scores(patterns.rule_inputs(counts)), patterns.pricing_from_counts(counts),
        patterns.spikes_from_counts(counts), patterns.expansion_from_counts(counts),
        patterns.targeting_from_counts(counts))


def provider_quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered quarters in which a provider filed nothing."""
    return patterns.provider_quarter_gaps(current(spark, data_dir))


# -- provider investigation ----------------------------------------------------------

def provider_timeline(spark: SparkSession, data_dir: str, provider: str | None = None) -> DataFrame:
    """Per provider and quarter: disputes, rates and growth."""
    return investigate.provider_timeline(current_of(spark, data_dir, provider))


def provider_footprint(spark: SparkSession, data_dir: str,
                       provider: str | None = None) -> DataFrame:
    """Per provider and state: disputes, share, first and last quarter."""
    return investigate.provider_footprint(current_of(spark, data_dir, provider))


def provider_payer_mix(spark: SparkSession, data_dir: str,
                       provider: str | None = None) -> DataFrame:
    """Per provider and payer: disputes, share and win rate."""
    return investigate.provider_payer_mix(current_of(spark, data_dir, provider))


def provider_financials(spark: SparkSession, data_dir: str,
                        provider: str | None = None) -> DataFrame:
    """Per provider: average price and offers, offers against the price, total fees."""
    return investigate.provider_financials(current_of(spark, data_dir, provider))


def industry_benchmark(spark: SparkSession, data_dir: str,
                       provider: str | None = None) -> DataFrame:
    """Per provider: its rates and offer level beside those over all disputes."""
    return investigate.industry_benchmark(current(spark, data_dir), provider)


def peer_benchmark(spark: SparkSession, data_dir: str, provider: str | None = None) -> DataFrame:
    """Per provider: rates against peers sharing its top specialty, and a volume percentile."""
    cur = current(spark, data_dir)
    return investigate.peer_benchmark(cur, summaries.summary_providers(cur), provider)


def behaviour_peers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per provider, the ``k`` others whose volume, reach, rates and offers are most like its own."""
    cur = current(spark, data_dir)
    offers = investigate.industry_benchmark(cur).select("provider_name", "offer_pct")
    return behaviour.behaviour_peers(summaries.summary_providers(cur).join(offers, "provider_name"), k)


def provider_dossier(spark: SparkSession, data_dir: str, provider: str | None = None) -> DataFrame:
    """One nested investigation record per provider."""
    cur = current(spark, data_dir)
    provs = summaries.summary_providers(cur)
    return investigate.provider_dossier(cur, provs, risk.risk_scores(provs), provider)


# -- pricing, fees and exposure ----------------------------------------------------------

def qpa_offer_analysis(spark: SparkSession, data_dir: str, by=("specialty",)) -> DataFrame:
    """Per group (default specialty): average price and offers, offers against the price."""
    return financial.qpa_offer_analysis(current(spark, data_dir), by)


def fee_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: arbitrator fee count, total, average and running total."""
    return financial.fee_tracking(current(spark, data_dir))


def payer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes and loss rate per payer, payer-specialty, payer-state and all three."""
    return financial.payer_exposure(current(spark, data_dir))


def approx_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, quarter): exact disputes and estimated distinct providers."""
    return approximate.approx_provider_reach(current(spark, data_dir))


def offer_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty: approximate median and 90th percentile of offer / price."""
    return approximate.offer_ratio_quantiles(current(spark, data_dir))


def network_contract_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer, the providers whose won disputes cost it most."""
    return financial.network_contract_priorities(current(spark, data_dir))


# -- delivery checks ---------------------------------------------------------------------

def validate_dispute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row breaking a load rule, with the rules it breaks.

    The rows are stored with all their columns, for repair and a later reload.
    """
    broken = quality.quarantine(read_filings(spark, data_dir),
                                read_table(spark, data_dir, "state_codes"))
    return materialise(spark, broken, "quarantine").select(
        "dispute_id", "source_file", "received_at", "reasons")


def unreadable_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered CSV line that can't be read in full, as delivered, with its faults."""
    return csv_lines.unreadable_lines(read_table(spark, data_dir, "csv_lines"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct disputes, exact repeats, invalid rows, receipt span."""
    return quality.load_audit(read_filings(spark, data_dir),
                              read_table(spark, data_dir, "state_codes"))


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: rows delivered more than 30 days after the quarter's first delivery."""
    return quality.late_filings(read_filings(spark, data_dir))


def unregistered_npi_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider numbers on disputes that the registry lacks or had withdrawn."""
    return quality.unregistered_npi_filings(current(spark, data_dir),
                                            read_table(spark, data_dir, "provider_registry"))


def search_by_npi(spark: SparkSession, data_dir: str, npi: str | None = None) -> DataFrame:
    """Providers that filed under ``npi``; by default the number shared by the most names."""
    cur = current(spark, data_dir)
    if npi is None:
        npi = most_shared_npi(cur)
    return search.search_by_npi(cur, summaries.summary_providers(cur), npi)


def most_shared_npi(cur: DataFrame) -> str:
    """The well-formed provider number used by the most provider names (ties: lowest number)."""
    row = (cur.where(valid_npi(F.col("provider_npi")) & F.col("provider_name").isNotNull())
           .groupBy("provider_npi").agg(F.count_distinct("provider_name").alias("k"))
           .orderBy(F.col("k").desc(), F.col("provider_npi")).select("provider_npi").first())
    return row[0] if row else ""


def related_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of provider names tied by shared provider numbers.

    Only the distinct (name, number) pairs of current disputes are kept, as a
    table in the shared folder, so the iterative component search never
    re-derives current disputes.
    """
    pairs = current(spark, data_dir).select("provider_name", "provider_npi").distinct()
    return entity_groups.related_entity_groups(materialise(spark, pairs, "name-number-pairs"))


def group_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score per group of related provider names, to catch volume split across names."""
    counts = materialise(
        spark, summaries.dispute_counts(current(spark, data_dir), "provider_name", "provider_npi",
                                        "state"), "name-number-counts")
    groups = materialise(spark, entity_groups.related_entity_groups(counts), "entity-groups")
    return entity_groups.group_risk_scores(counts, groups)


def emerging_mill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mill model on closed reviews, store it, and score every provider number.

    The per-number features are computed once and stored; fitting (several
    passes) and scoring read that small table.
    """
    features = materialise(spark, mill_model.filing_features(current(spark, data_dir)),
                           "mill-features")
    labels = mill_model.mill_labels(read_table(spark, data_dir, "case_reviews"))
    model = mill_model.fit(features, labels)
    model.write().save(run_folder(spark, "mill-model"))
    return mill_model.score(model, features)


# -- stores, publishing and exports ---------------------------------------------------------

def materialise(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back, cutting its lineage."""
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest_dispute_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered row into a fresh fact store; returns the stored rows."""
    root = run_folder(spark, "fact-store")
    fact_store.load_deliveries(read_filings(spark, data_dir),
                               read_table(spark, data_dir, "state_codes"), f"{root}/disputes")
    return fact_store.read_store(spark, f"{root}/disputes")


def publish_summaries(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Publish the ten summaries to a fresh folder; returns each table's stored row count."""
    root = run_folder(spark, "summaries")
    names = summary_store.publish_summaries(current(spark, data_dir), root, as_of)
    return summary_store.published_counts(spark, root, names)


def load_summary_or_empty(spark: SparkSession, data_dir: str,
                          name: str = "summary_payers") -> DataFrame:
    """Publish the summaries, then read one back by name (empty when absent)."""
    root = run_folder(spark, "summaries")
    summary_store.publish_summaries(current(spark, data_dir), root)
    return summary_store.read_summary_or_empty(spark, root, name)


def csv_export_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Write a flagged-provider report as CSV under a new folder and read it back."""
    path = f"{run_folder(spark, 'exports')}/{name}"
    csv_export.export_risk_flags(report, path)
    return csv_export.read_csv(spark, path, RISK_REPORT)


def export_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider summary as CSV under its stored column names, largest first."""
    path = f"{run_folder(spark, 'exports')}/providers"
    csv_export.export_providers(providers(spark, data_dir), path)
    return csv_export.read_csv(spark, path, SUMMARIES["summary_providers"])


def export_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """State summary as CSV under its stored column names, largest first."""
    path = f"{run_folder(spark, 'exports')}/states"
    csv_export.export_states(summary_states(spark, data_dir), path)
    return csv_export.read_csv(spark, path, SUMMARIES["summary_states"])


def export_state_providers(spark: SparkSession, data_dir: str,
                           state: str = DEFAULT_STATE) -> DataFrame:
    """Every provider of one state (not only the top twenty) as ``<state>_providers``."""
    path = csv_export.export_state_providers(state_providers(spark, data_dir), state,
                                             run_folder(spark, "exports"))
    return csv_export.read_csv(spark, path, SUMMARIES["state_providers"])


def export_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged-provider report as CSV under its display headings, in rank order."""
    return csv_export_report(spark, risk_flag_table(spark, data_dir), "risk_flags")


def provider_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score of every provider on its disputes to date, per quarter it filed in."""
    return patterns.provider_risk_trend(current(spark, data_dir))
