"""Drill-downs, listings, searches and scores on six made-up disputes, worked out by hand."""

from decimal import Decimal

import pytest

from disputelens.operators import financial, investigate, patterns, ranking, search, summaries, views
from tests.filings import filings, many


@pytest.fixture(scope="module")
def disputes(spark):
    """Alpha won three against A in Texas and lost one in Florida; Beta lost two in Texas."""
    return filings(spark, many(3, 0, provider_name="Alpha", quarter="2024-Q1")
                   + many(1, 10, provider_name="Alpha", quarter="2024-Q2", state="FL", payer_name="Payer B", provider_won=False)
                   + many(2, 20, provider_name="Beta", quarter="2024-Q2", specialty="Surgery", provider_won=False, is_batched=True,
                          provider_npi="1000000002", qpa=Decimal(200), provider_offer=Decimal(301), payer_offer=None)).cache()


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_counts_per_state(disputes):
    assert sorted(rows(summaries.state_providers(disputes))) == [("FL", "Alpha", 1), ("TX", "Alpha", 3), ("TX", "Beta", 2)]
    assert sorted(rows(summaries.state_specialties(disputes))) == [("FL", "Radiology", 1), ("TX", "Radiology", 3), ("TX", "Surgery", 2)]
    assert sorted(rows(summaries.state_payers(disputes))) == [("FL", "Payer B", 1), ("TX", "Payer A", 5)]
    assert sorted(rows(summaries.state_quarterly(disputes))) == [("FL", "2024-Q2", 1), ("TX", "2024-Q1", 3), ("TX", "2024-Q2", 2)]


def test_largest_per_state_and_trend(disputes):
    top = ranking.state_top_providers(summaries.state_providers(disputes), 1)
    assert sorted(rows(top)) == [("FL", 1, "Alpha", 1), ("TX", 1, "Alpha", 3)]
    assert rows(ranking.state_top_specialties(summaries.state_specialties(disputes), 5, "TX")) == [("TX", 1, "Radiology", 3), ("TX", 2, "Surgery", 2)]
    assert rows(ranking.state_top_payers(summaries.state_payers(disputes), 5, "TX")) == [("TX", 1, "Payer A", 5)]
    assert rows(views.state_trend(summaries.state_quarterly(disputes))) == [("TX", "2024-Q1", 3), ("TX", "2024-Q2", 2)]
    assert rows(ranking.by_quarter(summaries.summary_quarterly(disputes))) == [("2024-Q1", 3, 100.0, 0.0), ("2024-Q2", 3, 0.0, 66.7)]


def test_listings(disputes):
    states, providers = summaries.summary_states(disputes), summaries.summary_providers(disputes)
    assert rows(views.state_options(states)) == [(1, "TX"), (2, "FL")]
    table = views.state_table(states)
    assert table.columns == ["state", "disputes", "win_pct", "national_pct", "top_provider"]
    assert sorted(rows(table)) == [("FL", 1, 0.0, 16.7, "Alpha"), ("TX", 5, 60.0, 83.3, "Alpha")]
    table = views.provider_table(providers)
    assert table.columns == ["provider", "disputes", "win_pct", "batch_pct", "states", "specialty"]
    assert sorted(rows(table)) == [("Alpha", 4, 75.0, 0.0, 2, "Radiology"), ("Beta", 2, 0.0, 100.0, 1, "Surgery")]


def test_searches(disputes):
    providers = summaries.summary_providers(disputes)
    assert rows(search.search_by_npi(disputes, providers, "1000000002"), "provider_name") == [("Beta",)]
    assert rows(search.search_by_npi(disputes, providers, "N/A")) == []
    assert rows(search.search_by_pattern(providers, "^A.*a$"), "provider_name") == [("Alpha",)]
    assert rows(search.search_by_pattern(providers, "^a")) == []


def test_offers_against_the_price(disputes):
    assert sorted(rows(financial.qpa_offer_analysis(disputes))) == [
        ("Radiology", 100.0, 150.0, 110.0, 150.0, 110.0), ("Surgery", 200.0, 301.0, None, 150.5, None)]


def test_peers_of_one_specialty(spark):
    df = filings(spark, many(3, 0, provider_name="Alpha") + many(1, 10, provider_name="Gamma", provider_won=False)
                 + many(1, 20, provider_name="Other", specialty="Surgery"))
    got = {r.provider_name: tuple(r)[1:] for r in investigate.peer_benchmark(df, summaries.summary_providers(df)).collect()}
    assert got == {"Alpha": ("Radiology", 2, 75.0, 0.0, 150.0, 25.0, 0.0, 0.0, 1.0),
                   "Gamma": ("Radiology", 2, 75.0, 0.0, 150.0, -75.0, 0.0, 0.0, 0.0),
                   "Other": ("Surgery", 1, 100.0, 0.0, 150.0, 0.0, 0.0, 0.0, 0.0)}


def test_points_for_patterns_add_to_the_score(spark):
    def found(*names):
        return spark.createDataFrame([(n,) for n in names], "provider_name string")

    scores = spark.createDataFrame([("P", 30), ("Q", 0), ("R", 15)], "provider_name string, risk_score int")
    got = patterns.extended_risk_scores(scores, found("P"), found("P", "P"), found(), found("P", "Q"))
    assert sorted(rows(got)) == [("P", 30, 10, 10, 50), ("Q", 0, 0, 5, 5), ("R", 15, 0, 0, 15)]
