"""Investigation and quality reports on a few made-up disputes, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from disputelens.operators import investigate, quality
from tests.filings import filings, many, row


@pytest.fixture(scope="module")
def current(spark):
    """Alpha Care wins 2 disputes, then loses 3; Beta Care wins 5 at half the price."""
    return filings(spark, [
        *many(2, 0, quarter="2024-Q1"), *many(3, 10, quarter="2024-Q2", provider_won=False),
        *many(5, 20, quarter="2024-Q2", provider_name="Beta Care", provider_npi="1000000002",
              qpa=Decimal("200.00"), provider_offer=Decimal("100.00"))])


def test_timeline_growth(current):
    got = {(r.provider_name, r.quarter): (r.disputes, r.win_rate, r.growth_pct)
           for r in investigate.provider_timeline(current).collect()}
    assert got == {("Alpha Care", "2024-Q1"): (2, 100.0, None), ("Alpha Care", "2024-Q2"): (3, 0.0, 50.0),
                   ("Beta Care", "2024-Q2"): (5, 100.0, None)}


def test_industry_benchmark(current):
    alpha = investigate.industry_benchmark(current, "Alpha Care").first()
    assert (alpha.win_rate, alpha.all_win_rate) == (40.0, 70.0)
    assert (alpha.offer_pct, alpha.all_offer_pct) == (150.0, 83.3)  # 750 / 500 and 1,250 / 1,500


def test_total_fees(current):
    fees = {r.provider_name: r.total_fees for r in investigate.provider_financials(current).collect()}
    assert fees == {"Alpha Care": Decimal("2500.00"), "Beta Care": Decimal("2500.00")}


def test_late_filings(spark):
    first = dt.datetime(2024, 8, 1, 2, 0, tzinfo=dt.timezone.utc)
    days = [0, 30, 31, 45]  # exactly 30 days isn't late
    rows = [row(dispute_id=f"D{d}", received_at=first + dt.timedelta(days=d)) for d in days]
    got = quality.late_filings(filings(spark, [*rows, rows[-1]])).first()
    assert (got.rows, got.late_rows, got.late_disputes, got.max_delay_days) == (5, 3, 2, 45)


def test_unregistered_numbers(spark, current):
    registry = spark.createDataFrame([("1000000002", dt.date(2024, 1, 14))], "npi string, deactivated_on date")
    got = {r.provider_npi: (r.status, r.disputes) for r in quality.unregistered_npi_filings(current, registry).collect()}
    assert got == {"1000000001": ("unregistered", 5), "1000000002": ("deactivated", 5)}
