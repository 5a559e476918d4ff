"""Operators on small hand-made dispute tables, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from disputelens.operators import dedupe, financial, patterns, summaries
from tests.filings import filings, many, row

T0 = dt.datetime(2024, 8, 1, 2, 0, tzinfo=dt.timezone.utc)


def test_dedupe_keeps_latest_version_and_collapses_copies(spark):
    rows = [
        row(dispute_id="A"), row(dispute_id="A"),                    # exact copy
        row(dispute_id="B", quarter="2024-Q1", idre_fee=Decimal("1.00")),
        row(dispute_id="B", quarter="2024-Q2", idre_fee=Decimal("2.00")),
        row(dispute_id="C", received_at=T0, provider_won=False),
        row(dispute_id="C", received_at=T0 + dt.timedelta(seconds=1), provider_won=True),
        row(dispute_id="D", state=None), row(dispute_id="D", state="TX"),  # null lowest
    ]
    cur = {r.dispute_id: r for r in dedupe.current_disputes(filings(spark, rows)).collect()}
    assert len(cur) == 4
    assert cur["B"].quarter == "2024-Q2" and cur["B"].idre_fee == Decimal("2.00")
    assert cur["C"].provider_won is True
    assert cur["D"].state == "TX"


def test_dedupe_is_idempotent(spark):
    rows = [row(dispute_id=f"X{i % 7}", quarter=q, payer_name=p)
            for i, (q, p) in enumerate([("2024-Q1", "P"), ("2024-Q2", None), ("2023-Q4", "Q")] * 5)]
    once = dedupe.current_disputes(filings(spark, rows))
    twice = dedupe.current_disputes(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == filings(spark, rows).select("dispute_id").distinct().count()


def test_summaries_add_up_to_the_total(spark):
    rows = (many(5, state="TX") + many(3, 100, state=None, provider_name=None)
            + many(2, 200, specialty=None, payer_name=None, provider_won=None))
    cur = filings(spark, rows)
    total = summaries.summary_overview(cur).collect()[0].total_disputes
    for build in (summaries.summary_providers, summaries.summary_states,
                  summaries.summary_specialties, summaries.summary_payers,
                  summaries.summary_quarterly):
        assert build(cur).agg(F.sum("total_disputes")).collect()[0][0] == total


def test_top_values_ignore_nulls_and_break_ties_low(spark):
    rows = (many(2, 0, specialty="Zeta") + many(2, 10, specialty="Alpha")
            + many(3, 20, specialty=None))
    p = summaries.summary_providers(filings(spark, rows)).collect()[0]
    assert p.top_specialty == "Alpha"
    only_null = summaries.summary_providers(filings(spark, many(2, specialty=None))).collect()[0]
    assert only_null.top_specialty is None


def test_undecided_only_gives_null_rate(spark):
    cur = filings(spark, many(3, provider_won=None))
    assert summaries.summary_overview(cur).collect()[0].provider_win_rate is None
    assert summaries.summary_providers(cur).collect()[0].win_rate is None


def test_overview_on_empty_input_is_one_row(spark):
    out = summaries.summary_overview(filings(spark, [])).collect()
    assert len(out) == 1 and out[0].total_disputes == 0 and out[0].total_idre_fees is None


def test_extreme_pricing_is_strict(spark):
    rows = (many(1, 0, provider_name="at 500", qpa=Decimal("100"), provider_offer=Decimal("500"))
            + many(1, 10, provider_name="at 501", qpa=Decimal("100"),
                   provider_offer=Decimal("501"))
            + many(1, 20, provider_name="no price", qpa=Decimal("0"),
                   provider_offer=Decimal("900")))
    got = {r.provider_name: r.offer_pct_of_qpa
           for r in patterns.extreme_pricing(filings(spark, rows)).collect()}
    assert got == {"at 501": 501.0}


def test_volume_spikes_use_the_previous_calendar_quarter(spark):
    rows = (many(10, 0, provider_name="x30", quarter="2023-Q4")
            + many(30, 100, provider_name="x30", quarter="2024-Q1")
            + many(10, 200, provider_name="x31", quarter="2023-Q4")
            + many(31, 300, provider_name="x31", quarter="2024-Q1")
            + many(10, 400, provider_name="gap", quarter="2023-Q2")
            + many(100, 500, provider_name="gap", quarter="2023-Q4"))
    got = [(r.provider_name, r.quarter, r.prev_disputes, r.growth_pct)
           for r in patterns.volume_spikes(filings(spark, rows)).collect()]
    assert got == [("x31", "2024-Q1", 10, 210.0)]


def test_geographic_expansion_counts_new_states_after_the_first_quarter(spark):
    states = ["AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA"]
    rows = many(1, 0, provider_name="five", quarter="2023-Q1", state="TX")
    rows += [row(dispute_id=f"F{i}", provider_name="five", quarter="2023-Q2", state=s)
             for i, s in enumerate(states[:5])]
    rows += many(1, 100, provider_name="six", quarter="2023-Q1", state="TX")
    rows += [row(dispute_id=f"S{i}", provider_name="six", quarter="2023-Q2", state=s)
             for i, s in enumerate(states[:6])]
    rows += [row(dispute_id=f"T{i}", provider_name="first", quarter="2023-Q1", state=s)
             for i, s in enumerate(states)]
    got = [(r.provider_name, r.quarter, r.new_states)
           for r in patterns.geographic_expansion(filings(spark, rows)).collect()]
    assert got == [("six", "2023-Q2", 6)]


def test_payer_targeting_is_strictly_over_half(spark):
    rows = (many(5, 0, provider_name="half", payer_name="P1")
            + many(5, 10, provider_name="half", payer_name="P2")
            + many(6, 20, provider_name="six", payer_name="P1")
            + many(4, 30, provider_name="six", payer_name=None))
    got = [(r.provider_name, r.payer_name, r.disputes, r.provider_disputes, r.share_pct)
           for r in patterns.payer_targeting(filings(spark, rows)).collect()]
    assert got == [("six", "P1", 6, 10, 60.0)]


def test_quarter_gaps(spark):
    rows = (many(1, 0, provider_name="a", quarter="2023-Q1")
            + many(1, 1, provider_name="a", quarter="2023-Q3")
            + many(1, 2, provider_name="b", quarter="2023-Q2")
            + many(1, 3, provider_name=None, quarter="2023-Q4"))
    got = sorted((r.provider_name, r.quarter)
                 for r in patterns.provider_quarter_gaps(filings(spark, rows)).collect())
    assert got == [("a", "2023-Q2"), ("a", "2023-Q4"), ("b", "2023-Q1"), ("b", "2023-Q3"),
                   ("b", "2023-Q4")]


def test_fee_running_total_ends_at_overview_total(spark):
    rows = (many(2, 0, quarter="2023-Q1", idre_fee=Decimal("10.10"))
            + many(2, 10, quarter="2023-Q2", idre_fee=None)
            + many(1, 20, quarter="2023-Q3", idre_fee=Decimal("0.05")))
    cur = filings(spark, rows)
    fees = sorted(financial.fee_tracking(cur).collect(), key=lambda r: r.quarter)
    assert [r.running_total_fees for r in fees] == [Decimal("20.20"), Decimal("20.20"),
                                                   Decimal("20.25")]
    assert fees[1].total_fees is None and fees[1].fee_disputes == 0
    assert summaries.summary_overview(cur).collect()[0].total_idre_fees == Decimal("20.25")


def test_exposure_levels_add_up_and_keep_null_specialty_apart(spark):
    rows = (many(3, 0, payer_name="P", specialty=None)
            + many(2, 10, payer_name="P", specialty="S", provider_won=False))
    out = financial.payer_exposure(filings(spark, rows)).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.level, []).append(r)
    assert {k: sum(r.disputes for r in v) for k, v in by_level.items()} == {
        "payer": 5, "payer_specialty": 5, "payer_state": 5, "payer_specialty_state": 5}
    ps = {r.specialty: (r.disputes, r.loss_rate) for r in by_level["payer_specialty"]}
    assert ps == {None: (3, 100.0), "S": (2, 0.0)}
    assert by_level["payer"][0].specialty is None and by_level["payer"][0].state is None


def test_dossier_nests_views_consistently(spark):
    from disputelens.operators import investigate, risk
    rows = (many(4, 0, provider_name="a", quarter="2023-Q1", state="TX", payer_name="P1")
            + many(2, 10, provider_name="a", quarter="2023-Q3", state="FL", payer_name=None)
            + many(3, 20, provider_name=None, quarter="2023-Q2", state=None))
    cur = filings(spark, rows)
    provs = summaries.summary_providers(cur)
    out = {r.provider_name: r for r in
           investigate.provider_dossier(cur, provs, risk.risk_scores(provs)).collect()}
    assert set(out) == {"a", None}
    a = out["a"]
    assert a.total_disputes == 6 and a.risk_score == 10  # every decided dispute won
    assert [t.quarter for t in a.timeline] == ["2023-Q1", "2023-Q3"]
    assert sum(f.disputes for f in a.footprint) == 6
    assert {(m.payer_name, m.disputes) for m in a.payer_mix} == {("P1", 4), (None, 2)}
    assert out[None].footprint[0].state is None


def test_dedupe_of_a_hot_dispute_across_partitions(spark):
    hot = [row(dispute_id="HOT")] * 3000 + [row(dispute_id="HOT", quarter="2024-Q3")] * 2000
    rest = many(500, 0)
    df = filings(spark, hot + rest).repartition(16)
    cur = {r.dispute_id: r for r in dedupe.current_disputes(df).collect()}
    assert len(cur) == 501 and cur["HOT"].quarter == "2024-Q3"
