"""Versions, registry matches, filter figures, lasting rises and contract priorities, worked out by hand on made-up disputes."""

from decimal import Decimal

from disputelens.operators import dedupe, filters, financial, history, lasting_rises, patterns, registry_match
from tests.filings import QUARTER_FILE, filings, many, row


def test_versions_of_a_dispute(spark):
    rows = [row(dispute_id="D1", quarter="2023-Q1", provider_won=None), row(dispute_id="D1", quarter="2023-Q2"),
            row(dispute_id="D1", quarter="2023-Q3"), row(dispute_id="D1", quarter="2023-Q4", provider_won=None, idre_fee=None),
            row(dispute_id="D2", quarter="2023-Q1")]
    df = filings(spark, rows + [rows[0]] * 50)
    got = [(r.dispute_id, r.quarter, r.version, r.changed_columns, r.is_current) for r in history.dispute_history(df).collect()]
    assert sorted(got) == [("D1", "2023-Q1", 1, [], False), ("D1", "2023-Q2", 2, ["provider_won"], False),
                           ("D1", "2023-Q4", 3, ["provider_won", "idre_fee"], True), ("D2", "2023-Q1", 1, [], True)]
    assert history.dispute_history(df.limit(0)).count() == 0


def test_registered_numbers_by_number_then_name(spark):
    registry = spark.createDataFrame([("1000000001", "Alpha Care"), ("1000000002", "Été  Clinic"), ("1000000003", "Twin"),
                                      ("1000000004", "TWIN")], "npi string, provider_name string")
    cases = {"D1": ("1000000001", "Twin", "1000000001", "number"), "D2": ("N/A", "  ÉTÉ clinic ", "1000000002", "name"),
             "D3": (None, "twin", None, "ambiguous"), "D4": ("9999999999", "Ete Clinic", None, "none"), "D5": (None, None, None, "none")}
    df = filings(spark, [row(dispute_id=d, provider_npi=c[0], provider_name=c[1]) for d, c in cases.items()])
    got = {r.dispute_id: (r.registered_npi, r.matched_by) for r in registry_match.match_registered(df, registry).collect()}
    assert got == {d: c[2:] for d, c in cases.items()}


def test_figures_for_any_filter(spark):
    rows = [r for i in range(3_000) for r in many(1, i, provider_name=f"P{i % 1_500}", state="TX" if i % 2 else "FL",
                                                  quarter=["2024-Q1", "2024-Q2", "2024-Q3"][i % 3])]
    rows += [row(dispute_id="none", provider_name=None, state=None, quarter="2024-Q4", qpa=Decimal(0))]
    df = filings(spark, rows)
    sketches = filters.reach_sketches(df)
    for quarters in (["2024-Q1"], ["2024-Q1", "2024-Q2"], None, ["2024-Q4"], ["2020-Q1"]):
        passing = [r for r in rows if quarters is None or r[1] in quarters]
        got = filters.provider_reach(sketches, quarters=quarters).first()
        exact = len({r[5] for r in passing} - {None})
        assert got.disputes == len(passing) and abs(got.providers_est - exact) <= 0.05 * exact
    settings = filters.every_provider_reach(sketches).where("specialty IS NULL AND payer_name IS NULL").collect()
    assert {(r.quarter, r.state): r.disputes for r in settings} == {
        (None, None): 3_001, (None, "TX"): 1_500, (None, "FL"): 1_500, ("2024-Q4", None): 1,
        **{(f"2024-Q{q}", s): n for q in (1, 2, 3) for s, n in ((None, 1_000), ("TX", 500), ("FL", 500))}}
    cube = filters.filter_cube(df).groupBy().sum("disputes", "priced_qpa", "total_fees").first()
    assert tuple(cube) == (3_001, Decimal("300000.00"), Decimal("1500500.00"))


def test_slow_rises_are_found_where_no_quarter_jumps(spark):
    volumes = {"Slow": [1, 1, 2, 2, 4, 5, 7, 9], "Brief": [1, 1, 1, 9, 1, 1, 1, 1], "Even": [5] * 8, "New": [0, 0, 0, 0, 5, 5, 5, 5],
               "Step": [1, 1, 1, 1, 1, 1, 4, 4]}
    rows = [r for p, counts in volumes.items() for i, (q, n) in enumerate(zip(QUARTER_FILE, counts))
            for r in many(n, 1_000 * (i + 10 * len(p)) + 100_000 * ord(p[0]), quarter=q, provider_name=p)]
    df = filings(spark, rows)
    got = {r.provider_name: tuple(r)[1:] for r in lasting_rises.lasting_volume_rises(df).collect()}
    assert got == {"Slow": ("2024-Q3", 2.5, 8.0), "Step": ("2024-Q3", 1.0, 4.0)}
    assert "Slow" not in {r.provider_name for r in patterns.volume_spikes(df, 200).collect()}
    assert lasting_rises.lasting_volume_rises(df.where("quarter < '2023-Q4'")).count() == 0


def test_providers_that_cost_an_insurer_most_come_first(spark):
    rows = many(2, 0, provider_name="Dear") + many(1, 10, provider_name="Cheap", payer_offer=Decimal(149))
    rows += many(3, 20, provider_name="Lost", provider_won=False) + many(1, 30, provider_name="Unpriced", payer_offer=None)
    got = financial.network_contract_priorities(dedupe.current_disputes(filings(spark, rows + many(1, 40, provider_name=None))))
    assert [(r.provider_name, r.disputes, r.lost_disputes, r.extra_cost) for r in got.orderBy("priority").collect()] == [
        ("Dear", 2, 2, Decimal(80)), ("Cheap", 1, 1, Decimal(1)), ("Unpriced", 1, 1, Decimal(0)), ("Lost", 3, 0, Decimal(0))]
