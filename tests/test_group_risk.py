"""Groups of related names are scored as one filer."""

from disputelens.operators import entity_groups, risk, summaries
from disputelens.plans import jobs
from tests.conftest import data_dir
from tests.filings import filings, many


def test_volume_split_across_names_is_found(spark):
    # Made-up filers: two names share a number and stay small alone; a third is on its own.
    rows = (many(6, provider_name="Alpha Care", state="TX", is_batched=True)
            + many(6, 10, provider_name="Alpha Clinic", state="OK", is_batched=True)
            + many(3, 20, provider_name="Beta", provider_npi="1000000002", is_batched=False))
    rules = risk.RiskRules(extreme_volume=100, high_volume=10, win_rate=100.0)
    cur = filings(spark, rows)
    counts = summaries.dispute_counts(cur, "provider_name", "state")
    got = {r.group_id: r.asDict() for r in entity_groups.group_risk_scores(
        counts, entity_groups.related_entity_groups(cur), rules).collect()}
    assert got["Alpha Care"] == {
        "group_id": "Alpha Care", "group_names": 2, "total_disputes": 12, "win_rate": 100.0,
        "batch_rate": 100.0, "states_count": 2, "risk_score": 35,
        "indicators": got["Alpha Care"]["indicators"], "flagged": True, "top_name_score": 20,
        "hidden": True}
    assert "HIGH VOLUME" in got["Alpha Care"]["indicators"]
    assert (got["Beta"]["risk_score"], got["Beta"]["hidden"]) == (0, False)


def test_single_names_keep_their_own_score(spark):
    d = data_dir("odd")
    got = jobs.group_risk_scores(spark, d).collect()
    alone = {r.provider_name: r for r in jobs.risk_scores(spark, d).collect()}
    for r in got:
        if r.group_names == 1:
            own = alone[r.group_id]
            assert (r.risk_score, r.indicators, r.flagged) == (
                own.risk_score, own.indicators, own.flagged) and not r.hidden
    named = jobs.current(spark, d).where("provider_name is not null").count()
    assert sum(r.total_disputes for r in got) == named
