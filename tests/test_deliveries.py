"""Taking delivered CSV files into the store. All deliveries are made up; one line is broken on purpose."""

import pytest

from disputelens.sources import deliveries, fact_store, summary_store
from tests.filings import filings, row

LATE = "state,dispute_id,provider_won,payer_name,note\nTX,D1,false,Payer A,late\nTX,D4,true,Payer A,\nTX,D5,maybe,Payer A,\n"
NEXT = "dispute_id,state,provider_won\nD1,TX,true\nD6,TX,\nD6,TX,\n"


@pytest.fixture
def codes(spark):
    return spark.createDataFrame([("TX",)], "code string")


def start(spark, codes, root):
    first = [row(dispute_id=d, quarter="2024-Q4", source_file="idr_2024_q4.csv") for d in ("D1", "D2", "D3")]
    first += [row(dispute_id="D3", quarter="2025-Q1", source_file="idr_2025_q1.csv", state="XX")]  # breaks a load rule
    fact_store.load_deliveries(filings(spark, first), codes, f"{root}/store")
    (root / "inbox").mkdir()


def deliver(spark, codes, root, name, text):
    (root / "inbox" / name).write_text(text)
    found = deliveries.apply_folder(spark, f"{root}/inbox", codes, f"{root}/store", f"{root}/summaries", pattern=name)
    return {r.dispute_id: (r.change, r.quarter, r.provider_won) for r in found.collect()}


def stored(spark, root):
    return sorted((r.dispute_id, r.source_file, str(r.provider_won)) for r in fact_store.read_delivered(spark, f"{root}/store").collect())


def test_order_and_repetition_change_nothing(spark, codes, tmp_path):
    one, two = tmp_path / "one", tmp_path / "two"
    for root in (one, two):
        root.mkdir()
        start(spark, codes, root)
    assert deliver(spark, codes, one, "idr_2025_q1_supplement.csv", LATE) == {
        "D1": ("changed", "2025-Q1", False), "D4": ("new", "2025-Q1", True)}
    assert deliver(spark, codes, one, "idr_2025_q2.csv", NEXT) == {
        "D1": ("changed", "2025-Q2", True), "D6": ("new", "2025-Q2", None)}
    assert deliver(spark, codes, one, "idr_2025_q2.csv", NEXT) == {
        "D1": ("same", "2025-Q2", True), "D6": ("same", "2025-Q2", None)}
    deliver(spark, codes, two, "idr_2025_q2.csv", NEXT)
    deliver(spark, codes, two, "idr_2025_q1_supplement.csv", LATE)
    rows = stored(spark, one)
    assert rows == stored(spark, two) and len(rows) == 9
    aside = fact_store.read_quarantine(spark, f"{one}/store").where("array_contains(reasons, 'unreadable')").collect()
    assert [[(u.column, u.value) for u in r.unread] for r in aside] == [[("line", "TX,D5,maybe,Payer A,"), ("provider_won", None)]]
    overview = summary_store.read_summary(spark, f"{one}/summaries", "summary_overview").first()
    assert (overview.total_disputes, overview.quarters_covered) == (5, 3)


def test_stored_disputes_that_were_not_delivered_skip_the_join(spark):
    stored = filings(spark, [row(dispute_id=f"D{i}") for i in range(50)])
    delivered = filings(spark, [row(dispute_id="D7", source_file="idr_2024_q1_supplement.csv", state="FL"), row(dispute_id="D99")])
    found = deliveries.changes(stored, delivered)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "mark_word" in plan
    assert {(r.dispute_id, r.change) for r in found.collect()} == {("D7", "changed"), ("D99", "new")}


def test_delivered_numbers_are_gathered_once(spark, tmp_path):
    filings(spark, [row(dispute_id=d) for d in ("D1", "D2", None)]).write.parquet(f"{tmp_path}/stored")
    filings(spark, [row(dispute_id=d, state="FL") for d in ("D2", "D2", "D3", None)]).write.parquet(f"{tmp_path}/delivered")
    found = deliveries.changes(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("stored", "delivered")))
    assert {(r.dispute_id, r.change) for r in found.collect()} == {("D2", "changed"), ("D3", "new"), (None, "new")}
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
