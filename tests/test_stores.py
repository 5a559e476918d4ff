"""Round trips through the fact store, the summary store and CSV exports."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from disputelens.operators import dedupe, risk, summaries
from disputelens.schema import RISK_REPORT, SUMMARIES
from disputelens.sources import csv_export, fact_store, summary_store
from disputelens.sources.tables import read_filings, read_table
from disputelens.operators import quality
from tests.conftest import data_dir
from tests.filings import filings, many, row


def fresh():
    return tempfile.mkdtemp(prefix="disputelens-store-")


def test_csv_round_trip_quotes_and_keeps_text(spark):
    schema = SUMMARIES["state_providers"]
    # Made-up names that need quoting or keep outer spaces.
    rows = [("TX", 'A "B", C', 3), ("TX", "  padded  ", 2), ("TX", None, 1),
            ("TX", "line\nbreak", 4)]
    path = fresh() + "/TX_providers"
    csv_export.write_csv(spark.createDataFrame(rows, schema).orderBy(F.desc("total_disputes")), path)
    back = csv_export.read_csv(spark, path, schema)
    assert sorted(back.collect(), key=lambda r: r.total_disputes) == sorted(
        spark.createDataFrame(rows, schema).collect(), key=lambda r: r.total_disputes)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert '"A ""B"", C"' in text and "TX,,1" in text


def test_empty_report_writes_header_only(spark):
    path = fresh() + "/flags"
    empty = spark.createDataFrame([], RISK_REPORT)
    csv_export.write_csv(empty.orderBy(*risk.report_order()), path, risk.REPORT_HEADINGS)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert text.strip() == "ENTITY,DISPUTES,WIN RATE,THREAT LEVEL,INDICATORS"
    assert csv_export.read_csv(spark, path, RISK_REPORT).count() == 0


def test_ingest_law_and_idempotence(spark):
    raw = read_filings(spark, data_dir("odd"))
    codes = read_table(spark, data_dir("odd"), "state_codes")
    root = fresh()
    for _ in range(2):
        fact_store.load_deliveries(raw, codes, root + "/d")
    stored = fact_store.read_store(spark, root + "/d")
    invalid = quality.validate_dispute_rows(raw, codes).count()
    assert stored.count() + invalid == raw.count()
    assert fact_store.read_quarantine(spark, root + "/d").count() == invalid


def test_reload_touches_only_its_quarter(spark):
    raw = read_filings(spark, data_dir("sf0.001"))
    codes = read_table(spark, data_dir("sf0.001"), "state_codes")
    root = fresh()
    store = root + "/d"
    fact_store.load_deliveries(raw.where(~F.col("source_file").contains("_supplement")), codes,
                               store)

    def files():
        out = {}
        for dirpath, _, names in os.walk(store):
            for n in names:
                if n.endswith(".parquet"):
                    p = os.path.join(dirpath, n)
                    out[p] = os.path.getmtime(p)
        return out

    before = files()
    fact_store.reload_quarter(raw, codes, store, "2024-Q2")
    after = files()
    untouched = {p: t for p, t in before.items() if "quarter=2024-Q2" not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    counts = {r.quarter: (r.rows, r.supplement_rows) for r in
              fact_store.quarter_counts(fact_store.read_store(spark, store)).collect()}
    assert counts["2024-Q2"][1] > 0
    assert all(s == 0 for q, (_, s) in counts.items() if q != "2024-Q2")


def test_publish_and_read_back(spark):
    cur = dedupe.current_disputes(read_filings(spark, data_dir("sf0.001")))
    root = fresh()
    names = summary_store.publish_summaries(cur, root)
    assert names[-1] == "summary_overview" and len(names) == 10
    back = summary_store.read_summary(spark, root, "summary_providers")
    assert sorted(back.collect(), key=str) == sorted(summaries.summary_providers(cur).collect(), key=str)
    missing = fresh()
    assert summary_store.read_summary_or_empty(spark, missing, "summary_payers").count() == 0
    with pytest.raises(RuntimeError):
        summary_store.read_summary_or_empty(spark, missing, "summary_overview")


def test_corrected_delivery_leaves_no_stale_quarantine(spark):
    raw = read_filings(spark, data_dir("odd"))
    codes = read_table(spark, data_dir("odd"), "state_codes")
    store = fresh() + "/d"
    fact_store.load_deliveries(raw, codes, store)
    q = "2024-Q1"
    assert fact_store.read_quarantine(spark, store).where(F.col("quarter") == q).count() > 0
    corrected = quality.valid_rows(raw, codes)
    fact_store.reload_quarter(corrected, codes, store, q)
    assert fact_store.read_quarantine(spark, store).where(F.col("quarter") == q).count() == 0
    assert fact_store.read_quarantine(spark, store).where(F.col("quarter") != q).count() > 0


def test_publishing_again_keeps_readers_on_complete_tables(spark, monkeypatch):
    root = fresh()
    summary_store.publish_summaries(filings(spark, many(2)), root)
    before = summary_store.read_summary(spark, root, "summary_payers")
    summary_store.publish_summaries(filings(spark, many(5)), root)
    assert before.first().total_disputes == 2  # a reader that had begun is not disturbed
    assert summary_store.read_summary(spark, root, "summary_payers").first().total_disputes == 5

    def crash(*args):
        raise RuntimeError("lost")  # made up for the test

    monkeypatch.setattr(summaries, "overview_from_counts", crash)
    with pytest.raises(RuntimeError):
        summary_store.publish_summaries(filings(spark, many(9)), root)
    assert summary_store.read_summary(spark, root, "summary_payers").first().total_disputes == 5


def test_quarters_are_written_side_by_side(spark, monkeypatch):
    """A task that had to sort its rows by quarter would hold all of them in memory."""
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def noted(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    store, quarters = fresh(), [f"{y}-Q{q}" for y in range(2015, 2025) for q in (1, 2, 3, 4)]
    rows = [r for i, q in enumerate(quarters * 3) for r in many(1, i, quarter=q, source_file="by hand")]
    before = spark.conf.get(setting)
    fact_store.load_deliveries(filings(spark, rows).coalesce(1), spark.createDataFrame([("TX",)], "code string"), store)
    assert seen == [32] and spark.conf.get(setting) == before
    stored = fact_store.read_delivered(spark, store)  # more quarters than open files
    assert {(r.quarter, r["count"]) for r in stored.groupBy("quarter").count().collect()} == {(q, 3) for q in quarters}


def test_adding_a_file_reads_only_the_quarters_it_holds(spark):
    codes, store = spark.createDataFrame([("TX",)], "code string"), fresh() + "/d"
    by_hand = {"quarter": None, "source_file": "by hand"}
    first = [row(dispute_id="D1"), row(dispute_id="D2", quarter="2024-Q2"), row(dispute_id="D3", **by_hand),
             row(dispute_id="D4", quarter=None, source_file=None)]
    fact_store.load_deliveries(filings(spark, first), codes, store)
    with open(f"{store}/quarter=2024-Q1/part-broken.parquet", "w") as f:
        f.write("broken on purpose for the test: reading this quarter fails")
    late = [row(dispute_id="D5", quarter="2024-Q2", source_file="idr_2024_q2_supplement.csv"), row(dispute_id="D6", **by_hand)]
    fact_store.add_deliveries(filings(spark, late), codes, store)
    for quarter, ids in (("2024-Q2", {"D2", "D5"}), (None, {"D4", "D6"})):
        rows = fact_store.read_delivered(spark, store).where(F.col("quarter").eqNullSafe(F.lit(quarter)))
        assert {r.dispute_id for r in rows.collect()} == ids
