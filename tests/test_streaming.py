"""Streaming jobs: the end state equals the batch result whatever the arrivals,
a restart resumes from the checkpoint, and an idle run changes nothing."""

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from disputelens.operators import dedupe, summaries
from disputelens.schema import FILING_COLUMNS, SUMMARIES
from disputelens.sources.tables import read_filings
from disputelens.streaming import incremental, quarter_volume, refresh, versions
from tests.conftest import data_dir
from tests.filings import filings, many, row

LATE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def deliver(raw, inbox, keys):
    """Write the rows of each arrival key (oldest first) as one new file in the inbox."""
    for k in keys:
        raw.where(F.col("_arrival") == k).select(*FILING_COLUMNS).coalesce(1) \
            .write.mode("append").parquet(inbox)


def arrivals(spark, dataset):
    raw = read_filings(spark, data_dir(dataset)).withColumn(
        "_arrival", F.date_format("received_at", "yyyy")).cache()
    keys = [r[0] for r in raw.select("_arrival").distinct().orderBy("_arrival").collect()]
    return raw, keys


def rows(df):
    return sorted(df.collect(), key=str)


def test_quarter_volume_survives_restart_and_late_rows(spark):
    raw, keys = arrivals(spark, "odd")
    root = tempfile.mkdtemp(prefix="stream-")
    inbox, ckpt = root + "/inbox", root + "/ckpt"
    deliver(raw, inbox, keys[:1])
    quarter_volume.stream_quarter_volume(spark, inbox, root + "/out", ckpt)
    deliver(raw, inbox, keys[1:])
    quarter_volume.stream_quarter_volume(spark, inbox, root + "/out", ckpt)
    want = rows(summaries.summary_quarterly(dedupe.current_disputes(raw.drop("_arrival"))))
    assert rows(quarter_volume.quarter_volume(spark, root + "/out")) == want
    quarter_volume.stream_quarter_volume(spark, inbox, root + "/out", ckpt)
    assert rows(quarter_volume.quarter_volume(spark, root + "/out")) == want


def test_refresh_republishes_current_summaries(spark):
    raw, keys = arrivals(spark, "sf0.001")
    root = tempfile.mkdtemp(prefix="refresh-")
    inbox, ckpt = root + "/inbox", root + "/ckpt"
    deliver(raw, inbox, keys[:2])
    refresh.refresh_summaries(spark, inbox, root + "/out", ckpt)
    deliver(raw, inbox, keys[2:])
    refresh.refresh_summaries(spark, inbox, root + "/out", ckpt,
                              max_files_per_trigger=1)
    cur = dedupe.current_disputes(raw.drop("_arrival"))
    for name in ("summary_providers", "summary_states", "summary_specialties", "summary_payers",
                 "summary_quarterly", "state_providers", "state_specialties", "state_payers",
                 "state_quarterly"):
        build = getattr(summaries, name)
        assert rows(refresh.read_published(spark, root + "/out", name)) == rows(build(cur)), name
    overview = refresh.read_published(spark, root + "/out", "summary_overview").drop("last_updated")
    assert rows(overview) == rows(summaries.summary_overview(cur).drop("last_updated"))


def test_published_tables_read_counts_of_their_own_side(spark, monkeypatch):
    """Fees are unknown, a state is missing, and the only dispute of one group moves to another."""
    root, given, build = tempfile.mkdtemp(prefix="sides-"), [], summaries.tables_from_base

    def noted(base, as_of, by_payer):
        given.append((base, by_payer))
        return build(base, as_of, by_payer)

    monkeypatch.setattr(summaries, "tables_from_base", noted)
    first = [*many(6), *many(3, 6, state=None, idre_fee=None), *many(2, 9, payer_name="Payer B", quarter="2024-Q2"),
             row(dispute_id="moves", provider_name="Beta Care", received_at=LATE)]
    moved = [row(dispute_id="moves", quarter="2024-Q3"), *many(2, 20, provider_name=None)]
    for rows_now in (first, moved):
        filings(spark, rows_now).write.mode("append").parquet(root + "/inbox")
        refresh.refresh_summaries(spark, root + "/inbox", root + "/out", root + "/ckpt")
    cur = dedupe.current_disputes(filings(spark, first + moved))
    by_provider, by_payer = given[-1]
    assert by_provider.count() == cur.select(*summaries.PROVIDER_GRAIN).distinct().count() == 3
    assert by_payer.count() == cur.select(*summaries.PAYER_GRAIN).distinct().count() == 4
    for name in SUMMARIES:
        assert rows(refresh.read_published(spark, root + "/out", name)) == rows(getattr(summaries, name)(cur)), name


def files(root):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(root).rglob("*.parquet")}


def test_replayed_batch_after_a_crash_counts_once(spark, monkeypatch):
    raw, keys = arrivals(spark, "sf0.001")
    root = tempfile.mkdtemp(prefix="replay-")
    handle = incremental.batch_handler(root, ("quarter",))
    batches = [raw.where(F.col("_arrival") == k).select(*FILING_COLUMNS) for k in keys]
    handle(batches[0], 0)

    def crash(*args):
        raise RuntimeError("executor lost")  # made up for the test

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(versions, "commit", crash)  # batch 1 fails after its counts are written
        handle(batches[1], 1)
    for i, b in enumerate(batches[1:], start=1):
        handle(b, i)          # batch 1 is replayed, later batches run once
    want = rows(summaries.summary_quarterly(dedupe.current_disputes(raw.drop("_arrival"))))
    assert rows(quarter_volume.quarter_volume(spark, root)) == want
    before = files(root)
    handle(batches[-1], len(batches) - 1)
    assert files(root) == before  # a committed batch changes nothing


def test_a_small_batch_leaves_earlier_files_alone(spark):
    raw, _ = arrivals(spark, "sf0.001")
    raw = raw.select(*FILING_COLUMNS)
    root = tempfile.mkdtemp(prefix="append-")
    handle = incremental.batch_handler(root, ("quarter",))
    handle(raw, 0)
    before = files(root)
    moved = dedupe.current_disputes(raw).orderBy("dispute_id").limit(20).withColumn("quarter", F.lit("2099-Q1"))
    handle(moved, 1)
    after = files(root)
    assert {p: after.get(p) for p in before} == before
    want = rows(summaries.summary_quarterly(dedupe.current_disputes(raw.unionByName(moved))))
    assert rows(quarter_volume.quarter_volume(spark, root)) == want


def test_an_arrival_is_compared_with_earlier_versions_once(spark, monkeypatch):
    """Repeats within an arrival, a late row of an earlier quarter and a missing number count as in one load."""
    root, joined, latest = tempfile.mkdtemp(prefix="once-"), [], incremental.latest_versions
    monkeypatch.setattr(incremental, "latest_versions", lambda rows: joined.append(rows) or latest(rows))
    first = [row(dispute_id="D1", quarter="2024-Q2"), row(dispute_id="D2"), row(dispute_id=None), *many(3)]
    second = [row(dispute_id="D1", state="FL"), *[row(dispute_id="D2", quarter="2024-Q3")] * 3,
              row(dispute_id=None, quarter="2024-Q4"), row(dispute_id="D4", provider_won=None)]
    for i, arrived in enumerate((first, second)):
        filings(spark, arrived).write.parquet(f"{root}/inbox/{i}")
        incremental.batch_handler(root, ("quarter",))(spark.read.parquet(f"{root}/inbox/{i}"), i)
    want = rows(summaries.summary_quarterly(dedupe.current_disputes(filings(spark, first + second))))
    assert rows(quarter_volume.quarter_volume(spark, root)) == want
    stored = spark.read.parquet(f"{incremental.versions_log(root)}/batch=1")
    assert {(r.dispute_id, r.quarter) for r in stored.collect()} == {
        ("D1", "2024-Q2"), ("D2", "2024-Q3"), (None, "2024-Q4"), ("D4", "2024-Q1")}
    joined[0].collect()
    assert "ReusedExchange" in joined[0]._jdf.queryExecution().executedPlan().toString()
