"""Filtering before deduplication gives the same records as after it."""

from pyspark.sql import functions as F

from disputelens.operators import dedupe
from tests.filings import filings, row


def test_only_records_that_are_current_pass(spark):
    rows = [row(dispute_id="moved", quarter="2024-Q1", state="TX"), row(dispute_id="moved", quarter="2024-Q2", state="FL"),
            row(dispute_id="came", quarter="2024-Q1", state="FL"), row(dispute_id="came", quarter="2024-Q2", state="TX"),
            row(dispute_id="stays", state="TX"), row(dispute_id="unknown", state=None), row(dispute_id=None, state="TX")]
    df = filings(spark, rows)
    for condition in (F.col("state") == "TX", F.col("state").isin("TX", "FL"), F.lit(True), F.lit(False)):
        want = dedupe.current_disputes(df).where(condition).collect()
        assert sorted(map(str, dedupe.current_disputes_where(df, condition).collect())) == sorted(map(str, want))
