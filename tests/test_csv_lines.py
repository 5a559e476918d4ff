"""Delivered CSV lines and values, checked by hand. All lines are made up; many are broken on purpose."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from disputelens.functions.delivered_text import csv_fields
from disputelens.sources import csv_ingest, csv_lines, fact_store
from tests.filings import filings, row

FIELDS = [
    ("", [""]), ("a,b", ["a", "b"]), (",", ["", ""]), ('"a, b",c', ["a, b", "c"]), ('"say ""hi""",', ['say "hi"', ""]),
    ('"",x', ["", "x"]), (r"a\,b", ["a\\", "b"]), (" a , b ", [" a ", " b "]), ('"""x"""', ['"x"']),
    ('a,"open, to the end', ["a", '"open, to the end']), ("x" * 30_000 + ',"' + '""' * 5_000 + '"', ["x" * 30_000, '"' * 5_000]),
]


def test_fields(spark):
    df = spark.createDataFrame([(line,) for line, _ in FIELDS], "line string").coalesce(1)
    assert [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()] == [f for _, f in FIELDS]


def test_lines_keep_every_value_or_name_the_fault(spark):
    header = "qpa,dispute_id,service_note,provider_won,initiated_on,provider_name"
    lines = {
        '10.5,D1,x,true,2025-02-28," A ""B"", C "': [], "-3,D2,,,,": [], "10.555,D3,,,,": ["qpa"], "1e3,D4,,,,": ["qpa"],
        "1.,,,yes,2025-02-30,": ["dispute_id", "initiated_on", "provider_won", "qpa"], "1,D5,,TRUE,2025-2-3,": ["initiated_on", "provider_won"],
        "1,D6,,true,,Care, Inc": ["field_count"], "1,D7": ["field_count"], "": ["field_count"], "12345678901234567890,D8,,,,": ["qpa"],
    }
    received = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("idr_2025_q1_supplement.csv", received, header, line) for line in lines],
                               "source_file string, received_at timestamp, header string, line string")
    got = {r.line: r for r in csv_lines.read_lines(df).collect()}
    assert {line: r.faults for line, r in got.items()} == lines
    first = got['10.5,D1,x,true,2025-02-28," A ""B"", C "']
    assert (first.dispute_id, first.qpa, first.provider_won, first.initiated_on, first.provider_name, first.state, first.quarter) == (
        "D1", Decimal("10.50"), True, dt.date(2025, 2, 28), ' A "B", C ', None, "2025-Q1")
    assert csv_lines.unreadable_lines(df).count() == 8


def test_inexact_values_are_unread_not_changed(spark, tmp_path):
    (tmp_path / "idr_2024_q1.csv").write_text(
        "dispute_id,qpa,provider_won,initiated_on,received_at\nD1,12.345,yes,2024-1-5,2024\nD2,1e3,1,2024-01-05,2024-02-01T00:00:00Z\n"
        "D3,12.30,true,2024-01-05,2024-02-01 00:00:00.5\n")
    got = {r.dispute_id: {u.column: u.value for u in r.unread} for r in csv_ingest.read_dispute_folder(spark, str(tmp_path)).collect()}
    assert got == {"D1": {"qpa": "12.345", "provider_won": "yes", "initiated_on": "2024-1-5", "received_at": "2024"},
                   "D2": {"qpa": "1e3", "provider_won": "1"}, "D3": {}}


def test_adding_rows_without_a_quarter_keeps_the_stored_ones(spark, tmp_path):
    codes = spark.createDataFrame([("TX",)], "code string")
    store = str(tmp_path / "store")
    for name in ("a.csv", "b.csv"):
        delivered = filings(spark, [row(dispute_id=name, source_file=name, quarter=None)])
        (fact_store.add_deliveries if name == "b.csv" else fact_store.load_deliveries)(delivered, codes, store)
    assert {r.dispute_id for r in fact_store.read_quarantine(spark, store).collect()} == {"a.csv", "b.csv"}
