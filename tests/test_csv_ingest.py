"""CSV deliveries with reordered columns and a malformed amount."""

import os
import tempfile
from decimal import Decimal

from disputelens.sources import csv_ingest


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_columns_by_name_quarter_from_file_and_bad_amount(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up deliveries: the second file orders its columns differently and
    # carries an amount that is not a number.
    first = write(folder, "idr_2023_q1.csv",
                  "dispute_id,provider_name,qpa,provider_won,received_at\n"
                  'DSP-1,"A ""B"", C",100.50,true,2023-08-30T02:00:01.179190Z\n')
    second = write(folder, "idr_2023_q2.csv",
                   "qpa,received_at,dispute_id,provider_won,provider_name\n"
                   "12x,2023-11-28T02:00:00Z,DSP-2,,  padded \n")
    out = {r.dispute_id: r for r in
           csv_ingest.read_dispute_csvs(spark, [(first, None), (second, None)]).collect()}
    assert out["DSP-1"].quarter == "2023-Q1" and out["DSP-2"].quarter == "2023-Q2"
    assert out["DSP-1"].source_file == "idr_2023_q1.csv"
    assert out["DSP-1"].provider_name == 'A "B", C' and out["DSP-1"].qpa == Decimal("100.50")
    assert out["DSP-1"].received_at.microsecond == 179190
    assert out["DSP-2"].qpa is None and out["DSP-2"].provider_won is None
    assert out["DSP-2"].provider_name == "  padded "
    assert out["DSP-2"].state is None


def test_unreadable_text_is_set_aside_and_nothing_is_lost(spark, tmp_path):
    """The delivered lines are made up; three of them are broken on purpose."""
    from disputelens.sources import csv_ingest, fact_store

    codes = spark.createDataFrame([("TX", "Texas", "South", False)],
                                  "code string, state_name string, region string, is_territory boolean")

    def deliver(name, *lines):
        (tmp_path / name).write_text("dispute_id,provider_name,state,qpa,provider_won\n" + "\n".join(lines) + "\n")
        return csv_ingest.read_dispute_csvs(spark, [(str(tmp_path / name), None)])

    store = str(tmp_path / "store")
    fact_store.load_deliveries(deliver("idr_2024_q1.csv", "D1,Care,TX,10.00,true", "D2,Care,TX,12x,true",
                                       "D3,Care, Inc,TX,1.00,true", "D4,Care,TX,5.00,yes!"), codes, store)
    for _ in range(2):  # a supplement arrives alone, then again
        fact_store.add_deliveries(deliver("idr_2024_q1_supplement.csv", "D5,Care,TX,7.00,false"), codes, store)
    assert {r.dispute_id for r in fact_store.read_store(spark, store).collect()} == {"D1", "D5"}
    aside = {r.dispute_id: r for r in fact_store.read_quarantine(spark, store).collect()}
    assert set(aside) == {"D2", "D3", "D4"} and all("unreadable" in r.reasons for r in aside.values())
    assert [(u.column, u.value) for u in aside["D2"].unread] == [("qpa", "12x")]
    assert aside["D3"].unread[0].value == "D3,Care, Inc,TX,1.00,true"
    assert fact_store.read_store(spark, store).count() == 2


def test_folder_of_differently_ordered_files(spark, tmp_path):
    """The delivered lines are made up; the text file isn't a delivery."""
    (tmp_path / "idr_2024_q1.csv").write_text("dispute_id,state\nD1,TX\nD2,\n")
    (tmp_path / "idr_2024_q2.csv").write_text("state,dispute_id\nFL,D3\n")
    (tmp_path / "readme.txt").write_text("dispute_id,state\nD9,TX\n")
    for multi_line in (True, False):
        out = csv_ingest.read_dispute_folder(spark, str(tmp_path), multi_line=multi_line)
        assert sorted((r.dispute_id, r.state, r.quarter) for r in out.collect()) == [
            ("D1", "TX", "2024-Q1"), ("D2", None, "2024-Q1"), ("D3", "FL", "2024-Q2")]
