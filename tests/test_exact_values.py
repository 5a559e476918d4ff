"""Values worked out by hand where rounding or empty text decides."""

from decimal import Decimal

from pyspark.sql import functions as F

from disputelens.functions import measures
from disputelens.operators import patterns
from disputelens.sources import csv_export


def test_half_way_percentages_round_up(spark):
    rows = [(1, "8.04", "80.00", 10.1), (2, "-8.04", "80.00", -10.1), (3, "8.03", "80.00", 10.0), (4, "1.00", None, None)]
    df = spark.createDataFrame([(i, Decimal(a), b and Decimal(b), w) for i, a, b, w in rows],
                               "i int, a decimal(18,2), b decimal(18,2), want double")
    got = df.select(measures.money_pct(F.col("a"), F.col("b")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_growth_at_the_limit_is_no_spike(spark):
    counts = spark.createDataFrame([("P", "2024-Q1", 100), ("P", "2024-Q2", 115), ("Q", "2024-Q1", 100), ("Q", "2024-Q2", 116)],
                                   "provider_name string, quarter string, n bigint")
    assert [r.provider_name for r in patterns.spikes_from_counts(counts, pct=15).collect()] == ["Q"]


def test_a_label_that_names_no_quarter_has_no_growth(spark):
    counts = spark.createDataFrame([("P", "2024Q1", 5), ("P", "2024-Q1", 4), ("P", "2024-Q2", 6)],
                                   "provider_name string, quarter string, n bigint")
    assert {r.quarter: r.prev for r in patterns.provider_quarter_counts(counts).collect()} == {
        "2024Q1": None, "2024-Q1": None, "2024-Q2": 4}


def test_empty_text_survives_an_export(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), ("a", 3)], "name string, n int")
    csv_export.write_csv(df.orderBy("n"), str(tmp_path / "out"))
    assert {r.n: r.name for r in csv_export.read_csv(spark, str(tmp_path / "out"), df.schema).collect()} == {1: "", 2: None, 3: "a"}
