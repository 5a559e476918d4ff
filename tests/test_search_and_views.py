"""Search, rankings and formatting on small hand-made tables with odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from disputelens.operators import ranking, search, views
from disputelens.schema import SUMMARIES

PROVIDERS = SUMMARIES["summary_providers"]


def providers(spark, rows):
    full = [(n, d, None, None, 0, None, None) for n, d in rows]
    return spark.createDataFrame(full, PROVIDERS)


def names(df, col="provider_name"):
    return sorted(r[col] for r in df.collect())


def test_wildcards_in_the_term_act_as_wildcards(spark):
    df = providers(spark, [("abc", 1), ("a_c", 1), ("A%C", 1), ("xyz", 1), (None, 1)])
    assert names(search.search_providers(df, "a_c")) == ["A%C", "a_c", "abc"]
    assert names(search.search_providers(df, "A%C")) == ["A%C", "a_c", "abc"]


def test_backslash_matches_itself(spark):
    df = providers(spark, [("back\\slash care", 1), ("backslash care", 1)])
    assert names(search.search_providers(df, "k\\s")) == ["back\\slash care"]
    assert names(search.search_providers(df, "care\\")) == []


def test_empty_term_finds_nothing(spark):
    df = providers(spark, [("abc", 1)])
    assert search.search_providers(df, "").count() == 0
    assert search.search_preview(df, "").count() == 0


def test_case_insensitive_but_accents_and_spaces_matter(spark):
    df = providers(spark, [("ÉLAN RADIOLOGY", 1), ("elan  radiology", 1), ("Élan Radiology", 1)])
    assert names(search.search_providers(df, "élan radiology")) == ["ÉLAN RADIOLOGY",
                                                                   "Élan Radiology"]


def test_preview_counts_all_and_cuts_names(spark):
    rows = [("x" * 10, 7), ("y" * 35, 6), ("z" * 36, 5), ("w1", 4), ("w2", 3), ("w3", 2),
            ("w4", 1)]
    out = search.search_preview(providers(spark, rows), "", 5)
    assert out.count() == 0
    df = providers(spark, [(n + " clinic", d) for n, d in rows])
    out = sorted(search.search_preview(df, "clinic", 5).collect(), key=lambda r: r["rank"])
    assert [r.match_count for r in out] == [7] * 5
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5]
    assert all(r.short_name.endswith("...") for r in out)
    assert out[0].short_name == "x" * 10 + " clinic..."
    assert out[2].short_name == "z" * 35 + "..."


def test_top_n_ties_go_to_lower_name_and_null_last(spark):
    df = providers(spark, [("b", 5), ("a", 5), (None, 5), ("c", 9)])
    out = ranking.top_providers(df, 3).orderBy("rank").collect()
    assert [(r["rank"], r.provider_name) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_largest_first_then_by_rate(spark):
    schema = SUMMARIES["summary_specialties"]
    rows = [(f"s{i:02d}", 100 + i, 50.0, None) for i in range(15)] + [("tiny", 1, 100.0, None)]
    rows[0] = ("s00", 100, 99.0, None)
    out = ranking.specialty_win_rates(spark.createDataFrame(rows, schema), 15).collect()
    assert "tiny" not in {r.specialty for r in out}
    assert sorted(out, key=lambda r: r["rank"])[0].specialty == "s00"


def test_mix_of_equal_specialties(spark):
    schema = SUMMARIES["summary_specialties"]
    rows = [(f"s{i:02d}", 10, None, None) for i in range(12)]
    out = ranking.specialty_mix(spark.createDataFrame(rows, schema), 10).collect()
    assert len(out) == 10 and all(r.share == 10.0 for r in out)


def test_state_lookups_compare_exactly(spark):
    schema = SUMMARIES["summary_states"]
    df = spark.createDataFrame([("tx", 5, 50.0, 10.0, None), ("TX ", 5, None, 10.0, None)],
                               schema)
    assert views.state_share(df, "TX").count() == 0
    prof = views.state_profile(df, "TX ").collect()[0]
    assert (prof.disputes, prof.win_rate, prof.national_share) == ("5", None, "10.0%")


def test_overview_formatting(spark):
    schema = SUMMARIES["summary_overview"]
    when = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(1234567, 84.8, 85.0, Decimal("3018157.50"), 8, when)], schema)
    row = views.overview_kpis(df).collect()[0]
    assert row.total_disputes == "1,234,567"
    assert (row.provider_win_rate, row.batch_rate) == ("84.8%", "85.0%")
    assert row.total_idre_fees == "$3,018,158"
    assert row.last_sync == "2025-03-01"
    df2 = spark.createDataFrame([(1, None, None, Decimal("2.50"), 1, when)], schema)
    row2 = views.overview_kpis(df2).collect()[0]
    assert row2.provider_win_rate is None and row2.total_idre_fees == "$2"


def test_sync_date_is_utc_whatever_the_session_zone(spark):
    schema = SUMMARIES["summary_overview"]
    when = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, None, None, None, 1, when)], schema)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert views.overview_kpis(df).collect()[0].last_sync == "2025-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_concentration_sums_stored_rounded_shares(spark):
    full = [(f"p{i:02d}", 100 - i, None, None, 0, None, 3.15) for i in range(25)]
    out = views.provider_concentration(spark.createDataFrame(full, PROVIDERS), 20).collect()[0]
    assert (out.top_n, out.pct_top) == (20, 63.0)
    few = spark.createDataFrame(full[:3], PROVIDERS)
    assert views.provider_concentration(few, 20).collect()[0].top_n == 3


def test_filter_lists(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("quarter", "specialty", "state", "payer_name")])
    df = spark.createDataFrame([("2024-Q1", "A", "TX", "P"), ("2024-Q1", None, "TX", "P"),
                                ("2023-Q4", "A", "TX", "P"), ("2024-Q1", "A", "tx", None)],
                               schema)
    assert search.filter_disputes(df, quarters=["2024-Q1"], states=["TX"]).count() == 2
    assert search.filter_disputes(df, specialties=["A"]).count() == 3
    assert search.filter_disputes(df).count() == 4
    assert search.filter_disputes(df, payers=[]).count() == 0
