"""Risk rules on hand-made provider summaries: each threshold, both sides of it."""

import math

import pytest
from pyspark.sql import types as T

from disputelens.operators import risk

SCHEMA = T.StructType([
    T.StructField("provider_name", T.StringType()),
    T.StructField("total_disputes", T.LongType()),
    T.StructField("batch_rate", T.DoubleType()),
    T.StructField("states_count", T.LongType()),
    T.StructField("win_rate", T.DoubleType()),
])

# name, disputes, batch rate, states, win rate, expected score, flagged
CASES = [
    ("on every threshold", 1000, 90.0, 10, 95.0, 0, False),
    ("high volume lower edge", 1001, 0.0, 1, 50.0, 15, False),
    ("high volume upper edge", 10000, 0.0, 1, 50.0, 15, False),
    ("extreme volume alone", 10001, 0.0, 1, 50.0, 30, True),
    ("high volume and states", 1001, 0.0, 11, 50.0, 30, True),
    ("high volume and batching", 1001, 90.1, 1, 50.0, 35, True),
    ("high volume and wins", 1001, 0.0, 1, 95.1, 25, False),
    ("one batched won dispute", 1, 100.0, 1, 100.0, 30, True),
    ("batching and states", 500, 90.2, 11, 50.0, 35, True),
    ("states and wins", 500, 0.0, 11, 95.2, 25, False),
    ("everything", 10001, 90.1, 11, 95.1, 75, True),
    ("null rates", 10001, None, 1, None, 30, True),
    ("nan rates", 500, math.nan, 1, math.nan, 0, False),
]


@pytest.fixture(scope="module")
def summary(spark):
    return spark.createDataFrame([c[:5] for c in CASES], SCHEMA)


def test_scores_and_flags(summary):
    got = {r.provider_name: (r.risk_score, r.flagged) for r in risk.risk_scores(summary).collect()}
    assert got == {c[0]: (c[5], c[6]) for c in CASES}


def test_indicators_in_rule_order(summary):
    got = {r.provider_name: r.indicators for r in risk.risk_scores(summary).collect()}
    assert got["everything"] == (
        "EXTREME VOLUME | BATCH EXPLOITATION | MULTI-JURISDICTION | ANOMALOUS WIN RATE")
    assert got["on every threshold"] == ""
    assert got["high volume and wins"] == "HIGH VOLUME | ANOMALOUS WIN RATE"


def test_report_keeps_flagged_in_rank_order(summary):
    rows = risk.risk_flag_report(summary).collect()
    assert [r.entity for r in rows] == [
        "everything", "high volume and batching", "batching and states",
        "extreme volume alone", "null rates", "high volume and states",
        "one batched won dispute"]
    by_name = {r.entity: r for r in rows}
    assert by_name["null rates"].win_rate_text is None
    assert by_name["everything"].win_rate_text == "95.1%"
    assert by_name["one batched won dispute"].win_rate_text == "100.0%"


def test_flagged_count_is_one_row_even_when_empty(summary):
    none = risk.risk_flag_report(summary.where("total_disputes < 0"))
    assert risk.flagged_count(none).collect()[0].flagged == 0
    assert risk.flagged_count(risk.risk_flag_report(summary)).collect()[0].flagged == 7


def test_all_rule_combinations(spark):
    # Every combination of the four rules (volume has three levels), against a
    # plain re-statement of the rules.
    rows, want = [], {}
    for volume in (0, 1001, 10001):
        for batch in (0.0, 91.0):
            for states in (1, 11):
                for win in (0.0, 96.0):
                    name = f"{volume}-{batch}-{states}-{win}"
                    rows.append((name, volume, batch, states, win))
                    score = (30 if volume > 10000 else 15 if volume > 1000 else 0) + \
                        (20 if batch > 90 else 0) + (15 if states > 10 else 0) + \
                        (10 if win > 95 else 0)
                    want[name] = score
    got = {r.provider_name: r.risk_score
           for r in risk.risk_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want
    assert sum(1 for s in want.values() if s >= 30) == 17


def test_single_rule_flags(summary):
    vol = {r.provider_name: (r.volume_points, r.volume_label)
           for r in risk.flag_volume(summary).collect()}
    assert vol["extreme volume alone"] == (30, "EXTREME VOLUME")
    assert vol["high volume upper edge"] == (15, "HIGH VOLUME")
    assert vol["on every threshold"] == (0, None)
    bat = {r.provider_name: r.batching_points for r in risk.flag_batching(summary).collect()}
    assert bat["high volume and batching"] == 20 and bat["nan rates"] == 0
    st = {r.provider_name: r.multi_state_points for r in risk.flag_multi_state(summary).collect()}
    assert st["states and wins"] == 15 and st["on every threshold"] == 0
    win = {r.provider_name: r.win_rate_points for r in risk.flag_win_rate(summary).collect()}
    assert win["states and wins"] == 10 and win["null rates"] == 0
