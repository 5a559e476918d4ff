"""Peers by behaviour against a comparison of every two providers. All profiles are made up."""

import numpy as np
import pytest

from disputelens.operators import behaviour

SCHEMA = "provider_name string, total_disputes bigint, states_count bigint, win_rate double, batch_rate double, offer_pct double"


@pytest.mark.parametrize("providers", [1, 7, 400])
def test_peers_match_a_full_comparison(spark, monkeypatch, providers):
    monkeypatch.setattr(behaviour, "CELL", 16)  # many cells for a small table
    draw = np.random.default_rng(providers)
    rows = [(f"P{i:03}", int(draw.exponential(30)), int(draw.integers(1, 5)), float(draw.integers(0, 9) * 10), 50.0, round(float(draw.normal(200, 50)), 1))
            for i in range(providers)]
    rows += [(f"Same{i:03}", 1, 1, 100.0, 50.0, 150.0) for i in range(providers // 3)]  # many with one profile
    ignored = [("No rate", 5, 1, None, 50.0, 100.0), (None, 5, 1, 10.0, 50.0, 100.0)]
    got = behaviour.behaviour_peers(spark.createDataFrame(rows + ignored, SCHEMA).repartition(3), 5).collect()
    values = np.array([r[1:] for r in rows], float)
    spread = values.std(axis=0)
    points = np.divide(values - values.mean(axis=0), spread, out=np.zeros_like(values), where=spread > 0)
    want = {}
    for (name, *_), point in zip(rows, points):
        apart = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = sorted((round(float(d), 6), r[0]) for d, r in zip(apart, rows) if r[0] != name)[:5]
        want |= {(name, place): (peer, d) for place, (d, peer) in enumerate(nearest, 1)}
    found = {(r.provider_name, r.place): (r.peer_name, r.distance) for r in got}
    assert found.keys() == want.keys()
    wrong = [k for k in want if found[k][0] != want[k][0] or abs(found[k][1] - want[k][1]) > 2e-6]
    assert not wrong


def test_no_profiles_have_no_peers(spark):
    assert behaviour.behaviour_peers(spark.createDataFrame([], SCHEMA)).count() == 0
