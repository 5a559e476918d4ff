"""Entity groups against a brute-force union-find; sketches within their error bounds."""

import math
import re

from pyspark.sql import functions as F

from disputelens.operators import approximate, dedupe, entity_groups
from tests.conftest import data_dir
from tests.filings import filings, row
from disputelens.sources.tables import read_filings

TEN_DIGITS = re.compile(r"[0-9]{10}")


def brute_force_groups(pairs, names):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in names:
        find(("name", n))
    for n, npi in pairs:
        a, b = find(("name", n)), find(("npi", npi))
        if a != b:
            parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        ns = sorted(v for k, v in members if k == "name")
        npis = [v for k, v in members if k == "npi"]
        for n in ns:
            out[n] = (ns[0], len(ns), len(npis))
    return out


def test_long_chain_and_isolated_names(spark):
    # A chain n0 - 1 - n1 - 2 - n2 ... longer than a few rounds of label propagation.
    rows = []
    for i in range(40):
        npi = f"{1000000000 + i}"
        rows.append(row(dispute_id=f"a{i}", provider_name=f"n{i:02d}", provider_npi=npi))
        rows.append(row(dispute_id=f"b{i}", provider_name=f"n{i + 1:02d}", provider_npi=npi))
    rows.append(row(dispute_id="lone", provider_name="zz lone", provider_npi="N/A"))
    rows.append(row(dispute_id="nul", provider_name=None, provider_npi="1999999999"))
    got = {r.provider_name: (r.group_id, r.group_names, r.group_npis)
           for r in entity_groups.related_entity_groups(filings(spark, rows)).collect()}
    assert got["n00"] == ("n00", 41, 40) and got["n40"] == ("n00", 41, 40)
    assert got["zz lone"] == ("zz lone", 1, 0)
    assert None not in got


def test_groups_match_brute_force_on_odd_data(spark):
    cur = dedupe.current_disputes(read_filings(spark, data_dir("odd")))
    rows = cur.select("provider_name", "provider_npi").collect()
    names = {r.provider_name for r in rows if r.provider_name is not None}
    pairs = {(r.provider_name, r.provider_npi) for r in rows
             if r.provider_name is not None and r.provider_npi is not None
             and TEN_DIGITS.fullmatch(r.provider_npi)}
    want = brute_force_groups(pairs, names)
    got = {r.provider_name: (r.group_id, r.group_names, r.group_npis)
           for r in entity_groups.related_entity_groups(cur).collect()}
    assert got == want


def test_reach_estimate_within_five_percent(spark):
    cur = dedupe.current_disputes(read_filings(spark, data_dir("sf0.01")))
    exact = {(r.state, r.quarter): r.n for r in cur.groupBy("state", "quarter").agg(
        F.count_distinct("provider_name").alias("n")).collect()}
    for r in approximate.approx_provider_reach(cur).collect():
        n = exact[(r.state, r.quarter)]
        assert abs(r.providers_est - n) <= 0.05 * n


def nearest_rank(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_quantiles_within_one_percent_rank(spark):
    cur = dedupe.current_disputes(read_filings(spark, data_dir("odd")))
    priced = cur.where((F.col("qpa") > 0) & F.col("provider_offer").isNotNull()).select(
        "specialty", (F.col("provider_offer").cast("double") / F.col("qpa").cast("double"))
        .alias("r")).collect()
    groups = {}
    for r in priced:
        groups.setdefault(r.specialty, []).append(r.r)
    out = approximate.offer_ratio_quantiles(cur).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.specialty]
        assert r.priced_disputes == len(vals)
        for q, got in ((0.5, r.p50_ratio), (0.9, r.p90_ratio)):
            lo = nearest_rank(vals, max(q - 0.01, 0.0))
            hi = nearest_rank(vals, min(q + 0.01, 1.0))
            assert lo <= got <= hi
