"""Vector operators against brute force, with odd rows among the vectors."""

import numpy as np
from pyspark.sql import functions as F

from disputelens.llm import impact_search, vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, part string"


def odd_vectors(spark):
    random = np.random.default_rng(3)
    rows = random.normal(size=(400, 16))
    rows[100:160] = rows[0] + random.normal(size=(60, 16)) * 0.12 * np.linalg.norm(rows[0]) / 4
    rows[160:170] = rows[1]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows = rows.astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0]]
    data = [(i, [float(x) for x in v], None if i == 169 else i % 2 if i < 100 else 0, "x", "x") for i, v in enumerate(rows)]
    data += [(400 + i, v, 0, "x", "x") for i, v in enumerate(odd)]
    return spark.createDataFrame(data, SCHEMA).repartition(3), rows.astype(float)


def test_links_match_all_pairs(spark):
    frame, rows = odd_vectors(spark)
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.array([-1 if i == 169 else i % 2 if i < 100 else 0 for i in range(400)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    counts = np.array([got[i].n_links for i in range(400)])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.97 * linked.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in [169, *range(400, 407)])
    assert all(got[i].component_id == 160 for i in range(160, 169))
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_search_matches_full_scan(spark):
    frame, rows = odd_vectors(spark)
    got = impact_search.search(frame, F.col("vec_id") % 20 == 0, k=20).toPandas()
    whole = np.floor(64 * rows).astype(int)
    for query in range(0, 400, 20):
        scores = whole @ whole[query]
        # The all-zero vector takes part too and scores 0.
        others = sorted([(-s, i) for i, s in enumerate(scores) if i != query] + [(0, 402)])[:20]
        mine = got[got.query_id == query].sort_values("rank")
        assert list(zip(-mine.score, mine.vec_id)) == others
    assert impact_search.search(frame.limit(0), F.lit(True)).count() == 0


def test_search_holds_one_pair_of_blocks_at_a_time(spark, monkeypatch):
    frame, _ = odd_vectors(spark)
    want = sorted(impact_search.search(frame, F.col("vec_id") % 5 == 0, k=3).collect())
    cut = impact_search.pieces

    def checked(batches, rows=256):
        for batch in batches:
            assert rows > 1 or batch.num_rows == 1
            yield from cut([batch], rows)

    monkeypatch.setattr(impact_search, "pieces", checked)
    monkeypatch.setattr(impact_search, "INDEX_ROWS", 32)
    monkeypatch.setattr(impact_search, "QUERY_ROWS", 16)
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(impact_search.search(frame, F.col("vec_id") % 5 == 0, k=3).collect()) == want
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting


def test_large_components_and_many_equal_vectors(spark):
    rows = [[4e7, -4e7], [-4e7, 4e7], [4e7, 4e7], [1e6, 3.0]] + [[1.0, 2.0]] * 5_000
    frame = spark.createDataFrame([(i, v, 0, "x", "x") for i, v in enumerate(rows)], SCHEMA.replace("float", "double"))
    got = impact_search.search(frame, F.col("vec_id") < 6, k=3).toPandas()
    assert len(got) == 18
    whole = np.floor(64 * np.array(rows)).astype(object)
    for query in range(6):
        best = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:3]
        mine = got[got.query_id == query].sort_values("rank")
        assert list(zip(-mine.score, mine.vec_id)) == best


def test_search_stops_before_small_impacts():
    vectors = np.vstack([np.eye(8, dtype=np.int64) * 1_000, np.ones((500, 8), np.int64)])
    segments = impact_search.posting_segments(vectors)
    assert len(segments) == 2
    segments[1]["places"] = segments[1]["values"] = None  # would fail if read
    found = impact_search.top_k(np.array([-1]), vectors[:1], np.arange(508), vectors, segments, 1)
    assert [x.tolist() for x in found] == [[-1], [0], [1_000_000]]


def test_each_vector_length_is_a_group_of_its_own(spark):
    vecs = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [None] * 5, [1.0] * 4]
    frame = spark.createDataFrame([(i, v, 0, "x", "x") for i, v in enumerate(vecs)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(frame).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}
    found = impact_search.search(frame, F.lit(True), k=5).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (3, 4), (4, 3)}


def test_links_are_found_beside_a_strong_common_direction(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST", 2)  # as many bits per table as for a million vectors
    random, n, size = np.random.default_rng(5), 2_000, 32

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    common = unit(random.normal(size=(1, size)))
    rows = unit(0.9 * common + 0.436 * unit(random.normal(size=(n, size))))
    aside = random.normal(size=rows.shape)
    aside = unit(aside - (aside * rows).sum(1, keepdims=True) * rows)
    rows = np.vstack([rows, 0.9801 * rows + np.sqrt(1 - 0.9801 ** 2) * aside])
    frame = spark.createDataFrame([(i, v.tolist(), 0, "x", "x") for i, v in enumerate(rows)],
                                  SCHEMA.replace("float", "double"))
    linked = (rows @ rows.T >= 0.98).sum() - len(rows)
    found = sum(r.n_links for r in vectors.near_duplicate_vectors(frame).collect())
    assert 0.99 * linked <= found <= linked and linked >= 2 * n
