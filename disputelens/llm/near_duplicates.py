"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Each text becomes a bag of five-word shingles with counts.  Signatures follow
BagMinHash (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets",
KDD 2018): a shingle of weight w emits the points of Poisson processes that
cover the weight levels up to w in doubling intervals, and each signature
position keeps its earliest point.  Two texts share a position with probability
equal to their weighted Jaccard similarity.  Points come in time order, so a
shingle stops as soon as it can't improve any position.

Bands of positions propose groups; inside a group the bags themselves are
compared, skipping texts that are already linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, ship_few_rows, stored
from disputelens.llm.words import GOLD, mix, shingles, word_hashes
from disputelens.operators.entity_groups import connected_components

BANDS = 24
BAND_ROWS = 4  # a pair at similarity 0.8 shares no band with probability (1 - 0.8**4)**24 = 3e-6
BLOCK = 512  # distinct texts of one group that meet another block in one task


def bag_signatures(elements: np.ndarray, counts: np.ndarray, docs: np.ndarray, n_docs: int,
                   size: int) -> np.ndarray:
    """``n_docs`` x ``size`` earliest points of the bags given as (element, count, document) rows."""
    first = np.full((n_docs, size), np.inf)
    # Weight levels (0, 1], (1, 2], (2, 4], (4, 8], ...: every interval that starts below the count.
    reach = np.ceil(np.log2(counts)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(elements)), reach)
    octave = np.arange(len(row)) - np.repeat(np.cumsum(reach) - reach, reach)
    low = np.where(octave > 0, 2.0 ** (octave - 1), 0.0)
    width = np.where(octave > 0, low, 1.0)
    state = mix(elements[row] + GOLD * (octave + 1).astype(np.uint64))
    level, doc, time = counts[row], docs[row], np.zeros(len(row))
    while len(state):
        state = state + GOLD
        draw = mix(state)
        time = time - np.log1p((draw >> np.uint64(11)) * -(2.0 ** -53)) / (size * width)
        alive = time < first.max(axis=1)[doc]
        state, level, doc, time, low, width, draw = (
            x[alive] for x in (state, level, doc, time, low, width, draw))
        other = mix(draw ^ GOLD)
        # A point lies at a random level of its interval and counts only up to the element's weight.
        inside = low + 1 + np.floor((other >> np.uint64(32)) * 2.0 ** -32 * width) <= level
        position = (other & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(first.ravel(), doc[inside] * size + position[inside].astype(np.int64), time[inside])
    return first


def numbered_bag(runs: np.ndarray) -> np.ndarray:
    """A bag as a sorted set: the n-th copy of a shingle gets its own 32-bit hash."""
    kinds, counts = np.unique(runs, return_counts=True)
    copy = np.arange(len(runs)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique((mix(np.repeat(kinds, counts) + GOLD * copy.astype(np.uint64)) >> np.uint64(32)).astype("<u4"))


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two numbered bags."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        runs = [shingles(word_hashes(t)[0]) for t in batch.column("text").to_pylist()]
        found = [np.unique(r, return_counts=True) for r in runs]
        sizes = [len(k) for k, _ in found]
        first = bag_signatures(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]),
                               np.repeat(np.arange(len(runs)), sizes), len(runs), BANDS * BAND_ROWS)
        rows = first.view(np.uint64).reshape(len(runs), BANDS, BAND_ROWS)
        bands = np.zeros((len(runs), BANDS), np.uint64)
        for i in range(BAND_ROWS):
            bands = mix(bands * GOLD + rows[:, :, i] + np.arange(BANDS, dtype=np.uint64))
        keys = [(int((mix(k + c.astype(np.uint64) * GOLD)).sum().view(np.int64)),
                 int((mix(k ^ c.astype(np.uint64) * GOLD)).sum().view(np.int64))) for k, c in found]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "size": pa.array([len(r) for r in runs], pa.int64()),
            "key_a": pa.array([a for a, _ in keys], pa.int64()),
            "key_b": pa.array([b for _, b in keys], pa.int64()),
            "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "bag": pa.array([numbered_bag(r).tobytes() for r in runs], pa.binary())})


def _linker(threshold: float):
    def link(group: pa.Table) -> pa.Table:
        """Links that join all texts of the group which are similar directly or through others."""
        ids = group.column("node").to_numpy()
        bags = [np.frombuffer(b, "<u4") for b in group.column("bag").to_pylist()]
        order = np.argsort([len(b) for b in bags], kind="stable")
        sizes = np.array([len(bags[i]) for i in order])
        cluster = np.arange(len(ids))
        edges = []
        for k, i in enumerate(order.tolist()):
            # Similar bags have similar sizes, so only somewhat smaller ones can match.
            near = order[np.searchsorted(sizes, threshold * len(bags[i]) - 1e-9):k][::-1]
            for j in near.tolist():
                if cluster[i] != cluster[j] and overlap(bags[i], bags[j]) >= threshold:
                    edges.append((int(ids[i]), int(ids[j])))
                    cluster[cluster == cluster[i]] = cluster[j]
        return pa.table({"x": pa.array([e[0] for e in edges], pa.int64()),
                         "y": pa.array([e[1] for e in edges], pa.int64())})
    return link


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, class_id, kept)`` per row: the class is named after its smallest id, which is kept.

    Texts are linked at a similarity of ``threshold`` or more, directly or
    through other texts.  A text without words (null, empty, punctuation) is
    in a class of its own; one of fewer than five words counts as one shingle.
    Rows that repeat an id share its class.  Other columns are ignored.
    """
    ship_few_rows(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    signed = stored(rows.mapInArrow(
        _signed, "doc_id bigint, size bigint, key_a bigint, key_b bigint, bands array<bigint>, bag binary"),
        "signatures")
    key = ["key_a", "key_b"]
    # Equal bags collapse to their smallest id before anything is compared.
    texts = stored(signed.where("size > 0").groupBy(key)
                   .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct-texts")
    banded = texts.select("node", F.posexplode("bands").alias("band", "value"))
    # Most bands of a group propose the same texts; each set of texts is compared once.
    proposed = (banded.groupBy("band", "value")
                .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("a"),
                     F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b")).where("n > 1")
                .groupBy("n", "a", "b").agg(F.min(F.struct("band", "value")).alias("g")).select("g.*", "n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("bigint")
    members = (banded.join(proposed, ["band", "value"])
               .withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")))
               .select("band", "value", "node", "block",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
               .select("band", "value", "node", F.least("block", "other").alias("lo"),
                       F.greatest("block", "other").alias("hi")))
    bags = signed.select(F.col("doc_id").alias("node"), "bag").where("size > 0")
    links = stored(members.join(bags, "node").groupBy("band", "value", "lo", "hi")
                   .applyInArrow(_linker(threshold), "x bigint, y bigint").distinct(), "links")
    classes = connected_components(links)
    named = texts.join(classes, "node", "left").select(
        *key, F.coalesce("component", "node").alias("class_id"))
    return (signed.select("doc_id", *key, "size").join(named, key, "left")
            .select("doc_id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
