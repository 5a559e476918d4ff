"""Near-duplicate vectors by binary codes and multi-index hashing.

Iterative quantisation (Gong and Lazebnik, "Iterative Quantization: A
Procrustean Approach to Learning Binary Codes", CVPR 2011) learns rotations
under which the signs of a vector's components make balanced, faithful codes.
A code is cut into several parts with a table each; vectors that agree in a
part meet there and are compared by their exact cosine.  Parts grow with the
number of vectors, so that tables keep short lists, and the number of tables
with them, so that a pair at the threshold is still found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, stored
from disputelens.operators.entity_groups import connected_components

SAMPLE = 10_000  # vectors that the rotations are learned from
TURNS = 30
MISSED = 1e-3  # share of pairs at the threshold that may meet in no table
LIST = 512  # vectors of all labels that one list should hold on average
BLOCK = 2_048  # longer lists are compared block by block


def whole_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & (F.size(vector) > 0), F.lit(False))


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """A rotation that brings the rows of ``sample`` close to the corners of a cube."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def tables_needed(sample: np.ndarray, centre: np.ndarray, bits: int, threshold: float, most: int) -> int | None:
    """Tables in which all but ``MISSED`` of the pairs at the threshold meet, None if over ``most``.

    Signs are taken around ``centre``, from where a pair can lie at a much
    wider angle than from the origin, so the angles are measured on made pairs.
    """
    aside = np.random.default_rng(0).normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    a, b = sample - centre, threshold * sample + math.sqrt(1 - threshold ** 2) * aside - centre
    cosine = (a * b).sum(1) / np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-12)
    apart = 1 - (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** bits
    return next((n for n in range(1, most + 1) if (apart ** n).mean() <= MISSED), None)


def learn_codes(sample: np.ndarray, n: int, threshold: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, planes and bits per table for ``n`` vectors like the unit vectors in ``sample``.

    Signs around the mean make the shortest lists, signs around the origin need
    the fewest tables; the point between them that costs least work is taken.
    """
    bits = min(16, max(8, math.ceil(math.log2(n / LIST))))
    same_bit = 1 - math.acos(threshold) / math.pi
    fewest = math.ceil(math.log(MISSED) / math.log(1 - same_bit ** bits)) if same_bit < 1 else 1
    plans = []
    for share in (1.0, 0.75, 0.5, 0.25, 0.0):
        centre = share * sample.mean(0)
        tables = tables_needed(sample, centre, bits, threshold, 16 * fewest)
        if tables:
            some = sample[:1_000] - centre
            some /= np.maximum(np.linalg.norm(some, axis=1, keepdims=True), 1e-12)
            angles = np.arccos(np.clip(some @ some.T, -1, 1))[~np.eye(len(some), dtype=bool)]
            meet = ((1 - angles / np.pi) ** bits).mean() if len(angles) else 0.0
            plans.append((tables * (LIST + n * meet), -share, tables))
    _, share, tables = min(plans)
    centre = -share * sample.mean(0)
    turns = -(-bits * tables // sample.shape[1])
    planes = np.hstack([learn_rotation(sample - centre, i) for i in range(turns)])[:, :bits * tables]
    return centre, planes, bits


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links of each vector that no earlier table finds, and the smallest id it can reach here."""
        ids, block = group.column("vec_id").to_numpy(), group.column("block").to_numpy()
        table, apart = group.column("table")[0].as_py(), group.column("lo")[0].as_py() != group.column("hi")[0].as_py()
        parts = np.array(group.column("parts").to_pylist())
        unit = np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        links, left, right = np.zeros(len(ids), np.int64), [], []
        for at in range(0, len(ids), 256):
            a, b = np.nonzero(unit[at:at + 256] @ unit.T >= threshold)
            a += at
            keep = (a < b) & (ids[a] != ids[b])
            if apart:
                keep &= block[a] != block[b]
            a, b = a[keep], b[keep]
            fresh = ~(parts[a, :table] == parts[b, :table]).any(1)
            a, b = a[fresh], b[fresh]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            left.append(a)
            right.append(b)
        a, b = np.concatenate(left), np.concatenate(right)
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "root": root[found]})
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row.

    Vectors of the same label link at a cosine of ``threshold`` or more, taken
    in double precision if they have equally many components.  A linked component
    is named after its smallest id, which is kept.  Vectors that are null, zero,
    or hold null or non-finite components link with nothing, nor do those
    without a label.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = (rows.where(F.col("label").isNotNull() & whole_vector(F.col("vector"))).where(norm > 0)
              .withColumn("size", F.size("vector")))
    everyone = rows.select("vec_id")
    codes_by_size = {}
    for size, n in usable.groupBy("size").count().where(F.col("count") > LIST).collect():  # fewer make one list
        sample = np.array([r.vector for r in usable.where(F.col("size") == size).where(
            F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < math.ceil(min(1.0, SAMPLE / n) * (1 << 30)))
            .select("vector").limit(2 * SAMPLE).collect()] or [[1.0] * size])
        codes_by_size[size] = learn_codes(sample / np.linalg.norm(sample, axis=1, keepdims=True), n, threshold)
    coder = vectors.sparkSession.sparkContext.broadcast(codes_by_size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in pieces(batches, 4_096):
            sizes = mixed.column("size")
            for size in pc.unique(sizes).to_pylist():
                batch = mixed.filter(pc.equal(sizes, size))
                unit = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                parts = np.zeros((len(unit), 1), np.int32)
                if size in coder.value:
                    middle, directions, bits = coder.value[size]
                    signs = ((unit - middle) @ directions >= 0).reshape(len(unit), -1, bits)
                    parts = signs @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "label": batch.column("label"), "size": batch.column("size"),
                    "parts": pa.array(list(parts.astype(np.int32)), pa.list_(pa.int32())),
                    "unit": pa.array([u.tobytes() for u in unit], pa.binary())})

    kind = usable.schema["label"].dataType.simpleString()
    codes = stored(usable.mapInArrow(encode, f"vec_id bigint, label {kind}, size int, parts array<int>, unit binary"), "vector-codes")
    listed = codes.select("*", F.posexplode("parts").alias("table", "part"))
    key = ["label", "size", "table", "part"]
    lengths = codes.select("label", "size", F.posexplode("parts").alias("table", "part")).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("bigint")
    found = stored(
        listed.join(lengths, key).withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(*key, F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "vec_id", "parts", "unit")
        .groupBy(*key, "lo", "hi").applyInArrow(_compare(threshold), "vec_id bigint, links bigint, root bigint"), "vector-links")
    classes = connected_components(found.select(F.col("vec_id").alias("x"), F.col("root").alias("y")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    linked = links.join(classes.withColumnRenamed("node", "vec_id"), "vec_id")
    return everyone.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
