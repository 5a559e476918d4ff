"""Exact top-k search by inner product over an impact-ordered index.

Components become integers, and the number of bits of one is its impact.  The
index stores the components of a block of vectors in one posting segment per
impact, and how long each vector's remainder is after each segment.  A search adds
segments to all scores in falling order of impact.  What the others can still change
is bounded by those lengths.  Once that proves most vectors out of the top k, the
segments left are never read, and the possible members are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, rows_at_once, stored
from disputelens.llm.vectors import whole_vector

INDEX_ROWS = 8_192
QUERY_ROWS = 512
BLOCKS_PER_FILE = 8
FEW = 16  # times k: so many possible members are scored one by one
PAIRS = 65_536  # scored exactly at a time


def _blocks(rows: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[bytes, bytes, int]]] = {}  # by number of components

        def block(size: int) -> pa.RecordBatch:
            ids, values, _ = zip(*waiting.pop(size))
            return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([b"".join(x)], pa.binary()) for x in (ids, values))],
                                              names=["size", "ids", "values"])

        for mixed in pieces(batches, rows // 4):
            sizes = pc.list_value_length(mixed.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                batch = mixed.filter(pc.equal(sizes, size))
                held = waiting.setdefault(size, [])
                held.append((batch.column("vec_id").to_numpy().tobytes(),
                             batch.column("vector").flatten().to_numpy().astype("<i8").tobytes(), batch.num_rows))
                if sum(n for _, _, n in held) > rows * 3 // 4:
                    yield block(size)
        for size in list(waiting):
            yield block(size)
    return build


def posting_segments(vectors: np.ndarray) -> list[dict[str, bytes]]:
    """The components of whole-number vectors by falling impact.

    ``places`` and ``values`` are a segment's postings, ``rest`` the length of what
    each vector holds in later segments.
    """
    sizes = np.abs(vectors.astype(np.float64))
    impacts = np.frexp(sizes)[1]
    out = []
    for impact in np.unique(impacts[sizes > 0])[::-1]:
        places = np.flatnonzero((impacts == impact) & (sizes > 0))
        rest = np.linalg.norm(np.where(impacts < impact, sizes, 0), axis=1)
        out.append({"places": places.astype("<i4").tobytes(), "values": vectors.ravel()[places].astype("<i8").tobytes(),
                    "rest": rest.astype("<f8").tobytes()})
    return out


def top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, segments: list[dict[str, bytes]],
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and exact scores of each query's ``k`` best in one block."""
    largest = float(np.abs(queries).max(initial=1)) * float(np.abs(vectors).max(initial=1))
    kind = np.float32 if largest * queries.shape[1] < 2**24 else np.float64  # short numbers hold small sums exactly
    q, scores = queries.astype(kind), np.zeros((len(queries), len(ids)), kind)
    reach = np.linalg.norm(queries.astype(np.float64), axis=1)[:, None] * (1 + 1e-6)
    # Sums of large numbers are rounded; this is more than they can be off.
    rounding = 1e-14 * queries.shape[1] * reach * np.linalg.norm(vectors.astype(np.float64), axis=1)
    own = query_ids[:, None] == ids
    k = min(k, len(ids))
    possible = ~own
    for segment in segments:
        postings = np.zeros(vectors.shape, kind)
        postings.ravel()[np.frombuffer(segment["places"], "<i4")] = np.frombuffer(segment["values"], "<i8")
        scores += q @ postings.T
        doubt = (reach * np.frombuffer(segment["rest"], "<f8") + rounding).astype(kind)
        sure = np.where(own, -np.inf, scores - doubt)
        least = np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k, None]
        possible = (scores + doubt >= least) & ~own
        if possible.sum() <= FEW * k * len(queries):
            break
    a, b = np.nonzero(possible)
    final = np.concatenate([np.zeros(0, np.int64), *(
        np.einsum("ij,ij->i", queries[a[i:i + PAIRS]], vectors[b[i:i + PAIRS]]) for i in range(0, len(a), PAIRS))])
    order = np.lexsort((ids[b], -final, a))
    a, b, final = a[order], b[order], final[order]
    best = np.arange(len(a)) - np.searchsorted(a, a) < k
    return query_ids[a[best]], ids[b[best]], final[best]


def _with_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 1):
        values = np.frombuffer(batch.column("values")[0].as_py(), "<i8").reshape(-1, batch.column("size")[0].as_py())
        kind = pa.list_(pa.struct([(name, pa.binary()) for name in ("places", "values", "rest")]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([posting_segments(values)], kind)], names=[*batch.schema.names, "segments"])


def search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows for every row that is a query.

    Scores are inner products of components scaled and rounded down; ties go to
    the smaller id.  Only vectors with equally many components are compared.
    Vectors that are null, empty, or hold null or non-finite components take no part.
    Scores have to fit 64 bits.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    whole = (rows.where(whole_vector(F.col("vector")))
             .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))
    layout = "size int, ids binary, values binary"
    index_blocks = _blocks(INDEX_ROWS)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_segments(index_blocks(batches))

    index = stored(whole.select("vec_id", "vector").mapInArrow(
        indexed, f"{layout}, segments array<struct<places: binary, values: binary, rest: binary>>"), "impact-index", BLOCKS_PER_FILE)
    asked = stored(whole.where("asks").select("vec_id", "vector").mapInArrow(_blocks(QUERY_ROWS), layout), "impact-queries")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            r = batch.to_pylist()[0]
            block = [np.frombuffer(r[c], t) for c, t in (("query_ids", "<i8"), ("queries", "<i8"), ("ids", "<i8"), ("values", "<i8"))]
            found = top_k(block[0], block[1].reshape(len(block[0]), -1), block[2], block[3].reshape(len(block[2]), -1), r["segments"], k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    # Every block of queries has to see every block of the index: the pairs are of blocks, not rows.
    # Written as a difference, as an equality would send all blocks of one size to one task.
    # The queries come second, as a join too large to broadcast holds a part of its second table.
    pairs = (index.crossJoin(asked.select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("values").alias("queries")))
             .where(F.col("query_size") - F.col("size") == 0).drop("query_size", "size"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = (pairs.mapInArrow(answer, "query_id bigint, vec_id bigint, score bigint")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
    with rows_at_once(vectors.sparkSession, 1):  # a pair of blocks takes megabytes
        return stored(found, "nearest-vectors")
