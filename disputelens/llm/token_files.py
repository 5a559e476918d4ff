"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their frequency rank, so that common ones take one byte.
Each rank is stored in one to four bytes; two bits per rank give its length,
four to a control byte, kept apart from the data bytes.  A file is a Parquet
folder in ascending document order with the control and the data bytes in
columns of their own, so any storage Spark reaches can hold it and a retried
task can't leave half a file.  ``vocabulary`` lists the ids by rank, and
``shards`` the number of ids before each file part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces
from disputelens.llm.tokens import tokenized, unpack_ids

# Byte lengths of the four ranks that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    wide = ranks.astype("<u4")
    size = (wide > 0xFF).astype(np.uint8) + (wide > 0xFFFF) + (wide > 0xFFFFFF)
    quads = np.zeros(-(-len(wide) // 4) * 4, np.uint8)
    quads[:len(wide)] = size
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= size[:, None]
    return control.tobytes(), wide.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind the control and data bytes, by table lookup."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in pieces(batches):
        for packed, n in zip(batch.column("packed").to_pylist(), batch.column("n_tokens").to_pylist()):
            own = np.bincount(unpack_ids(packed, n))
            if len(own) > len(total):
                total = np.pad(total, (0, len(own) - len(total)))
            total[:len(own)] += own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids])})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, each followed by ``end_id``, into new files under ``folder``.

    Null text counts as empty; repeated ids are stored in turn; other columns
    are ignored; an empty table gives files without rows.
    """
    spark = docs.sparkSession
    tokens = tokenized(docs, tokenizer_file, end_id, id_column, text_column)
    counts = (tokens.select("n_tokens", "packed").mapInArrow(_count_ids, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).collect())  # a row per vocabulary entry
    by_rank = [r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))]
    rank_of = np.zeros(max(by_rank, default=0) + 1, "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in pieces(batches):
            sizes = batch.column("n_tokens").to_pylist()
            coded = [encode_ranks(ranks.value[unpack_ids(p, n)])
                     for p, n in zip(batch.column("packed").to_pylist(), sizes)]
            starts = list(accumulate(sizes, initial=before))
            before = starts.pop()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"),
                "shard": pa.array([part] * len(sizes), pa.int64()),
                "start_in_shard": pa.array(starts, pa.int64()),
                "control": pa.array([c for c, _ in coded], pa.binary()),
                "data": pa.array([d for _, d in coded], pa.binary())})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id bigint, n_tokens bigint, shard bigint, start_in_shard bigint, "
                         "control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))
    sizes = (spark.read.parquet(f"{folder}/tokens").groupBy("shard")
             .agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect())  # a row per file part
    starts = accumulate((r.n for r in sizes), initial=0)
    spark.createDataFrame([(r.shard, s) for r, s in zip(sizes, starts)],
                          "shard bigint, shard_start bigint").write.parquet(f"{folder}/shards")
    spark.createDataFrame(list(enumerate(by_rank)), "rank bigint, id bigint").write.parquet(
        f"{folder}/vocabulary")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from the files; ``ids`` are little-endian 32-bit integers."""
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").collect()  # bounded by the tokenizer
    table = np.zeros(len(vocabulary), "<u4")
    for rank, token in vocabulary:
        table[rank] = token
    ids = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            columns = [batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                 pa.array([ids.value[decode_ranks(*row)].tobytes() for row in zip(*columns)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.parquet(f"{folder}/tokens").join(spark.read.parquet(f"{folder}/shards"), "shard")
    return (rows.withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
