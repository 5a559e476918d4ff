"""Small tables of marks that tell most rows apart by their dispute number without a shuffle.

Every number has one bit among at most 67 million.  A set bit says that a number may
be in the marked set, a clear one that it isn't, so rows behind a clear bit can skip
the join or grouping that the others need.  However large the set, the table stays
small enough to send to every task; a fuller one only lets more rows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each


def _hash() -> Column:
    return F.xxhash64("dispute_id")


def _marks(hashes: DataFrame) -> DataFrame:
    """The marks of a column ``id_hash``."""
    word = F.shiftright("id_hash", 6).bitwiseAND(F.lit(WORDS - 1)).alias("mark_word")
    return hashes.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(id_hash & 63 AS int)))").alias("marks"))


def marks_of(rows: DataFrame) -> DataFrame:
    """Marks for every ``dispute_id`` in ``rows``."""
    return _marks(rows.select(_hash().alias("id_hash")))


def marks_of_repeated(rows: DataFrame) -> DataFrame:
    """Marks for every ``dispute_id`` that several ``rows`` have; only hashes are shuffled.

    They are shuffled before they are counted.  Most numbers occur once, so counting them
    where they are read would save nothing and hold all numbers of a long file in one task.
    """
    hashes = rows.select(_hash().alias("id_hash")).repartition("id_hash")
    return _marks(hashes.groupBy("id_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def split(rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose number may be marked, and those whose number certainly isn't."""
    word = F.shiftright(_hash(), 6).bitwiseAND(F.lit(WORDS - 1))
    marked = F.coalesce(F.getbit("marks", _hash().bitwiseAND(F.lit(63))) == 1, F.lit(False))
    known = rows.join(F.broadcast(marks), word == F.col("mark_word"), "left")
    return known.where(marked).select(*rows.columns), known.where(~marked).select(*rows.columns)
