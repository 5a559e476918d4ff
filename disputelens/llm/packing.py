"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut, so what remains to be packed is
at most one piece per document.  How to combine pieces depends on their lengths
alone, so it is decided on the count of each length (at most ``capacity``
numbers, whatever the corpus size), and each piece then looks up its place:

1. start a sequence with the longest length left;
2. if one, two or three available lengths sum to exactly the gap, take them;
   sums are found in an index of the lengths and of their pair sums;
3. otherwise add the longest length that fits, and look again;
4. repeat the combination as often as its lengths are available.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces
from disputelens.llm.tokens import tokenized, unpack_ids

CAPACITY = 4096


class LengthIndex:
    """Availability of each length, and how many pairs of available lengths give each sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        there = (self.left > 0).astype(np.int64)
        self.pairs = np.convolve(there, there)[:len(counts)]

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if n and not self.left[length]:
            partners = np.flatnonzero(self.left[:len(self.left) - length] > 0)
            self.pairs[partners + length] -= 2
            if 2 * length < len(self.pairs):
                self.pairs[2 * length] -= 1

    def pair(self, gap: int, left: np.ndarray) -> list[int]:
        """Two lengths that sum to ``gap``, the longer one as long as possible."""
        low = left[1:gap // 2 + 1]
        both = (low > 0) & (left[gap - 1:gap - 1 - len(low):-1] > 0) if len(low) else low > 0
        if gap % 2 == 0 and len(both) and left[gap // 2] < 2:
            both[-1] = False
        found = int(np.argmax(both)) if both.any() else -1
        return [gap - found - 1, found + 1] if found >= 0 else []

    def exact(self, gap: int, left: np.ndarray) -> list[int]:
        """One, two or three available lengths that sum to ``gap``."""
        if left[gap] > 0:
            return [gap]
        if self.pairs[gap] > 0 and (found := self.pair(gap, left)):
            return found
        firsts = np.flatnonzero((left[1:gap] > 0) & (self.pairs[gap - 1:0:-1] > 0)) + 1
        for first in firsts[::-1].tolist():
            left[first] -= 1
            found = self.pair(gap - first, left)
            left[first] += 1
            if found:
                return [first, *found]
        return []


def plan_sequences(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """``(length, first_rank, repeats, first_sequence, offset)`` for every place.

    ``counts[n]`` pieces have length ``n``; the last index is the capacity.
    Pieces of one length are ranked from 0; ranks ``first_rank`` up to
    ``first_rank + repeats`` go to that offset of successive sequences.
    """
    index, capacity = LengthIndex(counts), len(counts) - 1
    places, ranks, sequence = [], Counter(), 0
    longest = capacity
    while True:
        while longest and not index.left[longest]:
            longest -= 1
        if not longest:
            return places
        left, chosen, gap = index.left.copy(), [longest], capacity - longest
        left[longest] -= 1
        while gap:
            more = index.exact(gap, left)
            if not more:
                fits = np.flatnonzero(left[1:gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1]) + 1]
            for length in more:
                left[length] -= 1
                gap -= length
            chosen += more
        uses = Counter(chosen)
        repeats = min(int(index.left[length]) // n for length, n in uses.items())
        offset = 0
        for length in chosen:
            places.append((length, ranks[length], repeats, sequence, offset))
            ranks[length] += repeats
            offset += length
        for length, n in uses.items():
            index.take(length, n * repeats)
        sequence += repeats


class PieceNumbers:
    """Numbers the last pieces of each length, and the full pieces, within one task."""

    def __init__(self, capacity: int):
        self.capacity, self.full, self.seen = capacity, 0, np.zeros(capacity + 1, np.int64)

    def __call__(self, counts: np.ndarray, part: int) -> dict[str, np.ndarray]:
        tail = counts % self.capacity
        order = np.argsort(tail, kind="stable")
        ranked = tail[order]
        nth = np.empty(len(tail), np.int64)
        nth[order] = np.arange(len(tail)) - np.searchsorted(ranked, ranked) + self.seen[ranked]
        self.seen += np.bincount(tail, minlength=self.capacity + 1)
        full = counts // self.capacity
        before = self.full + np.cumsum(full) - full
        self.full += int(full.sum())
        return {"part": np.full(len(tail), part), "tail": tail, "nth": nth, "full_before": before}


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers;
    ``start`` counts the document's ids before the piece.  Null text is packed
    as an empty one (the end id alone); repeated rows are packed separately;
    other columns are ignored; an empty table gives no rows.
    """
    tokens = tokenized(docs, tokenizer_file, end_id, id_column, text_column, PieceNumbers(capacity),
                       "part bigint, tail bigint, nth bigint, full_before bigint")
    # Pieces of one length are ranked across tasks by adding the counts of earlier tasks.
    per_task = tokens.where("tail > 0").groupBy("tail", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("tail", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("tail").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    places = np.array(plan_sequences(counts), np.int64).reshape(-1, 5)
    places = docs.sparkSession.sparkContext.broadcast(places[np.lexsort((places[:, 1], places[:, 0]))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = places.value
        starts = plan[:, 0] << 48 | plan[:, 1]
        for batch in pieces(batches, 64):
            out = []
            for r in batch.to_pylist():
                ids = unpack_ids(r["packed"], r["n_tokens"])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    if len(own) == capacity:  # alone in its sequence; packed ones count up from 0
                        sequence, offset = -1 - (r["part"] << 40 | r["full_before"] + piece), 0
                    else:
                        rank = r["nth"] + r["first"]
                        at = np.searchsorted(starts, r["tail"] << 48 | rank, "right") - 1
                        sequence, offset = int(plan[at, 3] + rank - plan[at, 1]), int(plan[at, 4])
                    out.append((r["doc_id"], piece, start, len(own), own.tobytes(), sequence, offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return tokens.join(first, ["tail", "part"], "left").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
               "sequence_id bigint, offset bigint")
