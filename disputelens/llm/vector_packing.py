"""Pack instruction examples into training sequences under several limits at once.

A sequence holds so many tokens, so many segments and so many tokens that bear
loss.  Every task packs the examples it reads: of those waiting it adds the one
whose needs point most where the sequence has room left (the largest dot product
of both), until none fits whole.  What room is left is filled by cutting an
example, if possible one that is too long for any sequence.  A sequence that
can't be filled is cut back to a power of two, a length that needs no padding.
Nothing is shuffled, and a bounded number of tokens waits at any time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, ship_few_rows
from disputelens.llm.tokens import TextEncoder

WAITING_EXAMPLES = 500
WAITING_TOKENS = 1_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; ``tokens`` is also the length it is padded to."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Example:
    doc_id: int | None
    ids: np.ndarray
    prompt: int  # the leading ids that bear no loss
    start: int = 0

    def needs(self) -> tuple[int, int, int]:
        left = len(self.ids) - self.start
        return left, 1, min(left, len(self.ids) - self.prompt)

    def most(self, room: np.ndarray) -> int:
        """How many of the ids left fit into ``room``."""
        return int(min(len(self.ids) - self.start, room[0], max(self.prompt - self.start, 0) + room[2]))


class Packer:
    """Examples that wait for a place, and the sequences made from them."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.waiting: list[Example] = []
        self.needs = np.zeros((3, 2 * WAITING_EXAMPLES))

    def add(self, example: Example) -> None:
        n = len(self.waiting)
        if n == self.needs.shape[1]:
            self.needs = np.concatenate([self.needs, np.zeros_like(self.needs)], axis=1)
        self.needs[:, n] = example.needs()
        self.waiting.append(example)

    def _remove(self, at: int) -> Example:
        example, last = self.waiting[at], self.waiting.pop()
        if last is not example:
            self.waiting[at] = last
            self.needs[:, at] = self.needs[:, len(self.waiting)]
        return example

    def _to_cut(self, room: np.ndarray) -> int:
        """An example too long for a sequence, else the one that fills most of ``room``."""
        needs = self.needs[:, :len(self.waiting)]
        if needs[0].max() > self.limits[0]:
            return int(needs[0].argmax())
        usable = np.minimum(np.minimum(needs[0], room[0]), needs[0] - needs[2] + room[2])
        return int(usable.argmax())

    def sequence(self) -> list[tuple[Example, int]]:
        """The next sequence: examples and how many of their ids it takes."""
        room, chosen = self.limits.copy(), []
        needs = self.needs[:, :len(self.waiting)]
        too_long = np.count_nonzero(needs[0] > self.limits[0])
        # Some examples that are too long are kept to fill gaps, but not all that come.
        cut = needs[0].max() > 2 * self.limits[0] or 8 * too_long > len(self.waiting)
        while self.waiting and room[0] and room[1]:
            needs = self.needs[:, :len(self.waiting)]
            fits = (needs[0] <= room[0]) & (needs[2] <= room[2])
            if room[1] == 1:  # the last segment has to fill the sequence
                fits &= needs[0] == room[0]
            if not cut and fits.any():
                at = int((((room / self.limits**2) @ needs) * fits).argmax())
            else:
                at = self._to_cut(room)
            example = self.waiting[at]
            take = example.most(room)
            if not take:
                break
            self._remove(at)
            chosen.append((example, take))
            room -= [take, 1, max(0, example.start + take - max(example.start, example.prompt))]
            cut = False
        return self._trimmed(chosen, int(self.limits[0] - room[0]))

    def _trimmed(self, chosen: list[tuple[Example, int]], total: int) -> list[tuple[Example, int]]:
        """Put back what a sequence holds beyond a length without padding, and what was cut off."""
        excess = 0 if total == self.limits[0] else total - (1 << total.bit_length() - 1)
        kept = []
        for example, take in reversed(chosen):
            back = min(excess, take)
            excess -= back
            if take > back:
                kept.append((example, take - back))
            if example.start + take - back < len(example.ids):
                self.add(Example(example.doc_id, example.ids, example.prompt, example.start + take - back))
        return kept[::-1]

    def sequences(self, waiting: int = 0, tokens: int = 0) -> Iterator[list[tuple[Example, int]]]:
        """Pack until at most so many examples and tokens wait."""
        while len(self.waiting) > waiting or self.needs[0, :len(self.waiting)].sum() > tokens:
            yield self.sequence()


def pack_examples(examples: DataFrame, tokenizer_file: str, end_id: int = 1, limits: Limits = Limits(),
                  id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, start, length, loss_tokens, ids, doc_tokens, sequence_id, offset``.

    An example is its prompt, if there is such a column, its text and the end id;
    prompt and text are encoded apart, and only text and end id bear loss.
    ``ids`` holds the piece's ids as little-endian 32-bit integers, ``start``
    counts the example's ids before it and ``doc_tokens`` all of them.  Null text
    counts as empty; repeated rows are packed separately; other columns are
    ignored; an empty table gives no rows.
    """
    ship_few_rows(examples.sparkSession)
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence needs room for one token")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = examples.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def rows(sequences: Iterator[list[tuple[Example, int]]], numbers: Iterator[int]) -> Iterator[pa.RecordBatch]:
        out = []
        for sequence in sequences:
            number, offset = next(numbers), 0
            for e, take in sequence:
                stop = e.start + take
                out.append((e.doc_id, e.start, take, max(0, stop - max(e.start, e.prompt)), e.ids[e.start:stop].tobytes(),
                            len(e.ids), number, offset))
                offset += take
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import count

        from pyspark import TaskContext

        encoder, packer = TextEncoder(definition.value), Packer(limits)
        numbers = count(TaskContext.get().partitionId() << 40)
        for batch in pieces(batches):
            prompts, texts = (encoder.encode([t or "" for t in batch.column(c).to_pylist()]) for c in (1, 2))
            for doc_id, prompt, text in zip(batch.column(0).to_pylist(), prompts, texts):
                packer.add(Example(doc_id, np.frombuffer(prompt + text + end, "<u4"), len(prompt) // 4))
            yield from rows(packer.sequences(WAITING_EXAMPLES, WAITING_TOKENS), numbers)
        yield from rows(packer.sequences(), numbers)

    names = ["doc_id", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    prompt = F.col(prompt_column).cast("string") if prompt_column else F.lit(None).cast("string")
    return examples.select(F.col(id_column).cast("bigint").alias("doc_id"), prompt.alias("prompt"),
                           F.col(text_column).cast("string").alias("text")).mapInArrow(
        pack, ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in names))
