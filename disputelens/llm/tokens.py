"""Whole texts to token ids with a public tokenizer, repeated words encoded once.

Byte-level and word BPE tokenizers never merge across the point where white
space follows another character, nor where a punctuation mark follows a
letter.  A text is cut at those points; each distinct piece is encoded once per
worker process and then looked up.  Texts in which such cuts could matter (rare control
characters, a capital whose small form ends in a mark, text that Unicode
normalisation would change, the string of a special token) are encoded whole.
"""

from __future__ import annotations

import itertools
import os
import re
import sys
import types
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, ship_few_rows, stored

PIECE = re.compile(r" ?[^\W\d_]+(?=[\s!-/:-@\[-`{-~])| ?\S+|\s+(?!\S)|\s+")
UNSAFE = re.compile("[\x1c-\x1f\x85\u0130]")
CACHED_PIECES = 1_000_000  # entries (about 200 MB) kept per process
JOINED = 2_000  # plain words encoded in one call


def worker_state() -> dict:
    """What a Python worker process keeps from one task to the next."""
    return sys.modules.setdefault("_disputelens_worker", types.ModuleType("_disputelens_worker")).__dict__


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = worker_state().setdefault(("pieces", definition), {})

    def _learn(self, parts: list[str]) -> None:
        self._learn_words([p for p in parts if p[0] == " " and p[1:].isalpha()], "")
        self._learn_words([p for p in parts if p.isalpha()], ",")
        parts = [p for p in parts if p not in self.known]
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(parts, found))

    def _learn_words(self, words: list[str], between: str) -> None:
        """Encode words as one text and cut its ids where the tokenizer starts a new word."""
        step = 1 + len(between)
        for at in range(0, len(words), JOINED):
            some = words[at:at + JOINED]
            joined = self.tokenizer.encode(between.join(some), add_special_tokens=False)
            cuts = np.flatnonzero(np.diff(np.array([-1, *joined.word_ids, -1]))) * 4
            if len(cuts) == step * (len(some) - 1) + 2:
                ids, cuts = np.array(joined.ids, "<u4").tobytes(), cuts.tolist()
                self.known.update((p, ids[a:b]) for p, a, b in zip(some, cuts[::step], cuts[1::step]))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [[t] if UNSAFE.search(t) or not unicodedata.is_normalized("NFC", t) or any(s in t for s in self.special)
               else PIECE.findall(t) for t in texts]
        if len(self.known) > CACHED_PIECES:  # common words are met first, so the later half goes
            for piece in list(self.known)[CACHED_PIECES // 2:]:
                del self.known[piece]
        self._learn(list(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]


def pack_ids(ids: bytes) -> bytes:
    """Compress little-endian 32-bit ids; the low and high halves are stored apart."""
    halves = np.frombuffer(ids, "<u2")
    return pa.compress(np.concatenate([halves[::2], halves[1::2]]).tobytes(), codec="zstd", asbytes=True)


def unpack_ids(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_ids`` compressed."""
    halves = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), "<u2")
    return halves[:n].astype("<u4") | (halves[n:].astype("<u4") << 16)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int,
              id_column: str = "doc_id", text_column: str = "text",
              number: Callable[[np.ndarray, int], dict[str, np.ndarray]] | None = None,
              numbered: str = "") -> DataFrame:
    """Store ``(doc_id, n_tokens, packed)`` for every row; ``end_id`` follows each text.

    Null text counts as empty.  ``number`` may add whole-number columns, named
    in ``numbered``, from the token counts of successive rows of one task.
    The tokenizer file is read once here and sent to the tasks.
    """
    ship_few_rows(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = TextEncoder(definition.value), TaskContext.get().partitionId()
        for batch in pieces(batches):
            ids = [x + end for x in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            columns = {"doc_id": batch.column(0), "n_tokens": pa.array(counts),
                       "packed": pa.array([pack_ids(x) for x in ids], pa.binary())}
            if number:
                columns |= {k: pa.array(v, pa.int64()) for k, v in number(counts, part).items()}
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id bigint, n_tokens bigint, packed binary{numbered and ', ' + numbered}"
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    return stored(rows.mapInArrow(encode, schema), "tokens")
