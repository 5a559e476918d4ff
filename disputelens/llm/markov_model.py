"""A hidden Markov language model trained on the whole corpus.

Words are grouped into classes: frequent words have a class each, all others
share one by their last letters.  Latent states emit classes; a word's
probability within a shared class comes from its count, which is joined in, so
the vocabulary may grow without bound while the model stays small.

Training is Baum-Welch: every task runs scaled forward and backward recursions
over its documents and returns expected counts, which Spark adds up.  Scoring
is the exact forward recursion over each whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, stored

STATES = 8
FREQUENT = 8_000  # words with a class of their own
SHARED = 1_024  # classes of all other words
ENDING = 3  # bytes of a word that choose its shared class
ROUNDS = 8
SPAN = 128  # tokens that one recursion of the training covers
HELD_WORDS = 1_000_000  # distinct words a task counts before it passes them on
END = b""


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and one end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                          names=["word", "n"])

    seen: Counter[bytes] = Counter()
    for batch in pieces(batches):
        for text in batch.column("text").to_pylist():
            seen.update(tokens_of(text))
        if len(seen) > HELD_WORDS:
            yield passed_on()
            seen.clear()
    yield passed_on()


class WordClasses(dict):
    """Class of every word: 0 for the end token, then the frequent words, then the shared classes."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({w: i + 1 for i, w in enumerate(frequent)})
        self[END] = 0
        self.own = len(frequent) + 1

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            for other in [w for w, c in self.items() if c >= self.own]:
                del self[other]
        found = self[word] = self.own + zlib.crc32(word[-ENDING:]) % SHARED
        return found


def expected_counts(spans: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray,
                    emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of ``spans`` (time x span), sorted by falling length."""
    time, n = spans.shape
    active = np.searchsorted(-lengths, -np.arange(time), "left")
    ahead = np.zeros((time, n, len(start)))
    scale = np.ones((time, n))
    for t in range(time):
        k = active[t]
        now = emit[spans[t, :k]] * (start if t == 0 else ahead[t - 1, :k] @ move)
        scale[t, :k] = now.sum(1)
        ahead[t, :k] = now / scale[t, :k, None]
    moves = np.zeros_like(move)
    emitted = np.zeros_like(emit)
    behind = np.ones((n, len(start)))
    for t in range(time - 1, -1, -1):
        k = active[t]
        state = ahead[t, :k] * behind[:k]
        for s in range(len(start)):
            emitted[:, s] += np.bincount(spans[t, :k], state[:, s], len(emit))
        if t:
            seen = emit[spans[t, :k]] * behind[:k] / scale[t, :k, None]
            moves += ahead[t - 1, :k].T @ seen
            behind[:k] = seen @ move.T
    return (ahead[0] * behind).sum(0), moves * move, emitted


def log_likelihood(texts: list[np.ndarray], start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence, by the scaled forward recursion."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    flat, first = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
    total, state = np.zeros(len(texts)), np.tile(start, (len(texts), 1))
    for t in range(lengths[0]):
        k = int(np.searchsorted(-lengths, -t, "left"))
        state = emit[flat[first[:k] + t]] * (state[:k] @ move if t else state[:k])
        scale = state.sum(1)
        state /= scale[:, None]
        total[:k] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def _train(coded: DataFrame, unigram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and emission probabilities after Baum-Welch over all ``classes``."""
    size, random = len(unigram), np.random.default_rng(7)
    start = np.full(STATES, 1 / STATES)
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    emit = unigram[:, None] * random.gamma(0.5, size=(size, STATES)) + 1e-3 * unigram[:, None]
    emit /= emit.sum(0)
    columns = [f"s{i}" for i in range(STATES)]
    for _ in range(ROUNDS):
        model = coded.sparkSession.sparkContext.broadcast((start, move, emit))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            begin, change, output = model.value
            total = np.zeros((size + STATES + 1, STATES))
            for batch in pieces(batches, 2_048):
                spans = [t[at:at + SPAN] for t in (np.frombuffer(pa.decompress(c, 2 * n, codec="zstd"), "<u2") for c, n in zip(
                    batch.column("classes").to_pylist(), batch.column("n_tokens").to_pylist())) for at in range(0, len(t), SPAN)]
                spans.sort(key=lambda s: -len(s))
                for at in range(0, len(spans), 4_096):
                    own = spans[at:at + 4_096]
                    grid = np.zeros((len(own[0]), len(own)), np.int64)
                    for i, span in enumerate(own):
                        grid[:len(span), i] = span
                    starts, moves, emitted = expected_counts(grid, np.array([len(s) for s in own]), begin, change, output)
                    total[:size] += emitted
                    total[size:-1] += moves
                    total[-1] += starts
            rows = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, i]) for i in range(STATES))],
                                             names=["row", *columns])

        counts = np.zeros((size + STATES + 1, STATES))
        summed = (coded.select("n_tokens", "classes").mapInArrow(expect, "row bigint, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("row").agg(*[F.sum(c) for c in columns]))
        for row, *values in summed.collect():  # one row per class and state
            counts[row] = values
        start = (counts[-1] + 1) / (counts[-1] + 1).sum()
        move = (counts[size:-1] + 1) / (counts[size:-1] + 1).sum(1, keepdims=True)
        emit = counts[:size] + unigram[:, None]
        emit /= emit.sum(0)
    return start, move, emit


def score_texts(docs: DataFrame, trained_on: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of those for which ``trained_on`` holds.

    Returns ``doc_id, trained_on, n_tokens, n_known, train_tokens, base_score,
    score`` per row.  Scores are log10 probabilities; ``base_score`` is that of
    a unigram model with add-one smoothing.  Null text is empty: its only token
    is the end.  A null condition counts as false.  Without training rows all
    words are unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("doc_id"),
                       F.coalesce(trained_on, F.lit(False)).alias("trained_on"), F.col(text_column).cast("string").alias("text"))
    counts = stored(rows.where("trained_on").select("text").mapInArrow(_count, "word binary, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    frequent = counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    ends = counts.where(F.length("word") == 0).select("n").first()
    known = np.array([ends.n if ends else 0, *(r.n for r in frequent)], np.float64)
    names = spark.createDataFrame([(r.word,) for r in frequent], "word binary")
    shared = np.zeros((SHARED, 2))
    others = counts.where(F.length("word") > 0).join(F.broadcast(names), "word", "left_anti")  # at most FREQUENT rows
    ending = F.substring("word", -ENDING, ENDING)
    whole = F.when(F.length("word") < ENDING, F.col("word")).otherwise(ending)
    for kind, n, words in others.groupBy(F.crc32(whole) % SHARED).agg(F.sum("n"), F.count("n")).collect():
        shared[kind] = n, words
    model = spark.sparkContext.broadcast(([bytes(r.word) for r in frequent], known, shared.sum(1) + 1))
    floor = np.log10(total + distinct + 1)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, count, mass = model.value
        classes = WordClasses(words)
        logs, inner = np.log10(count + 1), np.log10(mass)
        for batch in pieces(batches):
            out = []
            for text in batch.column("text").to_pylist():
                tokens = tokens_of(text)
                own = np.fromiter(map(classes.__getitem__, tokens), np.int64, len(tokens))
                rare = np.flatnonzero(own >= classes.own)
                usual = own[own < classes.own]
                tail = Counter([tokens[i] for i in rare.tolist()])
                out.append((len(own), pa.compress(own.astype("<u2").tobytes(), codec="zstd", asbytes=True),
                            int((count[usual] > 0).sum()), float(logs[usual].sum()), float(inner[own[rare] - classes.own].sum()),
                            [{"word": w, "n": n} for w, n in tail.items()]))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.float64(),
                     pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "trained_on")), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                names=["row", "doc_id", "trained_on", "n_tokens", "classes", "usual_known", "usual_logs", "rare_mass", "rare"])

    coded = stored(rows.mapInArrow(code, "row bigint, doc_id bigint, trained_on boolean, n_tokens bigint, classes binary, "
                                         "usual_known bigint, usual_logs double, rare_mass double, "
                                         "rare array<struct<word: binary, n: bigint>>"), "coded-texts")
    unigram = np.concatenate([known, shared[:, 0]]) + 1
    trained = spark.sparkContext.broadcast(_train(coded.where("trained_on"), unigram / unigram.sum()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2_048):
            texts = [np.frombuffer(pa.decompress(c, 2 * n, codec="zstd"), "<u2") for c, n in zip(
                batch.column("classes").to_pylist(), batch.column("n_tokens").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in plain), pa.array(log_likelihood(texts, *trained.value))], names=[*plain, "sequence"])

    plain = ["row", "doc_id", "trained_on", "n_tokens", "usual_known", "usual_logs", "rare_mass"]
    scored = coded.select(*plain, "classes").mapInArrow(
        score, "row bigint, doc_id bigint, trained_on boolean, n_tokens bigint, usual_known bigint, usual_logs double, "
               "rare_mass double, sequence double")
    rare = (coded.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "trained_on", "n_tokens", (F.col("usual_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("usual_logs") + logs - F.col("n_tokens") * F.lit(float(floor))).alias("base_score"),
        (F.col("sequence") + logs - F.col("rare_mass")).alias("score"))
