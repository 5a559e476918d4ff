"""Language identification by cross-parsing entropy.

For every language a suffix automaton of sample text knows all its substrings.
A text is parsed into phrases, each the longest run the sample contains; the
language whose sample explains the text with the fewest phrases, weighted by
what a reference into the sample costs, wins (Ziv and Merhav's cross-parsing).
All languages and many texts advance together through one transition table.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.llm.tables import ROWS_AT_ONCE, ship_few_rows

SAMPLE_TEXTS = 400  # about as many labelled texts per language are fetched to learn from
TEXT_CHARS = 2_000  # of which so many characters are used,
SAMPLE_CHARS = 30_000  # up to this total per language
LETTERS = 250  # most frequent letters told apart; the rest share one symbol
RUN = 1_024  # phrases end at these distances, so that long texts are parsed in parallel
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # symbol of each code point below 65,536; 0 for anything but a letter
    width: int
    roots: np.ndarray
    table: np.ndarray  # next state by state * width + symbol; ~state where a new phrase begins
    costs: np.ndarray  # of a phrase, by language


def _suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    return moves


def _to_symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """Letters as symbols; everything between two words is one separator."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    above = np.unique(points[points >= 0xFFFF])
    if len(above):  # emoji and other signs there are no letters
        points = np.where(np.isin(points, [p for p in above.tolist() if not chr(p).isalpha()]), 0, points)
    found = symbols[np.minimum(points, 0xFFFF)]
    return found[(found > 0) | np.append(True, found[:-1] > 0)]


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of the rows that have a text and a language.

    The sample is spread evenly over each language by a hash of the id.
    Without any such row the model knows no language.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().collect()  # a row per language
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    share = F.lit(0)
    for lang, n in sizes:
        share = F.when(F.col("lang") == lang, math.ceil(SAMPLE_TEXTS / n * (1 << 30))).otherwise(share)
    sample = (rows.where(draw < share).select("lang", draw.alias("draw"), F.substring("text", 1, TEXT_CHARS).alias("text"))
              .orderBy("draw", "text").limit(2 * SAMPLE_TEXTS * max(1, len(sizes))).collect())
    texts: dict[str, str] = {}
    for lang, _, text in sample:
        if len(texts.get(lang, "")) < SAMPLE_CHARS:
            texts[lang] = f"{texts.get(lang, '')} {text.lower()}"[:SAMPLE_CHARS]
    languages = sorted(texts)
    letters = Counter(c for t in texts.values() for c in t if c.isalpha() and ord(c) < 0xFFFF)
    symbols = np.zeros(0x10000, np.uint8)
    symbols[[c for c in range(0xFFFF) if chr(c).isalpha()]] = min(len(letters), LETTERS) + 1
    symbols[0xFFFF] = min(len(letters), LETTERS) + 1  # rare letters and all letters above
    for i, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:LETTERS]):
        symbols[ord(letter)] = i + 1
    width = min(len(letters), LETTERS) + 2
    tables, roots, costs, first = [], [], [], 0
    for lang in languages:
        own = _to_symbols(texts[lang], symbols)
        moves = _suffix_automaton(own.tolist())
        restart = np.full(width, first)
        restart[list(moves[0])] = np.array(list(moves[0].values()), np.int64) + first
        table = np.tile(~restart, (len(moves), 1))
        for state, out in enumerate(moves):
            for symbol, target in out.items():
                table[state, symbol] = target + first
        tables.append(table.astype(np.int32))
        roots.append(first)
        costs.append(math.log2(len(own) + 2))
        first += len(moves)
    return LanguageModel(languages, symbols, width, np.array(roots, np.int32),
                         np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32), np.array(costs))


def count_phrases(texts: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language."""
    runs = [(i, t[at:at + RUN]) for i, t in enumerate(texts) for at in range(0, len(t), RUN)]
    runs.sort(key=lambda r: -len(r[1]))
    phrases = np.zeros((len(texts), len(model.languages)))
    if not runs:
        return phrases
    lengths = np.array([len(r) for _, r in runs])
    grid = np.zeros((lengths[0], len(runs)), np.int32)
    for k, (_, run) in enumerate(runs):
        grid[:len(run), k] = run
    state = np.repeat(model.roots[:, None], len(runs), 1)
    begun = np.ones(state.shape, np.int32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    for step, n in zip(grid, active.tolist()):
        after = model.table[state[:, :n] * model.width + step[:n]]
        begun[:, :n] -= after >> 31
        state[:, :n] = after ^ (after >> 31)
    np.add.at(phrases, [i for i, _ in runs], begun.T)
    return phrases


def guess_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    Null text, or text without a letter, is ``und`` with score 0.  The score is
    the share by which the winner's cost lies below the runner-up's.
    """
    spark = SparkSession.getActiveSession()
    ship_few_rows(spark)
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def guess(column: pa.Array) -> pa.Array:
        known, out = LanguageModel(**shared.value), []
        for at in range(0, len(column), ROWS_AT_ONCE):
            texts = [_to_symbols(t or "", known.symbols) for t in column.slice(at, ROWS_AT_ONCE).to_pylist()]
            if not known.languages:
                out += [(UNKNOWN, 0.0)] * len(texts)
                continue
            cost = count_phrases(texts, known) * known.costs
            best = cost.argmin(1)
            ranked = np.sort(cost, 1)
            for i, t in enumerate(texts):
                if not t.any():
                    out.append((UNKNOWN, 0.0))
                else:
                    second = ranked[i, 1] if len(known.languages) > 1 else math.inf
                    out.append((known.languages[best[i]], float(1 - ranked[i, 0] / second)))
        return pa.StructArray.from_arrays([pa.array([o[0] for o in out], pa.string()),
                                           pa.array([o[1] for o in out], pa.float64())], ["lang_pred", "score"])

    return guess(text)
