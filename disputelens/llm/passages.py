"""Passages that repeat across documents, exact or with small changes.

Seeds are hashes of every four successive words: fifty words of which forty
are unchanged share several, however the changes are spread.  Every seed is
linked to the first document that has it, not to all others, so a passage in n
documents costs n links.  The links of a document to an earlier one are chained
where they keep their order on both sides, and the texts along each chain are
aligned word by word.

The first document with a seed may share no more than a phrase.  Places that no
passage found so far explains are therefore linked again by keys that span a
whole passage, first by all its words, then by three seeds drawn from it anew
in every round, until a round finds nothing.  Only seeds near such places take
part in the draws; without the others the same windows share a key.

A corpus has as many seeds as words, so they travel in compressed blocks, each
with the seeds that many documents have in one range of hashes, not as rows.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import pieces, ship_few_rows, stored
from disputelens.llm.words import GOLD, mix, shingles, word_hashes

SEED_WORDS = 4
STEP = 8  # of a run of successive seeds, every so many are chained, and the last
SEED_GAIN = 6.0  # words that a seed is worth in a chain
GAP_COST = 0.1  # per word skipped on either side
MAX_GAP = 40  # words without a seed end a passage
MARGIN = 400  # bytes read beyond the outer seeds to find where a passage really ends
SEEDS_AT_ONCE = 1_000_000  # packed together, so that blocks stay long when there are many ranges
RANGE_BYTES = 8_000_000  # of text, whose seeds one task compares at a time
PARTS = 8  # of such a range, sorted one after the other to save memory
KEY_BITS = np.uint64(40)  # told apart within a range; equal keys of unlike words fail the alignment

PLACE = {"key": np.uint64, "doc_id": np.int64, "word": np.int32, "byte": np.int32, "open": np.int8}
LINK = {"doc_id": np.int64, "word": np.int32, "byte": np.int32,
        "source_id": np.int64, "source_word": np.int32, "source_byte": np.int32}
MARKED = LINK | {"near": np.int8}


def _packed(values: np.ndarray, kind: type) -> bytes:
    """A column as compressed bytes: steps between values (keys as they are), first bytes first."""
    values = values.astype(kind)
    steps = values if kind is np.uint64 else np.diff(values, prepend=kind(0))
    return zstandard.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes(), 1)


def _unpacked(data: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of a packed column, one row after the other."""
    out = [np.zeros(0, kind)]
    for packed in data:
        planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
        steps = np.ascontiguousarray(planes.T).view(kind).ravel()
        out.append(steps if kind is np.uint64 else np.cumsum(steps, dtype=kind))
    return np.concatenate(out)


def _blocks(number: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, type]) -> pa.RecordBatch:
    """One row per distinct ``number`` with the packed columns of its values, in their order."""
    order = np.argsort(number, kind="stable")
    cuts = np.flatnonzero(np.diff(number[order])) + 1
    parts = [part for part in np.split(order, cuts) if len(part)]
    return pa.RecordBatch.from_arrays(
        [pa.array([int(number[part[0]]) for part in parts], pa.int32()),
         *(pa.array([_packed(columns[name][part], kind) for part in parts], pa.binary()) for name, kind in kinds.items())],
        names=["block", *kinds])


def _schema(kinds: dict[str, type]) -> str:
    return ", ".join(["block int", *(f"{name} binary" for name in kinds)])


def _block_of(values: np.ndarray, blocks: int) -> np.ndarray:
    return (values % np.uint64(blocks)).astype(np.min_scalar_type(blocks))


def _by_key(key: np.ndarray, columns: dict[str, np.ndarray], blocks: int) -> pa.RecordBatch:
    """Places packed by ranges of their 64-bit keys."""
    return _blocks(_block_of(key >> KEY_BITS, blocks), columns | {"key": key & ((np.uint64(1) << KEY_BITS) - np.uint64(1))}, PLACE)


def _by_document(links: dict[str, np.ndarray], blocks: int) -> pa.Table:
    """Links packed by blocks of documents; places of sources as distances, which are mostly equal."""
    return pa.Table.from_batches([_blocks(_block_of(mix(links["doc_id"].view(np.uint64)), blocks), _distances(links), LINK)])


def _distances(links: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return links | {"source_word": links["source_word"] - links["word"], "source_byte": links["source_byte"] - links["byte"]}


def _seeds(blocks: int):
    def packed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, ids, words, places = (np.concatenate(values) for values in zip(*found))
        return _by_key(key, {"doc_id": ids, "word": words, "byte": places, "open": np.ones(len(key), np.int8)}, blocks)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in pieces(batches, 2 * 256):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                hashes, starts, _ = word_hashes(text.as_py())
                if doc is not None and len(hashes) >= SEED_WORDS:
                    keys = shingles(hashes, SEED_WORDS)
                    found.append((keys, np.full(len(keys), doc, np.int64), np.arange(len(keys), dtype=np.int32),
                                  starts[:len(keys)].astype(np.int32)))
                    waiting += len(keys)
                if waiting >= SEEDS_AT_ONCE:
                    yield packed(found)
                    found, waiting = [], 0
        if found:
            yield packed(found)
    return seeds


def _earliest(blocks: int, in_turn: bool):
    """Link the open places of every key that several documents have to its first place.

    ``in_turn`` links the places of one document to all those in the first
    document, one after the other and then from the start, so that a word
    said over and over makes few long chains.
    """
    def links(key: np.ndarray, doc: np.ndarray, word: np.ndarray, byte: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        order = np.lexsort((word, doc, key))
        starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(order) else order
        sizes = np.diff(np.append(starts, len(order)))
        first = np.repeat(starts, sizes)
        if in_turn and len(order):
            fresh = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(key[order]) != 0))
            runs = np.flatnonzero(fresh)
            lengths = np.diff(np.append(runs, len(order)))
            number = np.arange(len(order)) - np.repeat(runs, lengths)
            first = first + number % np.repeat(lengths[np.searchsorted(runs, starts)], sizes)
        first = order[first]
        shared = np.repeat(doc[order[starts]] < doc[order[starts + sizes - 1]], sizes) & (wanted[order] == 1)
        own, first = order[shared], first[shared]
        return {"doc_id": doc[own], "word": word[own], "byte": byte[own], "source_id": doc[first],
                "source_word": word[first], "source_byte": byte[first]}

    def earliest(table: pa.Table) -> pa.Table:
        places = {name: _unpacked(table.column(name), kind) for name, kind in PLACE.items()}
        part = (places["key"] >> (KEY_BITS - np.uint64(8))).astype(np.uint8) % PARTS
        found = []
        for number in range(PARTS):  # equal keys lie in the same part
            chosen = np.flatnonzero(part == number)
            if not len(chosen):
                continue
            key = places["key"][chosen]
            order = np.argsort(key)
            same = np.diff(key[order]) == 0
            several = chosen[order[np.append(same, False) | np.append(False, same)]]  # most keys occur once
            found.append(links(*(values[several] for values in places.values())))
        del places, part
        joined = {name: np.concatenate([some.pop(name) for some in found]) for name in LINK}
        by_place = np.lexsort((joined["word"], joined["doc_id"]))
        for name in joined:
            joined[name] = joined[name][by_place]
        return _by_document(joined, blocks)
    return earliest


def _links(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    links = {name: _unpacked(table.column(name), kind) for name, kind in LINK.items()}
    links["source_word"] += links["word"]
    links["source_byte"] += links["byte"]
    return links


def _gathered(table: pa.Table) -> pa.Table:
    """All links of a block of documents in one row, in the order of the texts."""
    columns = {name: _unpacked(table.column(name), kind) for name, kind in LINK.items()}
    order = np.lexsort((columns["word"], columns["doc_id"]))
    block = np.full(len(order), table.column("block")[0].as_py(), np.int32)
    return pa.Table.from_batches([_blocks(block, {name: values[order] for name, values in columns.items()}, LINK)])


def _linked(places: DataFrame, blocks: int, in_turn: bool, purpose: str) -> DataFrame:
    """Links from packed places to the first document with the same key, by blocks of documents."""
    return _gathered_links(places.groupBy("block").applyInArrow(_earliest(blocks, in_turn), _schema(LINK)), purpose)


def _gathered_links(links: DataFrame, purpose: str) -> DataFrame:
    return stored(links.groupBy("block").applyInArrow(_gathered, _schema(LINK)), purpose)


def chain_matches(own: list[int], other: list[int]) -> list[list[int]]:
    """Best chains of matches whose word positions rise on both sides, as lists of indexes.

    Matches come ordered by ``own``, then by falling ``other``.  A Fenwick tree
    over the ``other`` positions keeps the best chain that ends before each.
    """
    ranks = sorted(set(other))
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, before = [], []
    for i, (a, b) in enumerate(zip(own, other)):
        rank = bisect_left(ranks, b)
        best, at = (-1e18, -1), rank
        while at:  # chains ending at a smaller position
            best = max(best, tree[at])
            at &= at - 1
        reach = best[0] - GAP_COST * (a + b)
        score.append(SEED_GAIN + max(0.0, reach))
        before.append(best[1] if reach > 0 else -1)
        entry, at = (score[i] + GAP_COST * (a + b), i), rank + 1
        while at <= len(ranks):
            tree[at] = max(tree[at], entry)
            at += at & -at
    chains, used = [], set()
    for i in sorted(range(len(own)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            if chain and max(own[chain[-1]] - own[i], other[chain[-1]] - other[i]) > MAX_GAP:
                chains.append(chain[::-1])
                chain = []
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


CHAINS = ("doc_id bigint, source_id bigint, first bigint, last bigint, source_first bigint, source_last bigint, "
          "at array<int>, source_at array<int>")


def _chained(fewest: int):
    """Chains of at least ``fewest`` linked places between each document and each of its sources.

    A place may have several links, as when a word is said over and over, but counts once.
    """
    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            doc, word, byte, source, source_word, source_byte = _links(batch).values()
            order = np.flatnonzero(source != doc)
            order = order[np.lexsort((-source_word[order], word[order], source[order], doc[order]))]
            pairs = np.flatnonzero((np.diff(doc[order]) != 0) | (np.diff(source[order]) != 0)) + 1
            out = []
            for start, end in itertools.pairwise([0, *pairs.tolist(), len(order)]):
                if end - start < fewest:
                    continue
                hits = order[start:end]
                goes_on = (np.diff(word[hits]) == 1) & (np.diff(source_word[hits]) == 1)
                starts = np.flatnonzero(np.append(True, ~goes_on))
                within = np.arange(len(hits)) - np.repeat(starts, np.diff(np.append(starts, len(hits))))
                kept = hits[(within % STEP == 0) | np.append(~goes_on, True)]
                own, other = word[kept], source_word[kept]
                linked = np.unique(word[hits])
                for chain in chain_matches(own.tolist(), other.tolist()):
                    first, last = kept[chain[0]], kept[chain[-1]]
                    if np.searchsorted(linked, word[last], "right") - np.searchsorted(linked, word[first]) >= fewest:
                        out.append((doc[first], source[first], byte[first], byte[last], source_byte[first], source_byte[last],
                                    own[chain] - own[chain[0]], other[chain] - other[chain[0]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], pa.list_(pa.int32()) if i > 5 else pa.int64()) for i in range(8)],
                names=["doc_id", "source_id", "first", "last", "source_first", "source_last", "at", "source_at"])
    return chained


def _explained(doc: np.ndarray, byte: np.ndarray, spans: list[dict]) -> np.ndarray:
    """Which places, ordered by document and byte, lie in one of the passages found."""
    docs, rank = np.unique(doc, return_inverse=True)
    at = (rank.astype(np.int64) << 32) + byte
    depth = np.zeros(len(at) + 1, np.int64)
    if spans:
        owner, start, end = (np.array([s[name] for s in spans], np.int64) for name in ("doc_id", "start", "end"))
        owner = np.searchsorted(docs, owner) << 32
        np.add.at(depth, np.searchsorted(at, owner + start), 1)
        np.add.at(depth, np.searchsorted(at, owner + end), -1)
    return np.cumsum(depth)[:-1] > 0


def _lined_up(doc: np.ndarray, word: np.ndarray, span: int) -> tuple[np.ndarray, int]:
    """Positions of all places of a block, one text after the other, so far apart that no window spans two."""
    ends = np.append(np.flatnonzero(np.diff(doc)), len(doc) - 1)
    room = word[ends].astype(np.int64) + 1 + span
    return word + np.repeat(np.cumsum(room) - room, np.diff(np.append(-1, ends))), int(room.sum())


def _seed_ids(links: dict[str, np.ndarray]) -> np.ndarray:
    """A seed is known by the first place that has it."""
    return mix(links["source_id"].view(np.uint64) * GOLD + links["source_word"].astype(np.uint64))


def _marked_near_open(span: int, blocks: int):
    """Links by their seeds, marked where a window of ``span`` words may still repeat an earlier one.

    Such a window has three seeds that earlier documents have, and no passage explains all of them.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            links = _links(batch)
            doc = links["doc_id"]
            at, size = _lined_up(doc, links["word"], span)
            earlier = links["source_id"] != doc
            unexplained = earlier & ~_explained(doc, links["byte"], batch.column("spans")[0].as_py() or [])
            enough = np.ones(size + 1 - span, bool)
            for places, fewest in ((earlier, 3), (unexplained, 1)):
                count = np.zeros(size + 1, np.int32)
                count[at[places] + 1] = 1
                count = np.cumsum(count, dtype=np.int32)
                enough &= count[span:] - count[:-span] >= fewest
            windows = np.append(0, np.cumsum(enough, dtype=np.int32))  # that begin before each position
            near = earlier & (windows[np.minimum(at + 1, len(enough))] > windows[np.maximum(at + 1 - span, 0)])
            yield _blocks(_block_of(_seed_ids(links) >> KEY_BITS, blocks), _distances(links) | {"near": near}, MARKED)
    return marked


def _with_marked_seeds(blocks: int):
    """All links of the seeds that are marked anywhere, by blocks of documents."""
    def kept(table: pa.Table) -> pa.Table:
        links = _links(table)
        seeds = _seed_ids(links)
        wanted = np.isin(seeds, np.unique(seeds[_unpacked(table.column("near"), MARKED["near"]) == 1]))
        return _by_document({name: values[wanted] for name, values in links.items()}, blocks)
    return kept


def _wide_keys(min_words: int, turn: int, blocks: int):
    """Keys over ``min_words`` words each, from the seeds that several documents have.

    Turn 0 takes all words; later turns one seed drawn from each third, and
    windows that draw the same seeds share a key.
    """
    span = max(3, min_words - SEED_WORDS + 1)
    third = span // 3
    none = np.uint64(2 ** 64 - 1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            links = _links(batch)
            doc, word, byte = links["doc_id"], links["word"], links["byte"]
            explained = _explained(doc, byte, batch.column("spans")[0].as_py() or [])
            at, size = _lined_up(doc, word, span)
            place, seeds, drawn = np.zeros(size, np.int64), np.zeros(size, np.uint64), np.full(size, none)
            place[at] = np.arange(len(at))
            seeds[at] = _seed_ids(links)
            drawn[at] = mix(seeds[at] + np.uint64(turn) * GOLD)
            if turn:
                least = np.arange(size - third + 1) + np.lib.stride_tricks.sliding_window_view(drawn, third).argmin(1)
                trio = np.stack([least[:-2 * third], least[third:-third], least[2 * third:]])
                good = (drawn[trio] != none).all(0)
                good[1:] &= (np.diff(trio) != 0).any(0)
                one, two, three = trio[:, good]
                key = mix((seeds[one] * GOLD + seeds[two]) * GOLD + seeds[three])
                key = np.concatenate([key, mix(key + GOLD)])
                own = place[np.concatenate([one, three])]
                wanted = np.tile(~explained[place[trio[:, good]]].all(0), 2)
            else:
                gaps = np.append(0, np.cumsum(drawn == none))
                full = np.flatnonzero(gaps[span:] == gaps[:-span])
                key, own = shingles(seeds, span)[full], place[full]
                wanted = ~(explained[own] & explained[place[full + span - 1]])
            yield _by_key(key, {"doc_id": doc[own], "word": word[own], "byte": byte[own], "open": wanted}, blocks)
    return keys


def _common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short word lists."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == word))
        row = np.maximum.accumulate(row)
    return int(row[-1])


def _extension(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word lists go on alike from their start, and the equal words on the way."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    gain = np.cumsum(np.where(same, 1, -2))
    best = int(gain.argmax()) if n else 0
    return (best + 1, int(same[:best + 1].sum())) if n and gain[best] > 0 else (0, 0)


def alike_stretches(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, min_words: int,
                    threshold: float) -> list[tuple[int, int, int, int, float]]:
    """Stretches of two word lists that are long and alike enough, along equal places ``i`` and ``j``.

    That is the whole way if it passes; otherwise the longest part that does,
    and then what passes before and after it.
    """
    own, other, size = a.tobytes(), b.tobytes(), a.itemsize
    gaps = [(0, 0, 0, 0, 0, 0)]  # equal words, words, and how far both sides go on alike from the end and from the start
    for p, q, s, t in zip(i.tolist(), i[1:].tolist(), j.tolist(), j[1:].tolist()):
        if own[p * size:q * size] == other[s * size:t * size]:
            gaps.append((q - p,) * 6)
        else:
            x, y = a[p:q], b[s:t]
            gaps.append((_common_words(x, y), max(q - p, t - s), *_extension(x[::-1], y[::-1]), *_extension(x, y)))
    table = np.array(gaps, np.int64)
    equal, longer = np.cumsum(table[:, 0]), np.cumsum(table[:, 1])
    # What a stretch that ends at a place gains from the words up to the next one.
    back, ahead = table[:, 2:4].copy(), np.roll(table[:, 4:6], -1, 0)
    back[0] = _extension(a[:i[0]][::-1], b[:j[0]][::-1])
    ahead[-1] = _extension(a[i[-1]:], b[j[-1]:])
    begin = equal - threshold * longer - (back[:, 1] - threshold * back[:, 0])
    finish = equal - threshold * longer + (ahead[:, 1] - threshold * ahead[:, 0])
    found, waiting = [], [(0, len(i) - 1, True)]
    while waiting:
        x, y, whole = waiting.pop()
        if not whole:  # for every end the first begin from where enough words are equal
            lowest = np.minimum.accumulate(begin[x:y + 1])
            starts = x + np.searchsorted(-lowest, -finish[x:y + 1] - 1e-9)
            ends = np.arange(x, y + 1)
            usable = starts <= ends
            if not usable.any():
                continue
            starts, ends = starts[usable], ends[usable]
            best = int((i[ends] + ahead[ends, 0] - i[starts] + back[starts, 0]).argmax())
            left, right = int(starts[best]), int(ends[best])
        else:
            left, right = x, y
        lo, hi = int(i[left] - back[left, 0]), int(i[right] + ahead[right, 0])
        other_lo, other_hi = int(j[left] - back[left, 0]), int(j[right] + ahead[right, 0])
        alike = float(equal[right] - equal[left] + ahead[right, 1] + back[left, 1]) / max(hi - lo, other_hi - other_lo, 1)
        if hi - lo >= min_words and alike >= threshold - 1e-9:
            found.append((lo, hi, other_lo, other_hi, alike))
            waiting += [(p, q, False) for p, q in ((x, left - 1), (right + 1, y)) if p <= q]
        elif whole:
            waiting.append((x, y, False))
    return found


def _aligned(min_words: int, threshold: float, margin: int):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for r in batch.to_pylist():
                sides = []
                for text, first, at in ((r["text"], r["first"], r["at"]), (r["source_text"], r["source_first"], r["source_at"])):
                    words, starts, ends = word_hashes(text)
                    origin = max(0, first - margin)
                    sides.append((words, starts + origin, ends + origin,
                                  np.searchsorted(starts + origin, first) + np.array(at)))
                (a, a_starts, a_ends, i), (b, b_starts, b_ends, j) = sides
                inside = (i < len(a)) & (j < len(b))  # rows that share an id can have other texts
                i, j = i[inside], j[inside]
                equal = a[i] == b[j]
                i, j = i[equal], j[equal]
                if not len(i):
                    continue
                for lo, hi, other_lo, other_hi, alike in alike_stretches(a, b, i, j, min_words, threshold):
                    out.append((r["doc_id"], int(a_starts[lo]), int(a_ends[hi - 1]), r["source_id"],
                                int(b_starts[other_lo]), int(b_ends[other_hi - 1]), hi - lo, alike))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[k] for o in out], pa.float64() if k == 7 else pa.int64()) for k in range(8)],
                names=["doc_id", "start", "end", "source_id", "source_start", "source_end", "words", "similarity"])
    return aligned


def repeated_passages(docs: DataFrame, min_words: int = 50, threshold: float = 0.8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, start, end, source_id, source_start, source_end, words, similarity)`` per repeat.

    Each row is a passage of at least ``min_words`` words that an earlier
    document (one with a smaller id) has as well, with at least ``threshold``
    of the words equal; positions are bytes of the UTF-8 text.  The earliest
    occurrence has no row.  Null, empty and short texts have no passages, and
    repeats within one document (or rows sharing an id) don't count.
    """
    ship_few_rows(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    places = _linked(texts.mapInArrow(_seeds(blocks), _schema(PLACE)), blocks, False, "shared-places")

    def aligned(links: DataFrame, fewest: int, margin: int) -> DataFrame:
        chains = stored(links.mapInArrow(_chained(fewest), CHAINS), "chains")
        chain = F.struct("doc_id", "source_id", "first", "source_first", "last", "source_last", "at", "source_at").alias("chain")
        sides = chains.select(chain, F.explode(F.array(
            F.struct(F.lit(True).alias("own"), F.col("doc_id").alias("id"), "first", "last"),
            F.struct(F.lit(False).alias("own"), F.col("source_id").alias("id"), F.col("source_first").alias("first"),
                     F.col("source_last").alias("last")))).alias("side")).select("chain", "side.*")
        origin = F.greatest(F.lit(0), F.col("first") - margin)
        part = F.substring(F.encode("text", "utf-8"), (origin + 1).cast("int"), (F.col("last") - origin + 2 * margin).cast("int"))
        return (sides.join(texts, F.col("id") == F.col("doc_id")).select("chain", "own", part.alias("part"))
                .groupBy("chain").agg(F.max(F.when(F.col("own"), F.col("part"))).alias("text"),
                                      F.max(F.when(~F.col("own"), F.col("part"))).alias("source_text"))
                .select("chain.*", "text", "source_text")
                .mapInArrow(_aligned(min_words, threshold, margin),
                            "doc_id bigint, start bigint, end bigint, source_id bigint, source_start bigint, "
                            "source_end bigint, words bigint, similarity double"))

    # Each changed word costs as many seeds as a seed has words; so many are left at the threshold.
    changes = int((1 - threshold) * min_words + 1e-9)
    found = stored(aligned(places, max(2, min_words - SEED_WORDS + 1 - SEED_WORDS * changes), MARGIN), "passages")

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(_block_of(mix(ids.to_numpy(np.int64).view(np.uint64)), blocks).astype(np.int32))

    def with_spans(links: DataFrame) -> DataFrame:
        spans = found.groupBy(block_of("doc_id").alias("block")).agg(
            F.collect_list(F.struct("doc_id", "start", "end")).alias("spans"))
        return links.join(spans, "block", "left")

    for turn in itertools.count():
        keys = with_spans(places).mapInArrow(_wide_keys(min_words, turn, blocks), _schema(PLACE))
        # A key of turn 0 stands for all words of a passage, though it is linked at the first only.
        fresh = aligned(_linked(keys, blocks, True, "wide-links"), 2 if turn else 1, MARGIN if turn else 4 * MARGIN)
        known = found.groupBy("doc_id").agg(F.collect_list(F.array("start", "end")).alias("spans"))
        inside = F.exists("spans", lambda s: (s[0] <= F.col("start")) & (s[1] >= F.col("end")))
        fresh = stored(fresh.join(known, "doc_id", "left").where(~F.coalesce(inside, F.lit(False)))
                       .select(found.columns), "passages")
        if turn and fresh.isEmpty():
            return found
        found = found.unionByName(fresh)
        if not turn:
            marked = with_spans(places).mapInArrow(_marked_near_open(max(3, min_words - SEED_WORDS + 1), blocks), _schema(MARKED))
            places = _gathered_links(marked.groupBy("block").applyInArrow(_with_marked_seeds(blocks), _schema(LINK)),
                                     "open-places")


def without_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given byte spans, which may overlap."""
    raw, out, at = text.encode("utf-8", "replace"), [], 0
    for start, end in sorted(spans):
        out.append(raw[at:max(at, start)])
        at = max(at, end)
    return b"".join([*out, raw[at:]]).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, min_words: int = 50, threshold: float = 0.8,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from all but the earliest document that has them.

    A document with no word left is dropped; other rows and columns stay as they are.
    """
    spans = stored(repeated_passages(docs, min_words, threshold, id_column, text_column)
                   .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeats")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else without_passages(t, [(x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, found)], dtype=object)

    # Packed into one column, so that no name of theirs can clash with one used here.
    rows, text = docs.select(F.struct(*docs.columns).alias("row")), F.col("row")[text_column]
    changed = F.col("spans").isNotNull()
    left = cut(F.when(changed, text), "spans")  # texts without repeats stay in the JVM
    return (rows.join(spans, F.col("row")[id_column] == F.col("doc_id"), "left").withColumn("left", left)
            .where(~changed | F.col("left").rlike(r"[\p{L}\p{N}]"))
            .select(*[F.when(changed, F.col("left")).otherwise(text).alias(c) if c == text_column else F.col("row")[c].alias(c)
                      for c in docs.columns]))
