"""Corpus operators on texts, against direct computation. All texts are made up for the tests."""

import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from disputelens.llm import (language_id, markov_model, mixing, near_duplicates, packing, passages, preferences,
                             token_files, tokens, words)
from disputelens.session import run_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, ids string, score string, epoch string, start string"
ODD = ["", None, " ", "?!", "one", "One", "a b c", "it's  don't\n\n 1st été \x1c. x.,y", "<|endoftext|> 你好 😀",
       "long " * 30_000, "x" * 50_000]


def sentence(seed: int, n: int, syllables: str = "ba ce di fo gu ha") -> str:
    draw, parts = random.Random(seed), syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or [None] * len(texts))[i], (sources or [None] * len(texts))[i], "x", "x", "x", "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct_ids(name, texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_encode_like_whole_ones(name):
    texts = [t or "" for t in ODD] + [sentence(1, 500), "a-.b ..., c's 'd\xa0  e",
                                              "\u0130% a\n\n\nB  (c)\n d_e!f x\u00b2% it's' \t g\n"]
    with open(tokenizer_file(name), encoding="utf-8") as f:
        got = tokens.TextEncoder(f.read()).encode(texts)
    assert got == [x[:-1].tobytes() for x in direct_ids(name, texts, 0)]


def test_token_files_round_trip(spark):
    texts = ODD + [sentence(2, 300)] * 2
    folder = run_folder(spark, "test-token-files")
    token_files.write_token_files(documents(spark, texts), folder, tokenizer_file("byte_bpe_50k.json"))
    at = 0
    for row, ids in zip(token_files.read_token_files(spark, folder).orderBy("doc_id").collect(),
                        direct_ids("byte_bpe_50k.json", texts, 0), strict=True):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)


def test_every_rank_width_round_trips():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], "<u4")
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), len(ranks)) == ranks).all()
    assert not len(token_files.decode_ranks(*token_files.encode_ranks(ranks[:0]), 0))


def test_packing_places_every_token_once(spark):
    texts = ODD + [sentence(i, 40 + i) for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=256).toPandas()
    ids = direct_ids("word_bpe_49k.json", texts, 1)
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        assert b"".join(pieces.ids) == ids[doc].tobytes()
        assert (pieces.length.iloc[:-1] == 256).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256
    assert rows.doc_id.nunique() == len(texts)
    # No packing can do with fewer: all tokens need room, and two pieces over half the capacity don't fit together.
    least = max(-(-rows.length.sum() // 256), (rows.length > 128).sum())
    assert rows.sequence_id.nunique() <= least + 2
    assert packing.pack_documents(documents(spark, texts).limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_plan_fills_gaps_with_one_two_or_three_lengths():
    for lengths in ([6, 4], [5, 3, 2], [4, 3, 2, 1], [7, 7, 3, 3], [5, 5], [6, 2, 2]):
        places = packing.plan_sequences(np.bincount(lengths, minlength=11))
        assert sum(length * repeats for length, _, repeats, _, _ in places) == sum(lengths)
        assert max(s + r for _, _, r, s, _ in places) == sum(lengths) // 10


def test_near_duplicates_match_all_pairs(spark):
    base = [sentence(i, 120).split() for i in range(12)]
    texts = [None, "", "?!", "one two", "One, two!"]
    for i, b in enumerate(base):
        texts += [" ".join(b), " ".join(b), " ".join(b[:60] + ["changed"] + b[61:]), " ".join(b[:60] + sentence(99 + i, 60).split())]
    texts += ["ab cd ef gh ij " * 50, "ab cd ef gh ij " * 20]  # equal shingles, other counts
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    bags = [near_duplicates.numbered_bag(words.shingles(words.word_hashes(t)[0])) for t in texts]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(bags[a]) and len(bags[b]) and near_duplicates.overlap(bags[a], bags[b]) >= 0.8:
            want = [want[a] if w == want[b] else w for w in want] if want[a] < want[b] else [want[b] if w == want[a] else w for w in want]
    assert got == dict(enumerate(want))
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 41, dtype=np.uint64)
    a, b = np.full(40, 6), np.where(elements <= 20, 3, 6)
    size = 4_000
    first = near_duplicates.bag_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 40), 2, size)
    assert abs((first[0] == first[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_changed_passages_are_found_and_cut(spark):
    passage = sentence(500, 80).split()
    altered = passage[:40] + ["changed"] + passage[41:]
    texts = [f"{sentence(501, 90)} {' '.join(passage)} {sentence(502, 30)}", None, "", sentence(503, 200),
             f"{sentence(504, 20)}. {' '.join(altered)}, {sentence(505, 70)}", " ".join(passage), " ".join(passage[:30])]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {4, 5} and {r.source_id for r in found.values()} == {0}
    assert texts[4].encode()[found[4].start:found[4].end].decode() == " ".join(altered)
    left = {r.doc_id: r.text for r in passages.remove_repeats(docs).collect()}
    assert left == {i: t for i, t in enumerate(texts) if i not in (4, 5)} | {4: texts[4].replace(" ".join(altered), "")}
    assert passages.remove_repeats(docs).columns == docs.columns
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_repeats_are_found_behind_earlier_quotes(spark):
    shared = sentence(600, 64).split()
    quotes = [shared[:24], shared[20:44], shared[40:]]
    version = [w if i % 3 else f"other{i}" for i, w in enumerate(shared)]
    texts = [f"{sentence(601 + i, 30)} {' '.join(q)} {sentence(611 + i, 30)}" for i, q in enumerate([*quotes, version, shared, shared])]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.source_id, r.words) for r in found} == {(5, 4, 64)}


def test_evenly_changed_passages_are_found(spark):
    shared = sentence(620, 60).split()
    changed = [[f"new{i}" if i % every == every - 1 else w for i, w in enumerate(shared)] for every in (10, 5)]
    texts = [f"{sentence(621 + i, 30)} {' '.join(p)} {sentence(631 + i, 30)}" for i, p in enumerate([shared, *changed])]
    found = {r.doc_id: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert set(found) == {1, 2} and all(r.words >= 59 and r.similarity >= 0.8 for r in found.values())


def test_exact_parts_of_a_loose_chain_are_found(spark):
    def other(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    texts, parts = [], []
    for i in range(0, 80, 8):  # ten pairs of documents, as where seeds lie differs between texts
        one, two, three, phrase = (sentence(700 + i + k, n) for k, n in enumerate((50, 50, 50, 5)))
        texts += [f"{one} {other(f'{x}{i}x', 26)} {two} {other(f'{x}{i}y', 60)} {phrase} {other(f'{x}{i}z', 18)} {three}" for x in "ab"]
        parts += [one, two, three]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted(texts[r.doc_id][r.start:r.end] for r in found) == sorted(parts)


def test_word_said_over_and_over_makes_few_passages(spark):
    texts = [f"{sentence(800, 30)} {'ab ' * 120}", f"{sentence(801, 30)} {'ab ' * 1200}"]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(1, 0)} and len(found) < 40
    left = passages.without_passages(texts[1], [(r.start, r.end) for r in found])
    assert len(left.split()) < 30 + 50


def test_linking_a_range_of_seeds_takes_little_memory():
    n = 400_000  # places of 40 documents, every key in two of them
    at = np.arange(n)
    columns = {"key": words.mix((at % (n // 2)).astype(np.uint64)) >> np.uint64(24), "doc_id": at // 10_000,
               "word": at % 10_000, "byte": at % 10_000 * 6, "open": np.ones(n)}
    table = pa.Table.from_batches([passages._blocks(np.zeros(n, int), columns, passages.PLACE)])
    tracemalloc.start()
    try:
        linked = passages._earliest(1, False)(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    links = passages._links(linked)
    assert (links["doc_id"] == at // 10_000).all() and (links["word"] == at % 10_000).all()
    assert (links["source_id"] == at % (n // 2) // 10_000).all() and (links["source_word"] == links["word"]).all()
    assert peak < 100 * n


def test_place_with_several_links_is_no_chain():
    links = {"doc_id": [5, 5], "word": [3, 3], "byte": [9, 9], "source_id": [1, 1], "source_word": [7, 17], "source_byte": [21, 51]}
    batch = passages._blocks(np.zeros(2, int), {name: np.array(values) for name, values in links.items()}, passages.LINK)
    assert [b.num_rows for b in passages._chained(1)(iter([batch]))] == [2]
    assert [b.num_rows for b in passages._chained(2)(iter([batch]))] == [0]


def test_language_of_unseen_texts(spark):
    kinds = {"aa": "ba ce di fo", "bb": "ñu ßo ke ri"}
    texts = [sentence(i, 30, kinds[k]) for i in range(40) for k in kinds] + [None, "", "123 ?!", "😀 12 🎉🚀!", "𐐷𐐲"]
    docs = documents(spark, texts, [*kinds] * 40 + [None] * 5)
    model = language_id.learn_languages(docs.where("doc_id < 40"))
    got = [r.g for r in docs.orderBy("doc_id").select(language_id.guess_language(F.col("text"), model).alias("g")).collect()]
    assert [g.lang_pred for g in got] [:-1] == [*kinds] * 40 + ["und"] * 4
    assert got[-1].lang_pred in kinds  # letters above the basic plane stay letters
    assert all(0 <= g.score <= 1 for g in got)
    nothing = language_id.learn_languages(docs.limit(0))
    assert {r[0] for r in docs.select(language_id.guess_language(F.col("text"), nothing)["lang_pred"]).collect()} == {"und"}


def test_phrases_are_longest_matches():
    text, sample = [1, 2, 3, 1, 2, 4], [1, 2, 3]
    moves = language_id._suffix_automaton(sample)
    table = np.array([[m.get(s, ~moves[0].get(s, 0)) for s in range(5)] for m in moves], np.int32).ravel()
    model = language_id.LanguageModel(["x"], np.zeros(0), 5, np.zeros(1, np.int32), table, np.ones(1))
    assert language_id.count_phrases([np.array(text, np.uint8), np.zeros(0, np.uint8)], model).tolist() == [[3.0], [0.0]]


def test_mixing_keeps_the_repetition_limit(spark):
    texts = [sentence(i, 30) for i in range(600)]
    sources = ["big"] * 500 + ["small"] * 80 + [None] * 20
    docs = documents(spark, texts, sources=sources)
    drawn = mixing.mix_sources(docs, max_repeats=3.0)
    assert drawn.columns[-3:] == ["epoch", "block", "place"] and len(set(drawn.columns)) == len(drawn.columns)
    counts = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert abs(counts[None] - 60) <= 1 and 80 < counts["small"] < 240 and abs(sum(counts.values()) - 600) <= 3
    assert drawn.groupBy("doc_id").count().where("count > 3").count() == 0
    totals = spark.createDataFrame([("a", 900), ("b", 100)], "source string, tokens bigint")
    exponent = mixing.find_exponent(totals, 1_000, entropy=0.5)
    share = 0.9**exponent / (0.9**exponent + 0.1**exponent)
    assert abs(-share * np.log(share) - (1 - share) * np.log(1 - share) - 0.5) < 1e-5
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_extra_columns_may_have_any_name(spark):
    extra = {c: F.lit("x") for c in ("_doc", "_spans", "_left", "spans", "left", "row", "_source", "_upto", "below", "epochs", "copies")}
    passage = sentence(800, 60)
    docs = documents(spark, [f"{sentence(801, 20)} {passage}", f"{passage} {sentence(802, 20)}", None]).withColumns(extra)
    for kept in (passages.remove_repeats(docs), mixing.mix_sources(docs).drop("block", "place")):
        assert set(kept.columns) == set(docs.columns) and {r["_left"] + r["row"] for r in kept.collect()} == {"xx"}


def test_likelihood_sums_over_all_state_paths():
    random = np.random.default_rng(1)
    start, move, emit = random.dirichlet([1] * 3), random.dirichlet([1] * 3, 3), random.dirichlet([1] * 4, 3).T
    for text in ([0], [1, 3, 2, 2]):
        total = sum(start[p[0]] * emit[text[0], p[0]] * np.prod([move[a, b] * emit[t, b] for a, b, t in zip(p, p[1:], text[1:])])
                    for p in itertools.product(range(3), repeat=len(text)))
        got = markov_model.log_likelihood([np.array(text), np.array([0])], start, move, emit)[0]
        assert abs(got - np.log10(total)) < 1e-9


def test_model_beats_single_words_on_held_out_texts(spark):
    texts = [sentence(i, 60, ["ba ce di fo", "mu no pi ra"][i % 2]) for i in range(120)] + [None, "", "Unseen words"]
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows = markov_model.score_texts(documents(spark, texts), ~held).toPandas()
    seen = [w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2 for w in markov_model.tokens_of(t)]
    for r in rows.itertuples():
        own = markov_model.tokens_of(texts[r.doc_id])
        base = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), len(seen))
        assert abs(r.base_score - base) < 1e-6
    out = rows[~rows.trained_on]
    assert out.score.sum() > out.base_score.sum()


def test_preferences_share_their_common_turns(spark):
    rows = [(1, v, t, r, x) for v in (True, False) for t, r, x in [(0, "user", "Hi"), (1, "assistant", "Hello")]]
    rows += [(1, True, 2, "assistant", "Good"), (1, False, 2, "assistant", "Bad"), (1, False, 2, "assistant", "Bad"),
             (2, True, None, None, None), (3, True, 0, "user", "Same"), (3, False, 0, "user", "Same"), (None, True, 0, "user", "x")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(
        rows, "pair_id bigint, chosen boolean, turn int, role string, text string")).collect()}
    one = got[1]
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n"
    assert (one.chosen, one.rejected) == ("<|assistant|>\nGood<|end|>\n", "<|assistant|>\nBad<|end|>\n")
    assert [one.chosen[s.start:s.end] for s in one.chosen_spans] == ["Good<|end|>\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("", "<|unknown|>\n<|end|>\n", "")
    assert not got[3].differs and set(got) == {1, 2, 3}
