"""The filter audit against a simulation of every order. All texts are made up for the test."""

import itertools
import re

from pyspark.sql import functions as F

from disputelens.llm import filter_audit

WORDS = " ".join(f"word{i}" for i in range(60))
TEXTS = [WORDS, WORDS, WORDS + " $", "one " * 60, "ONE TWO", "", None, "\x0b \n", "x" * 50_000, "a\x1cb " * 30_000,
         WORDS.replace("w", "W"), "one " * 60, "été|" + WORDS, WORDS.upper(), "One one\ttwo\r\nthree " * 20]


def failing(rows, i):
    doc_id, _, text, _ = rows[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = any(r[0] is not None and doc_id is not None and r[0] < doc_id and (r[2] or "") == text for r in rows)
    return {c for c, bad in zip("ABCDE", [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)), smaller]) if bad}


def test_every_order_matches_a_simulation(spark):
    rows = [(i, ["web", None, "", "books"][i % 4], t, i % 3 == 0) for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "web", WORDS, None)]  # a repeated row and one without an id
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, good boolean")
    masks = filter_audit.failure_masks(docs.withColumns({c: F.lit("x") for c in ("part", "mask", "digest", "first")}))
    good = docs.select("doc_id", "good").distinct()
    got = filter_audit.filter_interactions(masks.join(good, "doc_id", "left"), "ABCDE", {"good_lost": F.col("good")})
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    fails, want, total = [failing(rows, i) for i in range(len(rows))], {}, {}
    parts = [r[1] or "" for r in rows]
    for part, order in itertools.product(set(parts), itertools.permutations("ABCDE")):
        left = gone = [i for i, p in enumerate(parts) if p == part]
        for step, letter in enumerate(order, 1):
            removed = [i for i in left if letter in fails[i]]
            left = [i for i in left if letter not in fails[i]]
            failed = [i for i in gone if letter in fails[i]]
            want[part, "".join(order), step] = (len(left), len(removed), len(failed) - len(removed),
                                                sum(fails[i] == {letter} for i in failed), sum(bool(rows[i][3]) for i in removed))
            total[part, letter] = total.get((part, letter), 0) + len(removed)
    assert got == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string")
    assert filter_audit.filter_interactions(filter_audit.failure_masks(docs), "ABCDE").count() == 0
