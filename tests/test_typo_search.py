"""Search with typing errors against a comparison of every term with every name. All names are made up."""

import random
import re

import pytest

from disputelens.operators.typo_search import typo_tolerant_search


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def form(text):
    return re.sub(" +", " ", text.lower()).strip(" ")


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_no_match_is_lost(spark, max_edits):
    draw = random.Random(max_edits)
    names = ["", "a", "É b", "é  B ", "Ab", "aba", "Ab%_\\", None] + ["".join(draw.choices("ab é", k=draw.randint(1, 12))) for _ in range(150)]
    terms = names[:30] + ["", "b", None, "zzzzzzzzz"] + ["".join(draw.choices("ab é", k=draw.randint(1, 12))) for _ in range(50)]
    got = typo_tolerant_search(spark.createDataFrame(list(enumerate(terms)), "search_id bigint, term string").repartition(2),
                               spark.createDataFrame([(n,) for n in names * 2], "provider_name string"), max_edits)
    want = []
    for i, term in enumerate(terms):
        near = {(i, n, distance(form(term), form(n))) for n in names if n is not None} if term is not None else set()
        want += {m for m in near if m[2] <= max_edits} or {(i, None, None)}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_names_leave_every_search_unanswered(spark):
    searches = spark.createDataFrame([(1, "care"), (1, "care")], "search_id bigint, term string")
    got = typo_tolerant_search(searches, spark.createDataFrame([], "provider_name string"))
    assert [tuple(r) for r in got.collect()] == [(1, None, None)] * 2
