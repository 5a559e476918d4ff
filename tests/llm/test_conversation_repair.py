"""Conversation repair against every possible sequence of edits. All turns are made up and damaged for the test."""

import hashlib
import itertools
import random
import re

from disputelens.llm import conversation_repair
from disputelens.llm.conversation_repair import COSTS, DELETE, INSERT, KEEP, REROLE

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def cheapest(turns):
    """(cost, audit, repaired lines) by trying all edits; ``turns`` are (role, text, fault)."""
    options, inserts = [], [(INSERT, r, "") for r in ("user", "assistant")]
    for role, text, fault in turns:
        own = [(DELETE, None, None)]
        if fault not in ("blank", "duplicate"):
            own += [(KEEP, role, text), (REROLE, "user", text), (REROLE, "assistant", text)]
        options.append(own)
    best = None
    for places in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(places) > 3:
            continue
        slots = []
        for i, n in enumerate(places):
            slots += [inserts] * n + options[i:i + 1]
        for edits in itertools.product(*slots):
            left = [(r, t) for e, r, t in edits if e != DELETE]
            if not re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in left)):
                continue
            own = [e for e, _, _ in edits if e != INSERT]
            cost = sum(COSTS[e] for e, _, _ in edits) + sum(e != DELETE and t[2] == "truncated" for e, t in zip(own, turns))
            found = (cost, "".join(e for e, _, _ in edits), "\n".join(f"{r}:{t}" for r, t in left))
            best = min(best or found, found)
    return best


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        bare = text.strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_are_the_cheapest_of_all(spark):
    draw = random.Random(4)
    talks = {i: [(draw.choice([None, 0, 1, 2, 3, 6]), draw.choice(["user", "assistant", "assistant", "system", "tool", None]),
                  draw.choice(["Yes.", "No!", "Why? ", "and so", " \x0b", "", None, "Well.\x1c"])) for _ in range(draw.randint(1, 4))]
             for i in range(150)}
    talks |= {1_000: [(0, "system", "Be kind."), (1, "user", "Hello."), (2, "assistant", "Hello!")],
              1_001: [(0, "user", "Same."), (0, "user", "Same."), (1, "assistant", "Same.")]}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*talks, 2_000]], "conv_id bigint")
    repairs = conversation_repair.repair_conversations(turns, ids)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.conversation_digests(
        conversation_repair.repaired_turns(turns, repairs)).collect()}
    got = {r.conv_id: r for r in repairs.collect()}
    assert set(got) == {*talks, 2_000} and tuple(got[2_000])[1:] == (0, 0, 0, 0, 0, 0, "")
    for i, own in talks.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", " " if t[2] is None else t[2]))
        checked = faults_of(own)
        cost, audit, text = cheapest(checked)
        assert (got[i].cost, got[i].audit) == (cost, audit), own
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
        numbers = {t[0] for t in own} - {None}
        assert got[i].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [
            sum(f == c[2] for c in checked) for f in ("blank", "duplicate", "truncated")]
        initials = [c[0][:1] for c in checked]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversations_take_one_pass():
    parser = conversation_repair.Parser()
    for i in range(100_000):  # all by the same speaker, so that two repairs stay equally good until the end
        parser.read("s", None)
    cost, audit = parser.result()
    assert cost == 2 * 99_998 + 3 and len(audit) == 100_000 and audit.startswith("DK")


def test_no_turns_need_no_repair(spark):
    none = spark.createDataFrame([], SCHEMA)
    repairs = conversation_repair.repair_conversations(none)
    assert repairs.count() == 0 and conversation_repair.repaired_turns(none, repairs).count() == 0
