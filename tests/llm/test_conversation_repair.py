"""Chat repair against a search of all edits. All turns here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest

from fundmart.llm import conversation_repair
from fundmart.llm.conversation_repair import audit_chats, chat_digests, repair_chats

SCHEMA = "conv_id long, turn long, role string, text string, digest string, `found.x` int"
COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        found.append("b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Least cost and edits over all edit sequences with at most one turn inserted at each place."""
    faults, options = faults_of(turns), []
    for (role, text), fault in zip(turns, faults):
        options.append([("", []), ("I", ["user:"]), ("I", ["assistant:"])])
        ways = [("D", [])]
        if fault not in "bd":
            ways += [("K", [f"{role}:{text}"]), ("R", [f"user:{text}"]), ("R", [f"assistant:{text}"])]
        options.append(ways)
    options.append(options[0] if turns else [("", [])])
    best = None
    for way in itertools.product(*options):
        lines = [line for _, made in way for line in made]
        if not re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            continue
        edits = "".join(edit for edit, _ in way)
        kept = [e for e in edits if e != "I"]
        cost = sum(COSTS[e] for e in edits) + sum(f == "t" and e != "D" for e, f in zip(kept, faults))
        best = min(best or (cost, edits, lines), (cost, edits, lines), key=lambda b: b[:2])
    return best[0], best[1], sha256("\n".join(best[2]).encode()).hexdigest()


@pytest.fixture(scope="module")
def chats() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(7)
    texts = ["Hi.", "Well?", "no end", " \n", "", "Right!  ", "é."]
    made = {i: [(draw.choice(["user", "user", "assistant", "assistant", "system", "tool"]), draw.choice(texts)) for _ in range(draw.randint(1, 5))] for i in range(60)}
    made[100] = [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    made[101] = [("system", "Be kind.")]
    return made


def test_edits_are_the_cheapest_and_carried_out(spark, chats):
    rows = [(i, n, role, text, "x", 1) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = {r["chat"]: r for r in chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        assert (found[i]["cost"], found[i]["audit"], found[i]["repaired_sha256"]) == cheapest(turns), turns
        faults = faults_of(turns)
        assert [found[i][n] for n in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in "bdt"]
        pairs = zip(turns, turns[1:])
        assert found[i]["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in pairs)


def test_runs_of_a_long_chat_join_to_the_same_edits(chats):
    turns = [turn for i in range(60) for turn in chats[i]]
    signs = "".join((role[0] if role[0] in "sua" else "?") + fault for (role, _), fault in zip(turns, faults_of(turns)))
    numbers = [None, None, *range(len(turns) - 2)]
    whole = conversation_repair._joined([conversation_repair._run(0, numbers, signs)])
    for size in (1, 7):
        cuts = range(0, len(turns), size)
        parts = [conversation_repair._run(at, numbers[at : at + size], signs[2 * at : 2 * (at + size)]) for at in cuts]
        assert conversation_repair._joined(parts) == whole


def test_odd_rows(spark):
    rows = [
        (None, None, None, None, "x", 1), (1, None, "user", "Hi.", "x", 1), (1, 5, "assistant", "Yes.", "x", 1), (1, 3, "user", None, "x", 1),
        (2, 0, "user", "word " * 100_000 + ".", "x", 1), (2, 0, "user", "word " * 100_000 + ".", "x", 1), (2, 1, "assistant", "Ok.", "x", 1),
    ]
    found = {r["chat"]: r["found"] for r in audit_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[None]["audit"] == "D" and found[None]["blank"] == 1 and found[None]["gaps"] == 0
    assert found[1]["audit"] == "KDK" and found[1]["gaps"] == 1
    assert found[2]["audit"] == "KDK" and found[2]["duplicate"] == 1
    turns = repair_chats(spark.createDataFrame(rows, SCHEMA)).where("chat = 1").orderBy("place").collect()
    assert [(t["role"], t["text"], t["edit"]) for t in turns] == [("user", "Hi.", "K"), ("assistant", "Yes.", "K")]
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
