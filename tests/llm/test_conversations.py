"""Conversation repair against an exhaustive search. All chat turns here are made up for the tests."""

import hashlib
import random
import re
import time
from itertools import product

import pytest

from recurra.llm.conversations import INSERT, cheapest_edits, fitting_ways, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?\Z")
COSTS = {"K": 0, "R": 1, "D": 2}


def exhaustive(turns):
    """The least (cost, letters) over every series of edits with up to two inserted turns in a row."""
    found = []
    for gaps in product(("", "I", "II"), repeat=len(turns) + 1):
        for edits in product("DKR", repeat=len(turns)):
            if any(removed and e != "D" for e, (_, removed, _) in zip(edits, turns)):
                continue
            cost = 5 * len("".join(gaps)) + sum(COSTS[e] + 5 * (cut and e != "D") for e, (_, _, cut) in zip(edits, turns))
            letters, roles = gaps[0], ["?" * len(gaps[0])]
            for e, (initial, _, _), gap in zip(edits, turns, gaps[1:]):
                letters += e + gap
                roles.append({"K": initial, "R": "?", "D": ""}[e] + "?" * len(gap))
            roles = "".join(roles)
            # A question mark may be either speaker.
            alternating = [first + "ua" * n for first in ("", "s") for n in range(1, len(roles) // 2 + 1)] + [""]
            if any(len(x) == len(roles) and all(a == b or a == "?" and b != "s" for a, b in zip(roles, x)) for x in alternating):
                found.append((cost, letters))
    return min(found)


def whole(turns, blocks=1):
    """The cheapest repair, searched in so many blocks."""
    size = -(-len(turns) // blocks)
    parts = [turns[i:i + size] for i in range(0, len(turns), size)]
    ways = [[{"begin": b, "end": e, "cost": c, "letters": x} for b in range(4) for e, (c, x) in cheapest_edits(part, b).items()] for part in parts]
    chosen = fitting_ways(ways)
    return "".join(x for _, x in chosen)


def cost_of(letters, turns):
    turns = iter(turns)
    return sum(INSERT if x == "I" else COSTS[x] + 5 * (next(turns)[2] and x != "D") for x in letters)


def test_repairs_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(60):
        turns = [(rng.choice("suaux"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(1, 5))]
        turns = [(i, removed, cut and not removed) for i, removed, cut in turns]
        cost, letters = exhaustive(turns)
        assert whole(turns) == letters and cost_of(letters, turns) == cost
        assert whole(turns, len(turns)) == letters


def test_long_conversations_are_searched_fast_and_alike_in_blocks():
    rng = random.Random(6)
    turns = [(rng.choice("uauas"), rng.random() < 0.1, False) for _ in range(400)]
    began = time.process_time()
    letters = whole(turns)
    assert time.process_time() - began < 5
    assert whole(turns, 9) == letters


@pytest.fixture(scope="module")
def talk(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"), (2, 5, "user", " \t"),
        (3, None, "user", "One."), (3, 7, None, "Two."), (4, None, None, None), (5, 3, "assistant", "x" * 300_000 + "."), (None, 0, "user", "Lost."),
    ]
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, place string")


def test_report(spark, talk):
    ids = talk.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r.conv_id: r.asDict() for r in repair_report(talk, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hello!")),
        # Two new labels cost less than to keep the answer that breaks off.
        2: (2, 1, 1, 1, 1, 8, "RRDDD", sha("user:Be kind.", "assistant:Why?")),
        3: (0, 0, 0, 0, 1, 1, "KR", sha("user:One.", "assistant:Two.")),
        4: (0, 1, 0, 0, 0, 2, "D", sha()),
        5: (0, 0, 0, 0, 0, 2, "D", sha()),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert {i: tuple(x.values())[1:] for i, x in got.items()} == expected


def test_edits_hold_the_repaired_turns(talk):
    edits = [(r.edit, r.fault, r.turn, r.old_role, r.role, r.text) for r in repair_conversations(talk).where("conv_id = 2").orderBy("place").collect()]
    assert edits == [("R", None, 0, "system", "user", "Be kind."), ("R", None, 1, "user", "assistant", "Why?"), ("D", "duplicate", 1, "user", None, None),
                     ("D", "truncated", 4, "assistant", None, None), ("D", "blank", 5, "user", None, None)]


def test_empty_table(talk):
    assert repair_report(talk.limit(0), talk.limit(0)).collect() == []
