"""Conversation repair against trying every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from settlekit.llm import conversation_repair as R

SOUND = re.compile(r"(s?(ua)+)?")
BEGUN = re.compile(r"s?(ua)*u?")


def _by_trying(turns, costs):
    """(cost, audit, repaired turns) by trying every edit of every turn, with at most two inserts in a row."""
    best = (costs.delete * len(turns), "D" * len(turns), [])

    def go(i, cost, audit, out):
        nonlocal best
        roles = "".join(r[:1] or "?" for r, _ in out)
        if cost > best[0] or not BEGUN.fullmatch(roles):
            return
        tail = len(audit) - len(audit.rstrip("I"))
        if tail < 2:
            for role in ("user", "assistant"):
                go(i, cost + costs.insert, audit + "I", [*out, (role, "")])
        if i == len(turns):
            if SOUND.fullmatch(roles) and (cost, audit) < best[:2]:
                best = (cost, audit, out)
            return
        role, text, fault = turns[i]
        go(i + 1, cost + costs.delete, audit + "D", out)
        if fault not in ("blank", "duplicate"):
            stay = cost + (costs.truncated if fault == "truncated" else 0)
            go(i + 1, stay, audit + "K", [*out, (role, text)])
            for new in ("user", "assistant"):
                go(i + 1, stay + costs.rerole, audit + "R", [*out, (new, text)])

    go(0, 0, "", [])
    return best


def _parsed(turns, costs):
    parser, edits = R.Repairer(costs), []
    for i, (role, text, fault) in enumerate(turns):
        edits += parser.read(role[:1], fault, (role, text, i, fault))
    edits += parser.close()
    cost = sum(R._cost(e, row[3] if len(row) > 2 else None, costs) for e, row in edits)
    return cost, "".join(e for e, _ in edits), [row[:2] for e, row in edits if e != "D"]


def test_parser_finds_the_cheapest_and_least_repair():
    rng = random.Random(3)
    roles, faults = ("system", "user", "assistant", "tool", ""), (None, None, None, "blank", "duplicate", "truncated")
    for costs in (R.Costs(), R.Costs(rerole=3, delete=4, insert=1, truncated=0), R.Costs(2, 2, 2, 2)):
        for n in itertools.chain(range(4), [5] * 300, [7] * 30):
            turns = [(rng.choice(roles), f"t{i}", rng.choice(faults)) for i in range(n)]
            assert _parsed(turns, costs) == _by_trying(turns, costs), turns


def test_long_conversations_leave_the_parser_early():
    parser, held = R.Repairer(), 0
    for i in range(20000):
        role = "user" if i % 2 == 0 or i % 7 == 0 else "assistant"
        held += 1 - len(parser.read(role[0], None, (role, "x", i, None)))
        assert held < 200
    for i in range(50000):
        parser.read("u", "blank", ("user", "", i, "blank"))
    assert len(parser.close()) >= 50000


def test_repair_of_tables(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "  \t"),
        (2, 3, "assistant", "Yes."), (2, None, "user", "No!"), (2, 1, None, "Sure. \n"), (2, 9, "user", None),
        (3, 0, "user", "cut off"), (None, 0, "user", "A?"), (None, 1, "user", "B."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = {r["conv_id"]: tuple(r)[1:] for r in R.report_repairs(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD", digest("system:Be brief.", "user:Hi?", "assistant:Hello.")),
        2: (6, 1, 0, 0, 2, 4, "KDKD", digest("user:No!", "assistant:Yes.")),
        3: (0, 0, 0, 1, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:A?", "assistant:B.")),
    }
    edits = R.repair_turns(turns).where("conv_id = 1").orderBy("place").collect()
    assert [tuple(r)[1:] for r in edits][2:] == [
        (2, "K", 0, 2, None, "assistant", "Hello."), (3, "D", 2, 2, "duplicate", "assistant", None), (4, "D", 2, 5, "blank", "user", None),
    ]
    assert R.report_repairs(turns.limit(0)).count() == R.repair_turns(turns.limit(0)).count() == 0
