import heapq
import random
import re
from hashlib import sha256

import pytest

from casecost.llm import chat_repair
from casecost.llm.chat_repair import repair_report, repaired_turns

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def faults(turns):
    seen, out = set(), []
    for turn in turns:
        said = turn[1].strip(WHITE)
        out.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(turn)
    return out


def cheapest_repair(turns):
    """Cost, edits and turns left, by trying edits in order of their cost and then of the alphabet."""
    wrong, queue, done = faults(turns), [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, left = heapq.heappop(queue)
        state = (at, left[-1][0][:1] if left else None)
        if state in done:
            continue
        done.add(state)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in left)):
            return cost, audit, left
        steps = [(5, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            steps.append((2, "D", at + 1, None))
            if wrong[at] not in ("blank", "duplicate"):
                more = 5 * (wrong[at] == "truncated")
                steps.append((more, "K", at + 1, (role, text)))
                steps += [(1 + more, "R", at + 1, (new, text)) for new in ("user", "assistant")]
        for price, edit, then, turn in steps:
            after = left if turn is None else (*left, turn)
            if turn is None or re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in after)):
                heapq.heappush(queue, (cost + price, audit + edit, then, after))


def invented_conversations():
    """Conversations made up for the test: short ones of random turns, with roles and texts that hardly fit."""
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why?  ", "cut off", " \n", "", "Well. ", "1", "One.", "é."]
    return {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 12))] for c in range(250)}


@pytest.mark.parametrize("at_once", [4096, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, at_once):
    monkeypatch.setattr(chat_repair, "PIECE_TURNS", at_once)
    talks = invented_conversations()
    rows = [(c, 2 * t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        cost, audit, left = cheapest_repair(turns)
        found, r = faults(turns), got[c]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert r.gaps == len(turns) - 1


def test_long_conversation_is_solved_in_pieces(spark):
    """One conversation made up for the test: 30,000 turns, answered but for the last."""
    rows = [(7, t, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(30_001)]
    report = repair_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(8)).first()
    assert (report.cost, report.audit) == (2, "K" * 30_000 + "D")
    assert report.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows[:-1]).encode()).hexdigest()


def test_odd_rows(spark):
    """Made up: missing values, repeated rows, a very long text and a column named like one of the operator's."""
    rows = [(None, None, None, None, 1), (1, None, "user", "Hi.", 1), (1, None, "user", "Hi.", 1), (1, 5, "assistant", "long " * 300_000 + ".", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, row int")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair_report(turns).collect()}
    assert got == {None: (0, 1, 0, 2, "D"), 1: (0, 0, 1, 2, "KDK")}
    edits = repaired_turns(turns).filter("conv_id = 1").orderBy("row", "step").collect()
    assert [(r.edit, r.role) for r in edits] == [("K", "user"), ("D", "user"), ("K", "assistant")]
    assert repair_report(turns.limit(0)).count() == 0
