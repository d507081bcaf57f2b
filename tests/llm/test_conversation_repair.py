"""Chat repair against a shortest-path search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from panelcast.llm import role_costs as C
from panelcast.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, segment string"      # the last one clashes with the operator's
FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows: list[tuple]) -> tuple:
    """Report of one conversation, from a search in the order of cost, then audit."""
    rows = sorted(((t, *(" " if s is None else s for s in r)) for t, *r in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), ""
    for _, role, text in rows:
        end = text.rstrip()[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        fit = FITTING[last]
        name = {"u": "user", "a": "assistant"}[fit]
        queue_up = lambda *x: heapq.heappush(queue, x)
        queue_up(cost + 3, audit + "I", i, fit, (*out, name + ":"))
        if i < len(rows):
            _, role, text = rows[i]
            queue_up(cost + 4, audit + "D", i + 1, last, out)
            if faults[i] in "t.":
                more = cost + 3 * (faults[i] == "t")
                if role[:1] == fit or (role[:1] == "s" and not last):
                    queue_up(more, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}"))
                queue_up(more + 3, audit + "R", i + 1, fit, (*out, f"{name}:{text}"))
    numbers = {t for t, *_ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"), illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def chats() -> dict:
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    text = lambda: rng.choice(["Yes.", "No!", "Why", "", " \n", None, f"Line {rng.random()}.", f"Cut {rng.random()}"])
    out = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), text()) for _ in range(rng.randint(1, 14))] for i in range(60)}
    out[60] = [(i, "user", f"Question {i}?") for i in range(90)]                  # two ways to alternate that never meet
    out[61] = [(i, "system", f"Rule {i}.") for i in range(90)]
    out[62] = [(i, ("user", "assistant")[i % 2], "Same.") for i in range(90)]
    out[63] = [(None, "user", "Again.")] * 50
    return out


@pytest.mark.parametrize("most_turns", [4096, 5])
def test_cheapest_edits(spark, most_turns):
    given = chats()
    df = spark.createDataFrame([(i, *r, "x") for i, rows in given.items() for r in rows], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*given, 99]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(df, ids, most_turns=most_turns).collect()}
    assert got == {i: cheapest(rows) for i, rows in given.items()} | {99: cheapest([])}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello?", ""), (1, 1, "user", "Hi.", ""), (1, 2, "user", "Hi.", ""), (1, 3, "user", "More?", "")]
    out = repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.role, r.text) for r in out] == [("user", "Hello?"), ("assistant", ""), ("user", "Hi."), ("assistant", "More?")]
    out = repaired_turns(spark.createDataFrame(rows[:1], SCHEMA)).orderBy("place").collect()
    assert [(r.role, r.text) for r in out] == [("user", "Hello?"), ("assistant", "")]
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_run_joins_the_former_one():
    ends = [C.END, (0, 0, 0, 0), (1, 2, 0, 3), (5, 3, 0, 3)]
    for codes in ("", "u", "uaUx-s" * 9, "u" * 31, "-" * 7):
        assert C.begins(codes, ends) == [C.trajectory(codes, e)[0] for e in ends]
