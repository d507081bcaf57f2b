"""Costs of bringing a run of chat turns into order: one system turn at most, then user and assistant in turn.

What has been kept so far leaves one of four states: nothing, a system turn, a user turn or an
assistant turn. A cost vector holds, for each state, the least cost of all that still follows. It is
computed backwards, turn by turn. As only differences matter for the choice of edits, vectors are
kept with their least entry at zero; few such vectors exist, so every step is looked up once known.
"""

from __future__ import annotations

from functools import cache

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after a turn that is inserted, or given the role that fits.
FITTING = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
#: In place of a role's initial: the turn must go. Initials of truncated turns are upper-case.
MUST_GO = "-"

Vector = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Vector:
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[FITTING[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: A conversation may end when empty or after an assistant turn.
END: Vector = _with_inserts([0, 99, 99, 0])


def _edits(state: int, code: str) -> list[tuple[str, int, int]]:
    """Edits of one turn as (initial, cost, next state), in the order in which ties are settled."""
    out = [("D", DELETE_COST, state)]
    if code != MUST_GO:
        extra = TRUNCATED_COST if code.isupper() else 0
        kept = KEEP.get(code.lower(), {}).get(state)
        if kept is not None:
            out.append(("K", extra, kept))
        out.append(("R", REROLE_COST + extra, FITTING[state]))
    return out


@cache
def step_back(after: Vector, code: str) -> tuple[Vector, int]:
    """The cost vector before a turn, given the one after it, and the constant taken off."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(state, code)) for state in range(4)])
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def step_on(state: int, code: str, after: Vector) -> tuple[str, int, int]:
    """The cheapest edits from ``state`` up to and including a turn: initials, cost and next state.

    Of several cheapest ones, the initials that come first in ASCII order.
    """
    vector, least = step_back(after, code)
    letters, spent = "", 0
    while True:
        due = vector[state] + least
        options = [o for o in _edits(state, code) if o[1] + after[o[2]] == due]
        insert = vector[FITTING[state]] + least + INSERT_COST == due
        if options and (options[0][0] == "D" or not insert):
            letter, cost, state = options[0]
            return letters + letter, spent + cost, state
        letters, spent, state = letters + "I", spent + INSERT_COST, FITTING[state]


def trajectory(codes: str, end: Vector) -> list[Vector]:
    """The cost vectors around all turns: entry i belongs before turn i, the last one is ``end``."""
    out = [end]
    for code in reversed(codes):
        out.append(step_back(out[-1], code)[0])
    return out[::-1]


def begins(codes: str, ends: list[Vector], base: Vector = END) -> list[Vector]:
    """The vector before the first turn for each of the given end vectors.

    The run from ``base`` is made once. Others follow it from the end until they agree with it, which
    vectors do that differ by a constant only; from there on nothing can differ any more.
    """
    known, out = trajectory(codes, base), []
    for vector in ends:
        for i in range(len(codes) - 1, -1, -1):
            if vector == known[i + 1]:
                vector = known[0]
                break
            vector = step_back(vector, codes[i])[0]
        out.append(vector)
    return out
