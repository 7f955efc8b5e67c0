"""The cheapest edits that give a conversation a legal order of roles.

Every row of a conversation is a symbol: its role (``s``, ``u``, ``a``, or
``o`` for any other), in upper case if its text is cut off, or ``x`` if it
must go.  Rows are kept, reroled or deleted, and empty ones inserted, so
that the roles left read ``(s?(ua)+)?``.  What one symbol does to the order
reached so far is a small matrix of costs in min-plus algebra; a run of
equal symbols is a power of that matrix, made of cached binary powers.
"""

from __future__ import annotations

from functools import lru_cache

#: Orders reached so far: nothing yet, after the system's row, the user's, the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
_CUT_OFF_COST = 3

_NEVER = 1 << 60
_NEXT = {
    ("s", NOTHING): SYSTEM,
    ("u", NOTHING): USER,
    ("u", SYSTEM): USER,
    ("u", ASSISTANT): USER,
    ("a", USER): ASSISTANT,
}
#: What an inserted or reroled row leads to: the assistant answers the user, else the user speaks.
ANSWER = [USER, USER, ASSISTANT, USER]
#: Rows to insert at the end of a conversation before it is legal.
CLOSING = [0, 2, 1, 0]

Vector = tuple[int, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with one row, as (edit, cost, order reached), by edit."""
    found = [(DELETE, _COST[DELETE], state)]
    if symbol != "x":
        more = _CUT_OFF_COST if symbol.isupper() else 0
        if (after := _NEXT.get((symbol.lower(), state))) is not None:
            found.append((KEEP, _COST[KEEP] + more, after))
        found.append((REROLE, _COST[REROLE] + more, ANSWER[state]))
    return found


@lru_cache(maxsize=4096)
def _power(symbol: str, level: int) -> tuple[Vector, ...]:
    """Least costs from order to order over 2 ** level rows, with insertions before each."""
    if level:
        half = _power(symbol, level - 1)
        columns = [_before(half, tuple(row[j] for row in half)) for j in STATES]
        return tuple(tuple(column[i] for column in columns) for i in STATES)
    costs = [[_NEVER] * len(STATES) for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        for _ in range(3):  # a third insertion only repeats an order reached before
            for _, cost, after in _edits(symbol, state):
                costs[start][after] = min(costs[start][after], inserted + cost)
            state, inserted = ANSWER[state], inserted + _COST[INSERT]
    return tuple(map(tuple, costs))


def _before(matrix: tuple[Vector, ...], after: Vector) -> Vector:
    """Least costs to go before some rows, from those after them."""
    return tuple(min(_NEVER, *(a + b for a, b in zip(row, after, strict=True))) for row in matrix)


@lru_cache(maxsize=1 << 14)
def _unroll(symbol: str, level: int, state: int, after: Vector) -> tuple[str, int]:
    """The first by ASCII of the cheapest edits of 2 ** level rows, and the order reached."""
    if level:
        first, state = _unroll(symbol, level - 1, state, _relative(_before(_power(symbol, level - 1), after)))
        rest, state = _unroll(symbol, level - 1, state, after)
        return first + rest, state
    total = _before(_power(symbol, 0), after)
    inserted = ""
    while True:
        edits = {edit: (reached, cost + after[reached]) for edit, cost, reached in _edits(symbol, state)}
        answer = ANSWER[state]
        for edit in (DELETE, INSERT, KEEP, REROLE):
            if edit == INSERT and _COST[INSERT] + total[answer] == total[state]:
                inserted, state = inserted + INSERT, answer
                break
            if edit in edits and edits[edit][1] == total[state]:
                return inserted + edit, edits[edit][0]


def _relative(costs: Vector) -> Vector:
    """Costs less the least of them, so that equal situations are remembered as one."""
    least = min(costs)
    return tuple(cost - least if cost < _NEVER else _NEVER for cost in costs)


def _levels(length: int) -> list[int]:
    return [level for level in range(length.bit_length()) if length >> level & 1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(runs: tuple[tuple[str, int], ...], start: int) -> dict[int, tuple[int, str]]:
    """Cost and edits of some rows by the order they reach, from the order before them.

    ``runs`` are pairs of a symbol and how often it stands in a row.  Of
    equally cheap edits the first by ASCII is taken; two such ways never
    begin alike and go on, as an insertion always costs, so the best edits
    of a long conversation are made of the best edits of its parts.
    """
    parts = [(symbol, level) for symbol, length in runs for level in _levels(length)]
    found = {}
    for end in STATES:
        costs = tuple(0 if state == end else _NEVER for state in STATES)
        after = []
        for symbol, level in reversed(parts):
            after.append(costs)
            costs = _before(_power(symbol, level), costs)
        if costs[start] < _NEVER:
            state, edits = start, []
            for (symbol, level), later in zip(parts, reversed(after), strict=True):
                done, state = _unroll(symbol, level, state, _relative(later))
                edits.append(done)
            found[end] = costs[start], "".join(edits)
    return found
