import heapq
import random

from relscope.llm.conversation_repair import repair_conversations
from relscope.llm.role_edits import cheapest_edits

TURNS = "conv_id long, turn long, role string, text string, block string"


def slow_repair(symbols):
    """Cost and first cheapest edits of a row of symbols, by a search over all edits."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, row, roles = heapq.heappop(queue)
        legal = roles in ("", "sua") or roles == "ua"
        if row == len(symbols) and legal:
            return cost, edits
        if (row, roles) in done:
            continue
        done.add((row, roles))

        def add(edit, more, used, role, cost=cost, edits=edits, row=row, roles=roles):
            after = roles + role
            # Only how the roles end matters, and whether there are any.
            after = {"uau": "u", "suau": "su", "uaua": "ua"}.get(after, after)
            if after in ("", "s", "u", "ua", "su", "sua"):
                heapq.heappush(queue, (cost + more, edits + edit, row + used, after))

        for role in "ua":
            add("I", 3, 0, role)
        if row < len(symbols):
            add("D", 4, 1, "")
            if (symbol := symbols[row]) != "x":
                more = 3 * symbol.isupper()
                add("K", more, 1, symbol.lower())
                for role in "ua":
                    add("R", 3 + more, 1, role)


def close(found):
    closing = [0, 2, 1, 0]
    return min((cost + 3 * closing[end], edits + "I" * closing[end]) for end, (cost, edits) in found.items())


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(1)
    for _ in range(1500):
        runs = []
        for _ in range(rng.randint(0, 5)):
            symbol = rng.choice("suaoSUAOxuaua")
            if not runs or runs[-1][0] != symbol:
                runs.append((symbol, rng.choice([1, 1, 1, 2, 3, 6])))
        assert close(cheapest_edits(tuple(runs), 0)) == slow_repair("".join(s * n for s, n in runs)), runs


def test_a_run_of_a_million_rows_is_not_walked_row_by_row():
    cost, edits = close(cheapest_edits((("u", 1_000_000),), 0))
    assert (cost, len(edits)) == (1_500_000, 1_000_000)


def slow_conversation(rows):
    """The report and the repaired lines of one conversation's rows of (turn, role, text)."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    counts, seen, symbols = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        initial = role[0] if role[0] in "sua" else "o"
        fault = None
        if not text.strip(" \t\n\v\f\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.strip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        symbols += {"truncated": initial.upper(), None: initial}.get(fault, "x")
    pairs = zip(rows, rows[1:], strict=False)
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in pairs)
    turns = {row[0] for row in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, edits = slow_repair(symbols)
    lines, left = [], iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            answer = "assistant" if lines and lines[-1][0][0] == "u" else "user"
            lines.append((role if edit == "K" else answer, text))
    return (gaps, *counts.values(), illegal, cost, edits), lines


def test_conversations_match_a_search_over_all_edits(spark):
    rng = random.Random(7)
    said = ["Hello.", "Yes!", "Well", "", " \n", "No?\t", "More and", None, "ok."]  # made up for the test
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            role = rng.choice(["user", "assistant", "system", "tool", None]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            turn = rng.choice([turn, turn, turn * 3, None, -turn])
            rows += [(conv or None, turn, role, rng.choice(said), "left")] * rng.choice([1, 1, 1, 2, 4])
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    for block_turns in (4, 4096):
        repair = repair_conversations(frame, block_turns)
        found = {row["conv_id"]: tuple(row)[1:] for row in repair.conversations.collect()}
        lines = {}
        for row in repair.turns.orderBy("conv_id", "block", "place").collect():
            lines.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
        for conv in {row[0] for row in rows}:
            report, repaired = slow_conversation([row[1:4] for row in rows if row[0] == conv])
            assert found[conv] == report
            assert lines.get(conv, []) == repaired
        assert len(found) == 120
    assert repair_conversations(frame.limit(0)).conversations.count() == 0
