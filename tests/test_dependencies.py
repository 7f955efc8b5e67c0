import random
from itertools import combinations

from relscope.operators import dependencies
from relscope.operators.dependencies import column_dependencies


def exhaustive(names, rows):
    """All smallest determinants and keys, by comparing every set with every column."""

    def determines(columns, column):
        seen = {}
        return all(seen.setdefault(tuple(repr(row[c]) for c in columns), repr(row[column])) == repr(row[column]) for row in rows)

    sets = [s for size in range(len(names) + 1) for s in combinations(range(len(names)), size)] if rows else []
    holds = {(s, c) for s in sets for c in range(len(names)) if c not in s and determines(s, c)}
    holds |= {(s, "*") for s in sets if all(c in s or (s, c) in holds for c in range(len(names)))}
    smallest = {(s, c) for s, c in holds if not any((t, c) in holds for n in range(len(s)) for t in combinations(s, n))}
    return {(",".join(sorted(names[i] for i in s)), c if c == "*" else names[c]) for s, c in smallest}


def test_dependencies_match_an_exhaustive_search(spark):
    draw = random.Random(5)
    tables = [
        [(draw.choice([None, "", "a"]), draw.randrange(3), draw.choice([None, 1.5, 2.0]), i // 3, [draw.choice([None, 1])]) for i in range(size)]
        for size in (0, 1, 7, 14)
    ]
    tables.append([(a, b, float(a == "x"), b % 2, [b]) for a in "xyz" for b in range(4)] * 2)
    names = ["b.c", "a", "weight", "part", "list"]
    for rows in tables:
        frame = spark.createDataFrame(rows, "`b.c` string, a int, weight double, part int, list array<int>")
        found = column_dependencies(frame, "t").collect()
        assert len(found) == len(set(found))
        assert {(row["determinant"], row["dependent"]) for row in found} == exhaustive(names, rows)


def test_the_whole_table_is_asked_only_what_some_rows_leave_open(spark, monkeypatch):
    rows = [(i, i % 7, i % 5, i % 7 * 2) for i in range(400)]
    asked, ask = [], dependencies._undetermined

    def count(codes, questions):
        asked.append(sum(map(len, questions.values())))
        return ask(codes, questions)

    monkeypatch.setattr(dependencies, "WITNESSES", 40)
    monkeypatch.setattr(dependencies, "_undetermined", count)
    found = column_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int"), "t").collect()
    assert {(row["determinant"], row["dependent"]) for row in found} == exhaustive("abcd", rows)
    assert sum(asked[1::2]) < sum(asked[::2]) / 2


def test_comparing_some_rows_once_leaves_little_to_ask_the_table(spark, monkeypatch):
    draw = random.Random(8)
    values = [None, "", "a", "b"]
    rows = [(i, draw.choice(values), draw.choice(values), i % 11, draw.choice(values), i % 11 // 4) for i in range(500)]
    rows += rows[::5]
    asked, ask = [], dependencies._undetermined

    def count(codes, questions):
        asked.append(sum(map(len, questions.values())))
        return ask(codes, questions)

    monkeypatch.setattr(dependencies, "WITNESSES", 60)
    monkeypatch.setattr(dependencies, "_undetermined", count)
    found = column_dependencies(spark.createDataFrame(rows, "a int, b string, c string, d int, e string, f int"), "t").collect()
    expected = exhaustive("abcdef", rows)
    assert {(row["determinant"], row["dependent"]) for row in found} == expected
    # Six columns have 186 questions; those with the answer yes have to be asked.
    assert len(expected) - 1 <= sum(asked) <= 2 * len(expected)
