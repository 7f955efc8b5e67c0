import random

import numpy as np

from relscope.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.rows import by_id, make_documents


def slow_runs(words):
    """Runs (start, length, period) by comparing the words at every distance."""
    found, known = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period) and (start, length) not in known:
                known.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic(rng, letters, count):
    """Words made up of stretches that repeat, repeat with a flaw, or nest repetition."""
    words = []
    while len(words) < count:
        unit = rng.choices(letters, k=rng.randint(1, 20))
        if rng.random() < 0.3:
            unit = (unit * rng.randint(1, 12)) + rng.choices(letters, k=rng.randint(0, 3))
        piece = unit * rng.choice([1, 1, 2, 3, 4, 9])
        if rng.random() < 0.3:
            piece[rng.randrange(len(piece))] = rng.choice(letters)
        words += piece[: len(piece) - rng.randint(0, len(unit) - 1)]
    return words


def test_runs_match_a_comparison_at_every_distance():
    rng = random.Random(3)
    total = 0
    for _ in range(250):
        texts = [periodic(rng, range(rng.choice([1, 2, 3, 8, 60])), rng.choice([1, 30, 90, 400])) for _ in range(rng.randint(1, 4))]
        texts += [[1] * rng.randint(0, 60)]
        words = np.array([word for text in texts for word in text], np.uint64)
        document = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(text) for text in texts])
        expected, first = [], 0
        for text in texts:
            expected += [(first + start, first + start + length, period) for start, length, period in slow_runs(text)]
            first += len(text)
        assert list(map(tuple, periodic_runs(words, document).tolist())) == expected
        total += len(expected)
    assert total > 500


def test_documents_lose_what_their_runs_repeat(spark):
    # Repetitions made up for the test.
    extra = ["x " + "Yes no\n" * 400 + "end", "a " * 20000, "one two three " * 7 + "one two", "A a " * 11, "é\x1cz " * 24]
    docs = make_documents(spark, extra=extra)
    found = by_id(find_runs(docs))
    texts = {row["doc_id"]: (row["text"] or "").encode().split() for row in docs.collect()}
    assert found.keys() == texts.keys()
    for doc_id, words in texts.items():
        runs = slow_runs(words) if len(words) < 10000 else [(0, 20000, 1)] if len(set(words)) == 1 else []
        assert [tuple(run) for run in found[doc_id]["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc_id]["collapsed"].encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)
    # 23 and 22 words are too few for a run.
    assert sum(len(row["runs"]) for row in found.values()) == 3
    assert find_runs(docs.limit(0)).count() == 0
