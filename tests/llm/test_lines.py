import random
from collections import Counter

import numpy as np
import pytest

from relscope.llm.cuckoo import CuckooFilter
from relscope.llm.line_dedup import LineIndex
from tests.llm.rows import by_id


@pytest.mark.parametrize("count", [0, 1, 9, 4000])
def test_filter_holds_members_until_they_are_removed(count):
    values = np.random.default_rng(count).integers(0, 1 << 63, 2 * count + 100, dtype=np.uint64)
    members, others = values[:count], values[count:]
    found = CuckooFilter.with_room(count)
    found.add(members)
    assert found.holds(members).all() and not found.holds(others).any()
    found.remove(members[::2])
    assert found.holds(members[1::2]).all() and not found.holds(members[::2]).any()


def test_an_overfull_filter_keeps_all_members():
    values = np.arange(1, 60, dtype=np.uint64)
    found = CuckooFilter.with_room(1)
    found.add(values)
    assert found.holds(values).all() and len(found.rest)
    found.remove(values[:30])
    assert found.holds(values[30:]).all() and not found.holds(values[:30]).any()


def plain_key(line):
    return line.strip(" \t\n\v\f\r").encode().lower().decode()


def slow_clean(text, documents, least):
    counts = Counter(key for other in documents for key in {plain_key(line) for line in (other or "").split("\n")})
    lines = (text or "").split("\n")
    kept = [line for line in lines if not plain_key(line) or counts[plain_key(line)] < least]
    return len(lines), len(lines) - len(kept), "\n".join(kept)


def test_lines_come_and_go_with_the_documents(spark, tmp_path):
    rng = random.Random(5)
    lines = ["Read more", " read MORE\t", "É", "é", "", " ", "a b", "a  b", "\x00", "x" * 9000] + [f"line {i}" for i in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)] + [None, "", "\n\n", "Read more\n" * 30]

    def frame(numbers):
        rows = [(number, texts[number], "left") for number in numbers]
        return spark.createDataFrame(rows, "doc_id long, text string, high string").repartition(3)

    index = LineIndex(spark, str(tmp_path / "index"), least_documents=6)
    everything = range(len(texts))
    batches = [("first", everything[:30], []), ("second", everything[30:], everything[:9]), ("third", everything[:4], everything[20:50])]
    present = set()
    for name, inserted, deleted in batches:
        assert index.commit(name, frame(inserted), frame(deleted) if deleted else None)
        assert not index.commit(name, frame(inserted))
        present = present - set(deleted) | set(inserted)
        found = by_id(index.clean(frame(present)))
        assert found.keys() == present
        current = [texts[i] for i in present]
        for number in present:
            assert tuple(found[number])[1:] == slow_clean(texts[number], current, 6)
    assert index.clean(frame(everything).limit(0)).count() == 0
    assert LineIndex(spark, str(tmp_path / "empty")).clean(frame([3])).count() == 1
