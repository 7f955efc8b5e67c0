import random
import re
import time

import pytest

from relscope.llm import personal_data
from tests.llm.rows import by_id

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += sum(map(int, str(int(digit) * (1 + place % 2))))
    return total % 10 == 0


def plain_spans(text):
    """What the patterns find by a search from every place."""
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = "".join(c for c in match[0] if c in "0123456789")
            good = {
                "email": True,
                "ip": all(int(part or 0) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and checksum(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((match.start(), list(PLAIN).index(kind), match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_patterns_match_a_plain_search_on_random_texts():
    rng = random.Random(2)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "_", "a", "b.c", "x@y.z", "1", "0", "00", "255", "10.1.2.3", "4111 1111 1111 1111", "é", "\n"]
    total = 0
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
        total += len(plain_spans(text))
    assert total > 5000


@pytest.mark.parametrize("unit", ["7", "a", ".", "1.", "a@", "+", "+1(", "1 ", "a.b@c-", "@", "0 a@b.c "])
def test_time_is_in_proportion_to_the_text(unit):
    start = time.process_time()
    personal_data.pattern_spans("@ + " + unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 10


def test_numbers_with_thousands_of_zeros_are_read():
    zeros = "0" * 6000
    assert personal_data.pattern_spans(f"1.2.3.{zeros}1") == [(0, 6007, "ip")]
    assert personal_data.pattern_spans(f"1.2.3.{zeros}256") == []


def secret(rng):
    """A credential made up for the test."""
    kind = rng.choice(["0123456789abcdef", "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789"])
    return "".join(rng.choices(kind, k=rng.choice([32, 40])))


def test_secrets_are_found_where_no_word_announces_them(spark):
    rng = random.Random(8)
    rows = [(i, f"set {rng.choice(['token', 'password', 'key'])} = {secret(rng)} then 12 of {rng.randint(1, 9999999)} rows", "") for i in range(400)]
    planted, clean = {}, set()
    for i in range(1000, 1200):
        planted[i] = secret(rng)
        rows.append((i, f"they wrote {planted[i]} on page {rng.randint(1, 10**8)}", ""))
    for i in range(2000, 2200):
        clean.add(i)
        rows.append((i, f"in {rng.randint(1900, 2030)} about {rng.randint(1, 10**9)} people at 12:30:15 saw chapter{rng.randint(1, 99)}", ""))
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")))
    caught = sum(any(s["start"] <= 11 and s["end"] >= 11 + len(value) for s in found[i]["spans"]) for i, value in planted.items())
    assert caught >= 0.9 * len(planted)
    assert sum(bool(found[i]["spans"]) for i in clean) <= 0.05 * len(clean)


def test_a_long_list_of_numbers_is_decoded_in_blocks():
    weights = personal_data.train([("+1 (555) 010-9999", "call"), ("12 500", "of")] * 30)
    text = "call 5 " + "+1 (555) 010-9999 17 " * 3000
    base, spans = personal_data.find_spans(text, weights)
    assert len(base) == 3000 and set(base) <= set(spans)
