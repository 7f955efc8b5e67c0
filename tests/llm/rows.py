"""Small tables of texts made up for the tests."""

import random
import string

WORDS = "the of and to in that is was for on with as by at from this have or one had not but what all were".split()


def make_text(rng, words):
    parts = []
    for _ in range(words):
        word = rng.choice(WORDS) if rng.random() < 0.4 else "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        parts.append(word.title() if rng.random() < 0.1 else word)
    return "".join(word + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for word in parts)


def make_documents(spark, seed=1, count=60, extra=()):
    """Documents with copies, near copies, odd texts and a clashing extra column."""
    rng = random.Random(seed)
    texts = [make_text(rng, rng.randint(3, 120)) for _ in range(count)]
    texts += [texts[0], texts[0].upper(), texts[1] + " tail", texts[2].replace(" ", "\t")]
    texts += [None, "", " \n\t", "?!", "É", make_text(rng, 9000), "a" * 5000, *extra]
    rows = [(number * 3, text, "left", "en") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, lang string").repartition(5)


def by_id(frame):
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def ascii_lower(text):
    return (text or "").encode().lower().decode()
