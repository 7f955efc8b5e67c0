"""Misspellings, near copies and retrieval, compared with searches over all pairs."""

import random

import numpy as np
import pyarrow as pa
from relscope.operators.spelling import _keys, misspelled_queries
from relscope.operators.two_tower import Settings, Towers, _places, two_tower_recommender

JUDGMENT = "example_id long, query string, query_id long, product_id string, product_locale string, esci_label string, split string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspell(rng, text):
    text = list(text)
    for _ in range(rng.randint(1, 3)):
        at = rng.randrange(len(text) + 1)
        text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "犬"])
    return "".join(text)


def test_misspellings_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    meant = ["dog bed", "ab", "a", "犬", "lamp é", "w" * 9] + ["".join(rng.choices("abcde ", k=n)).strip() for n in (20, 37, 38, 39, 40, 41, 42, 43, 150)]
    texts = meant * 6 + [misspell(rng, rng.choice(meant)) for _ in range(250)] + [None, "", " ", " DOG bed\t"]
    rows = [(text, "us" if i % 5 else "jp") for i, text in enumerate(texts)]
    counts = {}
    for text, locale in rows:
        if text and (key := text.lower().strip()):
            counts[locale, key] = counts.get((locale, key), 0) + 1
    expected = set()
    for (locale, query), n in counts.items():
        near = [(edits(query, other), -m, other) for (place, other), m in counts.items() if place == locale and m > n]
        near = [found for found in near if found[0] <= 2]
        if near:
            distance, rows_of, suggestion = min(near)
            expected.add((locale, query, n, suggestion, -rows_of, distance))
    found = misspelled_queries(spark.createDataFrame(rows, "query string, product_locale string")).collect()
    assert len(found) == len(expected) > 100
    assert set(map(tuple, found)) == expected
    assert misspelled_queries(spark.createDataFrame([], "query string, product_locale string")).count() == 0


def entered(text, searched):
    """The keys under which a query is entered in the index."""
    row = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([text]), pa.array([1]), pa.array([2])], names=["place", "query", "id", "n_rows"])
    return [key for batch in _keys(searched)(iter([row])) for key in batch.column("key").to_pylist()]


def test_queries_up_to_two_edits_apart_share_a_key():
    rng = random.Random(6)
    for size in [*range(1, 28), 60, 200]:
        for _ in range(60):
            meant = "".join(rng.choices("ab é犬", k=size))
            wrong = list(meant)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(wrong) + 1)
                wrong[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
            assert not wrong or set(entered("".join(wrong), True)) & set(entered(meant, False)), (meant, wrong)


def test_long_queries_have_few_keys():
    for size in (25, 40, 300):
        text = "".join(chr(97 + i * i % 23) for i in range(size))
        assert len(entered(text, True)) <= 100 and len(entered(text, False)) <= 10


def test_towers_find_matching_themes_better_than_popularity(spark, tmp_path):
    rng = random.Random(6)
    themes = [([f"ask{t}x{i}" for i in range(6)], [f"item{t}x{i}" for i in range(6)]) for t in range(12)]
    catalog = [(f"P{i:04}", "us", " ".join(rng.choices(themes[i % 12][1], k=4)), "Acme") for i in range(600)]
    judged = []
    for i in range(4000):
        product = rng.randrange(600)
        query = " ".join(rng.choices(themes[product % 12][0], k=3))
        judged.append((i, query, i // 4, f"P{product:04}", "us", "E" if i % 9 else "I", "train" if i < 3600 else "test"))
    judged += [(9000, None, 1, "P0001", "us", "E", "test"), (9001, "lost", 1, None, "us", "E", "test"), judged[0]]
    frames = (
        spark.createDataFrame(judged, JUDGMENT),
        spark.createDataFrame(catalog, "product_id string, product_locale string, product_title string, product_brand string"),
    )
    settings = Settings(dimension=16, features=4096)
    found = two_tower_recommender(*frames, str(tmp_path / "model"), settings).toPandas()
    assert len(found) == sum(row[5] == "E" and 3600 <= row[0] < 4000 for row in judged)
    # A theme has 50 of the 600 listings, so a perfect model ranks its products around 25.
    assert found["position"].median() < 50 < 200 < found["popular_position"].median()
    towers = Towers.load(spark, str(tmp_path / "model"))
    assert towers.query.shape == towers.product.shape == (4096, 16) and np.isfinite(towers.query).all()
    assert two_tower_recommender(frames[0].limit(0), frames[1], str(tmp_path / "none"), settings).count() == 0


def test_places_of_many_rows_are_found_at_once():
    others = np.array([[3, 1, 2, 2], [0, 0, 0, 0]])
    assert _places(others, np.array([2, 1])).tolist() == [3, 1]
    assert _places(others[:1], np.array([0, 2, 9])).tolist() == [5, 3, 1]
    assert _places(others[:1, :0], np.array([0, 2])).tolist() == [1, 1]
