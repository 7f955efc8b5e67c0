import hashlib
import re

from relscope.llm.decontamination import contamination
from relscope.llm.license_scan import PHRASES, scan_licenses
from tests.llm.rows import ascii_lower, by_id, make_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(ascii_lower(text))


def slow_hits(words, items):
    hit, found = set(), set()
    for item_id, text in items:
        item = words_of(text)
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(hit), sorted(found)


def test_contamination_matches_a_search_of_all_windows(spark):
    source = make_documents(spark).filter("text is not null").orderBy("doc_id").limit(20).collect()
    parts = [source[i]["text"].split() for i in range(20) if len(source[i]["text"].split()) > 30]
    items = [(i, " ".join(part[5 : 5 + n])) for i, (part, n) in enumerate(zip(parts, (10, 11, 25, 9, 4, 1), strict=False))]
    items += [(10, items[0][1]), (10, items[0][1]), (11, None), (12, "?"), (None, items[1][1])]
    pasted = [f"before {items[2][1].upper()} after", "x " + " ".join(parts[0][6:15]) + " y"]
    docs = make_documents(spark, extra=pasted)
    found = by_id(contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    texts = {row["doc_id"]: words_of(row["text"]) for row in docs.collect()}
    assert found.keys() == texts.keys()
    for doc_id, words in texts.items():
        n_hit, ids = slow_hits(words, [item for item in items if item[0] is not None])
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"], row["n_items"]) == (len(words), n_hit, ids, len(ids))
        assert row["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert sum(row["n_hit"] > 0 for row in found.values()) > 5


def test_passages_that_many_items_share_name_all_of_them(spark):
    shared = "read the text below and choose the one best answer"
    items = [(i, f"{shared} number {i} of {i % 3}") for i in range(300)]
    docs = [(None, f"please {shared}"), (1, shared.upper()), (1, "nothing"), (2, f"{shared} number 7 of 1"), (3, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    rows = contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    found = sorted((row["doc_id"] or 0, row["n_words"], row["n_hit"], row["n_items"]) for row in rows)
    assert found == [(0, 11, 10, 300), (1, 1, 0, 0), (1, 10, 10, 300), (2, 14, 14, 300), (3, 0, 0, 0)]


def test_contamination_without_items_or_documents(spark):
    docs, none = make_documents(spark, count=3), spark.createDataFrame([], "item_id long, text string")
    assert {row["n_hit"] for row in contamination(docs, none).collect()} == {0}
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a b")], none.schema)).count() == 0


def test_license_phrases_match_a_search_of_all_places(spark):
    extra = [
        "All rights reserved, CC-BY. all rights RESERVED",
        "General Public License",
        "all rights not reserved",
        "cc by cc by",
    ]
    docs = make_documents(spark, extra=extra)
    found = by_id(scan_licenses(docs))
    for doc_id, text in ((row["doc_id"], row["text"]) for row in docs.collect()):
        words = words_of(text)
        places = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, row = [place for place, _ in places], found[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= {*row["labels"].split(","), ""}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_license_notices_survive_inserted_and_missing_words(spark):
    texts = [
        "foo. Licensed under the Apache License, Version 2.0. bar",
        "Licensed under the well known Apache License, Version 2.0",
        "Permission is granted, free of charge, to any person obtaining a copy of this software",
        "the license of the version under which the copy is",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(scan_licenses(docs))
    assert [found[i]["labels"] for i in range(4)] == ["apache", "apache", "mit", ""]
    assert [(s["start"], s["end"]) for s in found[0]["spans"]] == [(1, 9)]
    assert found[0]["score"] == 1.0 and 0.7 < found[1]["score"] < 1.0 and found[3]["score"] == 0.0
