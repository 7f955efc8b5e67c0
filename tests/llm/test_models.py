import math
import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from relscope.llm import language_id, language_model, personal_data
from relscope.llm.elias_fano import EliasFano
from tests.llm.rows import ascii_lower, by_id, make_documents


@pytest.mark.parametrize(("count", "below"), [(0, 5), (1, 1 << 63), (200, 210), (5000, 1 << 40)])
def test_elias_fano_finds_what_it_holds(count, below):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, below, count, dtype=np.uint64))
    sequence = EliasFano.encode(values)
    assert (sequence.get(np.arange(len(values))) == values).all()
    queries = np.concatenate([values, values + np.uint64(1), rng.integers(0, below, 50, dtype=np.uint64)])
    place = {int(value): i for i, value in enumerate(values)}
    assert sequence.find(queries).tolist() == [place.get(int(query), -1) for query in queries]


def test_language_model_matches_plain_counts(spark):
    docs = make_documents(spark, extra=["\x00 a \x00\x00", "\x00", "\x01 \x00"])
    texts = {row["doc_id"]: [*ascii_lower(row["text"]).encode().split(), None] for row in docs.collect()}
    model = language_model.train(docs.filter("doc_id % 2 = 0"))
    found = by_id(language_model.score_texts(docs, model))
    training = [text for doc_id, text in texts.items() if doc_id % 2 == 0]
    counts = Counter(token for text in training for token in text)
    pairs = Counter(pair for text in training for pair in zip([None, *text], text, strict=False))
    kept = {pair: n - language_model.DISCOUNT for pair, n in pairs.items() if n >= 2}
    used = Counter()
    for (before, _), n in kept.items():
        used[before] += n
    total, distinct = counts.total(), len(counts)

    def share(token):
        return (counts[token] + 0.5) / (total + 0.5 * (distinct + 1))

    def after(before, token):
        if (before, token) in kept:
            return kept[before, token] / counts[before]
        return share(token) * (1 - used[before] / counts[before] if counts[before] else 1.0)

    for doc_id, text in texts.items():
        row = found[doc_id]
        assert (row["n_tokens"], row["train_tokens"]) == (len(text), total)
        assert row["n_known"] == sum(counts[token] > 0 for token in text)
        assert row["base_score"] == pytest.approx(sum(math.log10(share(token)) for token in text))
        exact = sum(math.log10(after(*pair)) for pair in zip([None, *text], text, strict=False))
        assert row["score"] == pytest.approx(exact, abs=0.021 * len(text))


def test_language_model_of_no_texts(spark):
    docs = make_documents(spark, count=3)
    model = language_model.train(docs.limit(0))
    assert {row["n_known"] for row in language_model.score_texts(docs, model).collect()} == {0}
    assert language_model.score_texts(docs.limit(0), model).count() == 0


def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


#: Syllables of languages made up for the test.
SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ung", "ver", "keit"], "xc": ["ção", "lhe", "ndo", "mi"]}


def speak(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(4)
    rows = [(i, speak(rng, lang, rng.randint(5, 40)), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    # Two scripts without spaces, of which the vocabulary knows few or no pieces.
    rows += [(2000 + i, "".join(rng.choices(letters, k=90)), lang) for i in range(60) for lang, letters in (("xd", "ሰላምለዓ"), ("xe", "สวัดีชา")) if i % 2 == (lang == "xe")]
    rows += [(900, None, "xa"), (901, "", None), (902, "12 + 3?", "xb"), (903, speak(rng, "xb", 3) * 3000, "xb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 45 or doc_id between 2000 and 2030"), pieces())
    found = by_id(language_id.identify(docs.drop("lang"), model))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows if 45 <= i < 900 or i == 903 or i > 2030)
    assert [tuple(found[i])[1:] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_without_labels_no_language_is_known(spark):
    docs = make_documents(spark, count=3)
    model = language_id.train(docs.filter("lang is null"), pieces())
    assert {row["lang_pred"] for row in language_id.identify(docs, model).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("text", ["Thereof on éa", "x " + "withoutanyspaceé" * 12 + " on", "ሰላምለዓለም" * 9])
def test_word_probability_sums_over_all_segmentations(text):
    vocabulary = pieces()
    size = language_id._pieces(vocabulary).size
    chances = np.vstack([np.random.default_rng(1).random((size, 2)) / size, np.zeros((1, 2))])
    model = language_id.LanguageModel(vocabulary, ["a", "b"], chances)
    column = language_id.text_array(pa.array([text]))
    (words,) = language_id.split_words(column, language_id.NONSPACE)
    found = language_id.word_scores(model, words, language_id._slice_bytes(column, words))

    table = language_id._pieces(vocabulary)

    def total(word):
        sums = [np.array([Fraction(0)] * 2) for _ in word] + [np.array([Fraction(1)] * 2)]
        for at in reversed(range(len(word))):
            sums[at] = exact[word[at]] * sums[at + 1]
            for n in range(1, min(16, len(word) - at) + 1):
                for begins in (False, True) if at == 0 else (False,):
                    _, piece = table.find(np.array([language_id.hash_bytes(word[at : at + n])], np.uint64), begins)
                    sums[at] = sums[at] + (exact[piece[0]] * sums[at + n] if len(piece) else 0)
        return [math.log(x.numerator) - math.log(x.denominator) for x in sums[0]]

    exact = {i: np.array([Fraction(x) for x in row]) for i, row in enumerate(chances)}
    assert np.allclose(found, [total(word) for word in text.encode().lower().split()])


#: Personal data made up for the test.
MADE_UP = [
    ("write to jo.do+x@mail.example.com now", ["email:9:33"]),
    ("at 10.20.30.40 or 300.1.1.1", ["ip:3:14"]),
    ("card 4111 1111 1111 1111 and 4111 1111 1111 1112", ["card:5:24"]),
    ("call +1 (555) 010-9999 today, +1 2", ["phone:5:22"]),
    ("é+49 30 123456 a@b", ["phone:1:14"]),
    ("nothing here", []),
    ("", []),
    (None, []),
]


def test_pattern_spans_are_found_and_stay(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(MADE_UP)], "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs))
    for i, (_, expected) in enumerate(MADE_UP):
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in found[i]["base"]] == expected
        assert set(found[i]["base"]) <= set(found[i]["spans"])
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_the_field_learns_secrets_and_leaves_numbers_alone():
    rng = random.Random(2)

    def secret():
        return "".join(rng.choices("0123456789abcdef", k=40))

    stretches = [(f'"{secret()}"', "token") for _ in range(60)] + [(str(rng.randint(1, 10**9)), "of") for _ in range(200)]
    stretches += [(f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}", "call") for _ in range(60)]
    weights = personal_data.train(stretches)
    value = secret()
    base, spans = personal_data.find_spans(f'see 123456789 and token = "{value}" or 12', weights)
    assert (base, spans) == ([], [(27, 67, "secret")])
