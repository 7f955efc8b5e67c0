import os
import weakref

import numpy as np

from relscope.llm import language_id
from relscope.llm.tokens import word_encoder


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_another_job_frees_the_words_of_the_one_before():
    text = vocabulary("word_bpe_49k.json").decode()
    encoder = weakref.ref(word_encoder(text))
    assert word_encoder(text) is encoder()
    pieces = vocabulary("piece_bpe_32k.model")
    assert language_id._pieces(pieces) is language_id._pieces(pieces)
    assert encoder() is None


def test_scores_are_remembered_until_there_is_no_room(monkeypatch):
    monkeypatch.setattr(language_id, "_REMEMBERED", 15)
    known = language_id._Known(2)
    for hashes in ([7, 3], [5, 9, 1]):
        known.add(np.array(hashes, np.uint64), np.array([[h, -h] for h in hashes], float))
    found, scores = known.find(np.array([1, 2, 3, 5, 7, 8, 9, 10], np.uint64))
    assert found.tolist() == [True, False, True, True, True, False, True, False]
    assert scores.tolist() == [[h, -h] for h in (1, 3, 5, 7, 9)]
    known.add(np.array([4], np.uint64), np.array([[4.0, -4.0]]))
    assert known.find(np.array([3, 4], np.uint64))[0].tolist() == [False, True]
