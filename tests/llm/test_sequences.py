import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from relscope.llm.packing import CAPACITY, pack, pack_documents
from relscope.llm.sharding import balanced_shards, minimax_cuts
from relscope.llm.token_rollup import TokenRollup, count_tokens
from tests.llm.rows import by_id, make_documents


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


#: Texts that hold the tokenizer's special tokens, or nearly.
SPECIAL = ["hi <|endoftext|> there", "a<|startoftext|>b\n<|ENDOFTEXT|>", "<|ENDOFTEXT|>", "<|endoftext|"]


def test_packed_pieces_make_up_every_document(spark, vocabulary):
    docs = make_documents(spark, extra=["Σας ΟΔΟΣ", "x\x1cy z\xa0q", "İ é ́ it's 12½", *SPECIAL])
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = {row["doc_id"]: [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2] for row in docs.collect()}
    pieces = pack_documents(docs, vocabulary).orderBy("doc_id", "start").collect()
    found = {doc_id: [] for doc_id in expected}
    for row in pieces:
        assert (row["start"], row["doc_tokens"]) == (len(found[row["doc_id"]]), len(expected[row["doc_id"]]))
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert found == expected
    filled = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= CAPACITY
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(0)
    for count in (1, 2, 30, 900):
        sizes = rng.integers(1, 1025, count)
        sums = np.bincount(pack(sizes), sizes)
        assert sums.max() <= CAPACITY
        assert len(sums) <= -(-sizes.sum() // CAPACITY) * 1.02 + 1
        assert count < 30 or sums.max() - sums.min() <= 0.02 * CAPACITY


def slow_least_capacity(sizes, shards):
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
    return best[-1]


def test_cuts_reach_the_least_possible_capacity():
    rng = np.random.default_rng(1)
    for shards in (1, 2, 3, 5):
        for _ in range(15):
            sizes = (rng.integers(0, 20, 9) ** 2).tolist()
            cuts = [0, *minimax_cuts(sizes, shards), len(sizes)]
            assert cuts == sorted(cuts) and len(cuts) == shards + 1
            assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) == slow_least_capacity(sizes, shards)


def test_shards_hold_every_document_once(spark):
    docs = make_documents(spark, count=400)
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in docs.collect()}
    found = by_id(balanced_shards(docs, shards=4))
    assert found.keys() == texts.keys()
    shard_of, slots, sizes = {}, {}, {}
    for doc_id, row in found.items():
        text = texts[doc_id]
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        assert shard_of.setdefault(text, row["shard"]) == row["shard"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        sizes[row["shard"]] = sizes.get(row["shard"], 0) + row["size"]
    assert all(sorted(values) == list(range(len(values))) for values in slots.values())
    biggest = max(map(len, texts.values())) + 8
    assert len(sizes) == 4 and max(sizes.values()) <= max(biggest, 1.05 * sum(sizes.values()) / 4)
    assert balanced_shards(docs.limit(0)).count() == 0


def test_rollup_follows_inserts_deletes_and_revisions(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, tokens long, old_tokens long"

    def change(*rows):
        return spark.createDataFrame(rows, schema)

    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    first = change(("a", "en", "v1", 5, None), ("a", "en", "v1", 7, None), ("b", None, "v1", 0, None))
    assert rollup.commit("first", first)
    assert not rollup.commit("first", first)
    rollup.commit("second", change(("a", "en", "v1", None, 5), ("a", "en", "v1", 9, 7), ("a", "en", "v2", 8, None)))
    (tmp_path / "totals" / "third" / "cut-short").mkdir(parents=True)  # an attempt that never finished
    expected = {("a", "en", "v1", 1, 9), ("a", "en", "v2", 1, 8), ("b", None, "v1", 1, 0)}
    assert set(map(tuple, rollup.totals().collect())) == expected
    rollup.commit("third", change(("b", None, "v1", None, 0)))
    assert {row["source"] for row in rollup.totals().collect()} == {"a"}


def test_token_counts_match_the_tokenizer(spark, vocabulary):
    docs, tokenizer = make_documents(spark, extra=SPECIAL), Tokenizer.from_str(vocabulary)
    found = by_id(count_tokens(docs, vocabulary))
    for row in docs.collect():
        expected = len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
        assert found[row["doc_id"]]["tokens"] == expected and found[row["doc_id"]]["key"] == "left"
