"""A word-pair language model in Elias-Fano tries, for scoring texts.

Counts of words and word pairs are taken over all training texts by a
shuffle.  They become a trie of two levels: words, and below each word the
words that follow it.  A level's sorted hashes and the pointers from words
to their successors are Elias-Fano sequences, and probabilities are
quantised to one byte.  Each level is dealt out in shards of bounded size,
built by separate tasks and written to the shared folder; executors fetch
the files through Spark and map them into memory, so the model never passes
through one process's memory.

The probability of a word after another is its discounted share of what
followed there; for pairs not kept, the rest of the probability is spread
in proportion to how common words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.llm import mapped_arrays
from relscope.llm.elias_fano import EliasFano
from relscope.llm.words import NONSPACE, Words, mix, split_words
from relscope.sources.workspace import materialize

#: Word pairs seen less often are not kept; their probability goes to the rest.
LEAST_PAIR_COUNT = 2

#: Entries that one shard of a level holds on average.
SHARD_ENTRIES = 1 << 20

DISCOUNT = 0.75
_STEP = 0.04  # of the decimal logarithm, per quantum
_CHILD_BITS = 28
_CHILD = np.uint64((1 << _CHILD_BITS) - 1)

#: Stands for the end of a text, and before its first word: the hash of no characters, which no word has.
_END = mix(np.array([0], np.uint64))[0]


def _stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts with an end after each, and the text of each token."""
    texts = np.arange(len(words.count))
    stream = np.full(len(words.hashes) + len(texts), _END)
    stream[np.arange(len(words.hashes)) + words.doc] = words.hashes
    return stream, np.repeat(texts, words.count + 1)


def _pairs(stream: np.ndarray) -> np.ndarray:
    """A key for every token and the one before it: 36 bits of the former's hash, then 28 of its own."""
    before = np.concatenate([[_END], stream[:-1]])
    return before & ~_CHILD | stream >> np.uint64(64 - _CHILD_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        streams = [_stream(words)[0] for words in split_words(batch.column(0), NONSPACE)]
        if streams:
            stream = np.concatenate(streams)
            for order, keys in ((1, stream), (2, _pairs(stream))):
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), order, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                    names=["order", "key", "n"],
                )


def _quantum(probability: F.Column) -> F.Column:
    return F.least(F.lit(255), F.round(-F.log10(probability) / _STEP)).cast("int")


def _arrays(level: str, shard: int, arrays: dict[str, np.ndarray]) -> pa.Table:
    names = [f"{level}-{shard}-{name}" for name in arrays]
    return pa.table({"name": names, "data": pa.array(map(mapped_arrays.packed, arrays.values()), pa.binary())})


def _sequence(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    sequence = EliasFano.encode(values)
    parts = dict(zip(("low", "high", "ones", "zeros"), sequence.arrays, strict=True))
    return {f"{name}-{part}": array for part, array in parts.items()} | {
        f"{name}-shape": np.array([sequence.size, sequence.low_bits])
    }


def _word_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Words in the order of their hashes, with exact counts and the quantised share left for pairs not kept."""
    hashes = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts, number = np.unique(rows["n"].to_numpy()[order], return_inverse=True)
    small = np.min_scalar_type(len(counts))
    arrays = _sequence("hash", hashes[order]) | {
        "counts": counts,
        "count": number.astype(small),
        "rest": rows["quantum"].to_numpy()[order].astype(np.uint8),
    }
    return _arrays("word", key[0].as_py(), arrays)


def _pair_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The words of a shard that have successors, pointers to these, and the successors.

    A successor is stored relative to its context: the part of the sequence
    between two pointers is spread evenly over the hashes it may hold.
    """
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    contexts, first, number = np.unique(keys[order] >> np.uint64(_CHILD_BITS), return_index=True, return_inverse=True)
    pointers = np.append(first, len(keys)).astype(np.uint64)
    places = _relative(pointers[number], pointers[number + 1], keys[order])
    arrays = _sequence("context", contexts) | _sequence("pointer", pointers) | _sequence("successor", places)
    return _arrays("pair", key[0].as_py(), arrays | {"probability": rows["quantum"].to_numpy()[order].astype(np.uint8)})


def _relative(first: np.ndarray, last: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (first << np.uint64(_CHILD_BITS)) + (keys & _CHILD) * (last - first)


def _shard_bits(entries: int) -> int:
    return max(0, (entries // SHARD_ENTRIES).bit_length())


@dataclass
class LanguageModel:
    """Names of the model's files, its tokens and distinct tokens, and how many bits number a level's shards."""

    files: tuple[str, ...]
    tokens: int
    distinct: int
    word_bits: int
    pair_bits: int


def train(texts: DataFrame, least_pair_count: int = LEAST_PAIR_COUNT) -> LanguageModel:
    """Learn from the ``text`` column; a null text counts as empty, and no rows give a model without words.

    Tokens are what white space separates, with A to Z lower-cased, and one
    end for each text.
    """
    counts = texts.select("text").mapInArrow(_count, "order int, key long, n long")
    # Batches have been counted where they were read, so rows go to their key's task at once.
    counts = counts.repartition("key", "order").groupBy("order", "key").agg(F.sum("n").alias("n"))
    counts = materialize(counts.filter((F.col("order") == 1) | (F.col("n") >= least_pair_count)), "word-counts")
    words, pairs = (counts.filter(F.col("order") == order).select("key", "n") for order in (1, 2))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    word_bits, pair_bits = _shard_bits(distinct), _shard_bits(pairs.count())

    kept = F.col("n") - DISCOUNT
    context = F.shiftrightunsigned("key", _CHILD_BITS)
    followed = pairs.groupBy(context.alias("context")).agg(F.sum(kept).alias("kept"))
    words = words.withColumn("context", context)
    rest = 1 - F.coalesce("kept", F.lit(0.0)) / F.col("n")
    word_rows = words.join(followed, "context", "left").select(
        (F.shiftrightunsigned("key", 64 - word_bits) if word_bits else F.lit(0)).cast("int").alias("shard"),
        "key",
        "n",
        _quantum(F.greatest(rest, F.lit(1e-9))).alias("quantum"),
    )
    # Two words may share a context's 36 bits; their successors then share the sum of their counts.
    totals = words.groupBy("context").agg(F.sum("n").alias("total"))
    pair_rows = (
        pairs.withColumn("context", context)
        .join(totals, "context")
        .select(
            context.bitwiseXOR(F.col("key")).bitwiseAND(F.lit((1 << pair_bits) - 1)).cast("int").alias("shard"),
            "key",
            _quantum(kept / F.col("total")).alias("quantum"),
        )
    )
    shards = word_rows.groupBy("shard").applyInArrow(_word_shard, mapped_arrays.SCHEMA)
    shards = shards.union(pair_rows.groupBy("shard").applyInArrow(_pair_shard, mapped_arrays.SCHEMA))
    return LanguageModel(mapped_arrays.ship(shards, "language-model"), tokens, distinct, word_bits, pair_bits)


class _Trie:
    """The model's arrays, mapped into memory."""

    def __init__(self, files: tuple[str, ...]) -> None:
        self.arrays = mapped_arrays.load(files)
        self.sequences = {
            name.removesuffix("-shape"): EliasFano(*shape, *(self.arrays[name.removesuffix("shape") + part] for part in ("low", "high", "ones", "zeros")))
            for name, shape in self.arrays.items()
            if name.endswith("-shape")
        }

    def words(self, hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words (0 if unknown) and the share left for pairs not kept."""
        counts, rest = np.zeros(len(hashes), np.int64), np.ones(len(hashes))
        shards = hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), np.uint64)
        for shard in np.unique(shards):
            if sequence := self.sequences.get(f"word-{shard}-hash"):
                rows = np.flatnonzero(shards == shard)
                found = sequence.find(hashes[rows])
                rows, found = rows[found >= 0], found[found >= 0]
                counts[rows] = self.arrays[f"word-{shard}-counts"][self.arrays[f"word-{shard}-count"][found]]
                rest[rows] = 10.0 ** (-_STEP * self.arrays[f"word-{shard}-rest"][found])
        return counts, rest

    def pairs(self, keys: np.ndarray, bits: int) -> np.ndarray:
        """Decimal log probabilities of pairs; NaN for those not kept."""
        result = np.full(len(keys), np.nan)
        shards = (keys >> np.uint64(_CHILD_BITS) ^ keys) & np.uint64((1 << bits) - 1)
        for shard in np.unique(shards):
            if contexts := self.sequences.get(f"pair-{shard}-context"):
                rows = np.flatnonzero(shards == shard)
                context = contexts.find(keys[rows] >> np.uint64(_CHILD_BITS))
                rows, context = rows[context >= 0], context[context >= 0]
                pointers = self.sequences[f"pair-{shard}-pointer"]
                places = _relative(pointers.get(context), pointers.get(context + 1), keys[rows])
                found = self.sequences[f"pair-{shard}-successor"].find(places)
                rows, found = rows[found >= 0], found[found >= 0]
                result[rows] = -_STEP * self.arrays[f"pair-{shard}-probability"][found]
        return result


@lru_cache(maxsize=1)
def _trie(files: tuple[str, ...]) -> _Trie:
    return _Trie(files)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document with the decimal log probability of its text.

    A null or empty text is one token, its end.  Rows that repeat an id are
    all scored; no documents give no rows; columns other than ``doc_id``
    and ``text`` are not read.

    Columns: doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (by smoothed word shares alone), score (by the
    word before, too).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model.files)
        for batch in batches:
            for words in split_words(batch.column(1), NONSPACE):
                stream, text = _stream(words)
                distinct, token = np.unique(stream, return_inverse=True)
                counts, rest = trie.words(distinct, model.word_bits)
                share = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                keys, pair = np.unique(_pairs(stream), return_inverse=True)
                known = trie.pairs(keys, model.pair_bits)[pair]
                end = trie.words(np.array([_END]), model.word_bits)[1]
                before = np.concatenate([end, rest[token[:-1]]])
                score = np.where(np.isnan(known), np.log10(before) + share[token], known)
                texts = len(words.count)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[words.rows],
                        pa.array(words.count + 1),
                        pa.array(np.bincount(text, counts[token] > 0, texts).astype(np.int64)),
                        pa.array(np.full(texts, model.tokens, np.int64)),
                        pa.array(np.bincount(text, share[token], texts)),
                        pa.array(np.bincount(text, score, texts)),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
