"""Language identification by unigram piece models that sum over segmentations.

The pieces come from a fixed public vocabulary; a language is a probability
for each piece.  A word's probability in a language is the sum, over every
way to cut it into pieces, of the product of their probabilities, computed
by the forward algorithm for all distinct words of a batch at once.  Sums
are kept as logarithms, so words may be of any length: texts of scripts
without spaces are single words.  The
probabilities are learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from relscope.llm.words import LOWER, NONSPACE, Words, hash_bytes, split_words, text_array
from relscope.llm.worker_memory import kept
from relscope.sources.workspace import materialize

#: The model is learned from about this many documents of each language, or all if there are fewer.
TRAINING_DOCS = 1000

#: Words are scored together up to about this many bytes times languages, which bounds memory.
_TOGETHER = 1 << 18

#: Scores of so many words times languages are remembered from text to text.
_REMEMBERED = 1 << 22

LONGEST_PIECE = 16
UNKNOWN = "und"
_ROUNDS = 3
_SMOOTHING = 0.01


class Pieces:
    """A vocabulary's pieces, found by the hash of their bytes.

    Pieces that begin a word and pieces inside one are separate entries;
    numbers below 256 stand for single bytes, so that any text has at least
    one segmentation.
    """

    def __init__(self, pieces: list[str]) -> None:
        known = {}
        for piece in pieces:
            begins, body = piece.startswith("▁"), piece.lstrip("▁").encode().lower()
            if 1 < len(body) + begins and 0 < len(body) <= LONGEST_PIECE:
                known.setdefault((begins, body), 256 + len(known))
        self.size = 256 + len(known)
        self.tables = []
        for kind in (False, True):
            entries = sorted((hash_bytes(body), number) for (begins, body), number in known.items() if begins == kind)
            entries = entries or [(0, self.size)]
            keys = np.array([key for key, _ in entries], np.uint64)
            present = np.zeros(1 << 21, dtype=bool)
            present[keys >> np.uint64(43)] = True
            self.tables.append((keys, np.array([number for _, number in entries] + [self.size]), present))

    def find(self, hashes: np.ndarray, begins: bool) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that belong to a piece, and the numbers of those pieces."""
        keys, numbers, present = self.tables[begins]
        maybe = np.flatnonzero(present[hashes >> np.uint64(43)])
        at = np.searchsorted(keys, hashes[maybe])
        found = keys[np.minimum(at, len(keys) - 1)] == hashes[maybe]
        return maybe[found], numbers[at[found]]


class _Lattice:
    """All pieces in some words, as steps from place to place.

    ``starts`` and ``ends`` are the words' places, the longest word first.
    Places lie offset by offset: first the beginnings of all words, then
    the places behind their first bytes, and so on.
    """

    def __init__(self, pieces: Pieces, words: Words, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        lengths = ends - starts
        longest = int(lengths[0])
        count = np.searchsorted(-lengths, -np.arange(longest + 1), "right")
        self.rows = np.concatenate([[0], np.cumsum(count)])
        self.last = self.rows[lengths] + np.arange(len(lengths))
        offset = np.repeat(np.arange(longest), count[1:])
        word = np.arange(len(offset)) - np.repeat(np.cumsum(count[1:]) - count[1:], count[1:])
        at = starts[word] + offset
        steps = [(offset, word, 1, data[at])]
        for length in range(1, LONGEST_PIECE + 1):
            inside = lengths[word] - offset >= length
            offset, word, at = offset[inside], word[inside], at[inside]
            hashes = words.hash_spans(at, at + length)
            found, piece = pieces.find(hashes, False)
            steps.append((offset[found], word[found], length, piece))
            found, piece = pieces.find(hashes[: np.searchsorted(offset, 0, "right")], True)
            steps.append((offset[found], word[found], length, piece))
        self.begin = np.concatenate([self.rows[offset] + word for offset, word, _, _ in steps])
        self.end = np.concatenate([self.rows[offset + length] + word for offset, word, length, _ in steps])
        self.word = np.concatenate([word for _, word, _, _ in steps])
        self.piece = np.concatenate([piece for _, _, _, piece in steps])

    def sums(self, logs: np.ndarray, backward: bool = False) -> np.ndarray:
        """For each place, the logarithm of the sum over all ways there from the word's start, or from its end.

        ``logs`` has a row for each piece of the lattice, with log probabilities.
        """
        source, target = (self.end, self.begin) if backward else (self.begin, self.end)
        order = np.argsort(target, kind="stable")
        source, target, logs = source[order], target[order], logs[order]
        first = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        result = np.zeros((self.rows[-1], logs.shape[1]))
        groups = np.searchsorted(target[first], self.rows)
        steps = range(len(self.rows) - 1)
        for step in reversed(steps) if backward else steps:
            low, high = groups[step], groups[step + 1]
            if low < high:
                begin, end = first[low], first[high] if high < len(first) else len(target)
                ways = result[source[begin:end]] + logs[begin:end]
                bounds = first[low:high] - begin
                most = np.maximum.reduceat(ways, bounds)
                ways = np.exp(ways - np.repeat(most, np.diff(bounds, append=end - begin), axis=0))
                result[target[first[low:high]]] = most + np.log(np.add.reduceat(ways, bounds))
        return result


def _pieces(model: bytes) -> Pieces:
    """The pieces of a vocabulary file's content, kept between tasks."""
    return kept(_read_pieces, model)


def _read_pieces(model: bytes) -> Pieces:
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    ordinary = [i for i in range(len(vocabulary)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    return Pieces([vocabulary.id_to_piece(i) for i in ordinary])


@dataclass
class LanguageModel:
    """Languages and the probability of each piece in each of them; the last row is all zero."""

    vocabulary: bytes
    languages: list[str]
    probabilities: np.ndarray


def _slice_bytes(column: pa.Array, words: Words) -> np.ndarray:
    """The lower-cased bytes of the texts of one slice."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return LOWER[data[offsets[words.rows.start] : offsets[words.rows.stop]]]


def _together(starts: np.ndarray, ends: np.ndarray, columns: int) -> Iterator[slice]:
    """Parts of the words that bounded memory can hold, with at least one word each."""
    size = np.cumsum((ends - starts + 1) * columns) // _TOGETHER
    bounds = np.flatnonzero(np.append(True, size[1:] != size[:-1])[: len(size)])
    for low, high in zip(bounds, [*bounds[1:], len(size)], strict=True):
        yield slice(low, high)


class _Known:
    """Scores of the words met lately, by the words' hashes.

    Scores stay in the place where they were first put, since sorting them
    with the hashes would take their memory several times.
    """

    def __init__(self, languages: int) -> None:
        self.scores = np.empty((_REMEMBERED // (languages + 1), languages))
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the scores of those."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return known, self.scores[self.places[at[known]]]

    def add(self, hashes: np.ndarray, scores: np.ndarray) -> None:
        """Remember scores of new words; the old ones are forgotten when there is no room for both."""
        if len(self.hashes) + len(hashes) > len(self.scores):
            self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)
            hashes, scores = hashes[: len(self.scores)], scores[: len(self.scores)]
        first = len(self.hashes)
        self.scores[first : first + len(hashes)] = scores
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, first + order)


def word_scores(model: LanguageModel, words: Words, data: np.ndarray, known: _Known | None = None) -> np.ndarray:
    """Natural log probability of every word in every language."""
    hashes, one, same = np.unique(words.hashes, return_index=True, return_inverse=True)
    known = known or _Known(len(model.languages))
    scores = np.zeros((len(hashes), len(model.languages)))
    old, found = known.find(hashes)
    scores[old] = found
    new = np.flatnonzero(~old)
    new = new[np.argsort(words.starts[one[new]] - words.ends[one[new]], kind="stable")]
    starts, ends = words.starts[one[new]], words.ends[one[new]]
    chances = np.log(model.probabilities[:-1])
    for part in _together(starts, ends, len(model.languages)):
        lattice = _Lattice(_pieces(model.vocabulary), words, starts[part], ends[part], data)
        scores[new[part]] = lattice.sums(chances[lattice.piece])[lattice.last]
    known.add(hashes[new], scores[new])
    return scores[same.ravel()]


def _expected_counts(model: LanguageModel, words: Words, data: np.ndarray, weight: np.ndarray, language: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, over all segmentations of the given words."""
    order = np.argsort(words.starts - words.ends, kind="stable")
    starts, ends, languages = words.starts[order], words.ends[order], len(model.languages)
    chances = np.log(model.probabilities[:-1])
    counts = np.zeros(model.probabilities.size)
    for part in _together(starts, ends, 1):
        lattice = _Lattice(_pieces(model.vocabulary), words, starts[part], ends[part], data)
        own = language[order[part]][lattice.word]
        logs = chances[lattice.piece, own][:, None]
        forward = lattice.sums(logs)
        through = forward[lattice.begin] + logs + lattice.sums(logs, backward=True)[lattice.end] - forward[lattice.last][lattice.word]
        used = weight[order[part]][lattice.word] * np.exp(through[:, 0])
        counts += np.bincount(lattice.piece * languages + own, used, len(counts))
    return counts.reshape(model.probabilities.shape)


def train(labelled: DataFrame, vocabulary: bytes, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn piece probabilities from rows with ``text`` and ``lang``.

    ``vocabulary`` is the content of a SentencePiece model file.  About
    ``training_docs`` documents of each language are used, chosen by a hash
    of their text.  Rows with a null text or language are left out; without
    any labelled row the model knows no language.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = _pieces(vocabulary).size
    start = np.full((pieces + 1, len(languages)), 1.0 / pieces)
    start[-1] = 0.0
    model = LanguageModel(vocabulary, languages, start)
    if not languages:
        return model
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, training_docs / sizes[lang]))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    words = labelled.filter(chosen).select("lang", F.explode(F.split("text", r"[ \t-\r]+")).alias("word"))
    words = words.filter("word <> ''").groupBy("lang", "word").count()
    words = materialize(words, "language-words")

    for _ in range(_ROUNDS):
        now = model

        def expect(batches: Iterator[pa.RecordBatch], model: LanguageModel = now) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(model.probabilities.shape)
            number = {lang: i for i, lang in enumerate(model.languages)}
            for batch in batches:
                column = text_array(batch.column(1))
                language = np.array([number[lang] for lang in batch.column(0).to_pylist()], np.int64)
                weight = batch.column(2).to_numpy()
                for part in split_words(column, NONSPACE, 1 << 16):
                    row = part.rows.start + part.doc
                    counts += _expected_counts(model, part, _slice_bytes(column, part), weight[row], language[row])
            piece, lang = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(counts[piece, lang])], names=["piece", "lang", "n"])

        # At most one row for each piece and language comes back.
        rows = words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        counts = np.full(start.shape, _SMOOTHING)
        for row in rows.toLocalIterator():
            counts[row["piece"], row["lang"]] += row["n"]
        counts[-1] = 0.0
        model = LanguageModel(vocabulary, languages, counts / counts.sum(axis=0))
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document with its most probable language.

    Only ``text`` is looked at, whole.  Null texts, texts without a letter
    and, with a model that knows no language, all texts get ``und`` and
    score 0.  Equally probable languages go to the first by name.

    Columns: those of ``docs`` named in ``keep``, lang_pred, score
    (probability of that language among the known ones).
    """

    columns = [*keep, *({"text"} - {*keep})]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(len(model.languages))
        for batch in batches:
            column = text_array(batch.column(columns.index("text")))
            logs = np.zeros((len(batch), len(model.languages)))
            for words in split_words(column, NONSPACE):
                if len(words.doc) and model.languages:
                    scores = word_scores(model, words, _slice_bytes(column, words), known)
                    np.add.at(logs, words.rows.start + words.doc, scores)
            letters = np.array([any(map(str.isalpha, text.as_py())) for text in column], dtype=bool)
            if model.languages:
                best = logs.argmax(axis=1)
                score = 1.0 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                names = np.array(model.languages, dtype=object)[best]
            else:
                score, names = np.zeros(len(batch)), np.full(len(batch), UNKNOWN, dtype=object)
            found = [pa.array(np.where(letters, names, UNKNOWN), pa.string()), pa.array(np.where(letters, score, 0.0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *found], names=[*keep, "lang_pred", "score"])

    kept = [docs.schema[name] for name in keep]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*columns).mapInArrow(run, schema)
