"""Personal data in texts, by fixed patterns and a semi-Markov random field.

Stretches of text with digits or an at sign are cut into tokens, and every
run of a few tokens is a candidate span.  A candidate is scored as a whole
for every kind of data, from its length, its digits, its shape and the word
before it, and dynamic programming chooses the spans and kinds that do not
overlap and fit best together.  The weights are those of a conditional
random field trained on stretches whose spans the patterns know.  Spans of
the patterns are always reported; the field adds those they miss.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.llm.words import text_array

#: Kinds of data, in the order in which spans at one place are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]

#: Stretches that the field is trained on; fewer if the documents have fewer.
TRAINING_STRETCHES = 4000

#: Of longer stretches the field is trained on the beginning; spans are searched in whole ones.
TRAINING_CHARACTERS = 1000

#: Tokens that a span may have.
SPAN_TOKENS = 9

#: Candidate spans of a stretch are scored for so many tokens at a time.
_BLOCK_TOKENS = 4096

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+",
    "ip": r"[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Where one of these characters comes before, a match could have begun earlier.  Trying only the first
#: place of a run keeps the time in proportion to the text.
_EARLIER = {"email": r"(?<![A-Za-z0-9._%+-])", "ip": r"(?<![0-9])", "card": "", "phone": ""}
_FIRST = {kind: re.compile(_EARLIER[kind] + pattern) for kind, pattern in _PATTERNS.items()}
_HERE = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
#: Long strings after these words teach the field what secrets look like.
_SECRET_NAMES = {"token", "secret", "password", "passwd", "key", "apikey"}
_SECRET = re.compile(r"[A-Za-z0-9_+/=-]{16,}")
#: Without such a word, these may be secrets or not, so they teach nothing.
_UNCLEAR = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{24,}")

_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[ ][^\s0-9@]*+[0-9@]\S*+)*")
_TOKEN = re.compile(r"[A-Za-z]+[0-9][A-Za-z0-9]*|[0-9]+[A-Za-z][A-Za-z0-9]*|[0-9]+|[^\W\d_]+|\S")
_CONTEXT = 24
_FEATURES = 1 << 12

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in (part.lstrip("0") for part in value.split(".")))
    digits = re.sub("[^0-9]", "", value) if kind in ("card", "phone") else ""
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[re.Match[str]]:
    """All matches of a pattern that do not overlap, from the left."""
    # Behind a match, a run may go on in which another one begins.
    end = 0
    while match := _HERE[kind].match(text, end) or _FIRST[kind].search(text, end):
        yield match
        end = match.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that the fixed patterns find, by start and then kind."""
    found = []
    for rank, kind in enumerate(_PATTERNS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), rank, m.end(), kind) for m in _matches(kind, text) if _valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _stretches(text: str) -> Iterator[tuple[int, str, str]]:
    """Places, texts and preceding words of the stretches with digits or an at sign."""
    for match in _STRETCH.finditer(text):
        before = re.findall(r"[^\W\d_]+", text[max(0, match.start() - _CONTEXT) : match.start()])
        yield match.start(), match[0], before[-1].lower() if before else ""


def _shape(value: str) -> str:
    """Runs of digits as 9 and their number up to four, runs of letters as a, other characters as they are."""
    short = re.sub(r"[^\W\d_]+", "a", value)
    return re.sub(r"[0-9]+", lambda run: "9" * min(len(run[0]), 4), short)[:24]


def _tokens(stretch: str) -> list[tuple[int, int]]:
    return [match.span() for match in _TOKEN.finditer(stretch)]


def _candidates(
    stretch: str, before: str, tokens: list[tuple[int, int]], firsts: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token, end token and features of all candidate spans that begin at the tokens ``firsts``."""
    first, end, features = [], [], []
    useful = {i: stretch[tokens[i][0]].isalnum() for i in range(firsts.start, min(firsts.stop + SPAN_TOKENS, len(tokens)))}
    for i in firsts:
        start = tokens[i][0]
        if not useful[i] and stretch[start] not in "+(":
            continue
        for j in range(i, min(i + SPAN_TOKENS, len(tokens))):
            value = stretch[start : tokens[j][1]]
            if not useful[j] or len(value) < 7:
                continue
            digits = re.sub("[^0-9]", "", value)
            word = stretch[tokens[i - 1][0] : tokens[i - 1][1]].lower() if i else before
            joined = (i > 0 and tokens[i - 1][1] == start) + 2 * (j + 1 < len(tokens) and tokens[j][1] == tokens[j + 1][0])
            names = (
                "bias",
                f"length {min(len(value).bit_length(), 8)}",
                f"digits {min(len(digits), 20)}",
                f"shape {_shape(value)}",
                f"checksum {12 <= len(digits) <= 19 and _luhn(digits)} {len(digits) == len(value)}",
                f"hexadecimal {len(value) >= 32 and not re.search('[^0-9a-f]', value)}",
                f"before {word}",
                f"joined {joined}",
            )
            first.append(i)
            end.append(j + 1)
            features.append([_feature(name) for name in names])
    return np.array(first, int), np.array(end, int), np.array(features, int).reshape(-1, 8)


def _feature(name: str) -> int:
    number = 0
    for byte in name.encode():
        number = (number * 31 + byte) % 1_000_003
    return number % _FEATURES


def decode(stretch: str, before: str, weights: np.ndarray) -> list[Span]:
    """The best set of spans that do not overlap; text outside spans scores zero."""
    tokens = _tokens(stretch)
    # The best score up to each token, and the span that ends there: its first token and kind.
    best, chosen = [0.0] + [-np.inf] * len(tokens), [(-1, -1)] * (len(tokens) + 1)
    for block in range(0, len(tokens), _BLOCK_TOKENS):
        firsts = range(block, min(block + _BLOCK_TOKENS, len(tokens)))
        first, end, features = _candidates(stretch, before, tokens, firsts)
        scores = weights[features].sum(axis=1)
        kind, value = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        bounds, end = np.searchsorted(first, [*firsts, firsts.stop]).tolist(), end.tolist()
        for position, start, stop in zip(firsts, bounds, bounds[1:], strict=False):
            for span in range(start, stop):
                if (total := best[position] + value[span]) > best[end[span]]:
                    best[end[span]], chosen[end[span]] = total, (position, kind[span])
            if best[position] >= best[position + 1]:
                best[position + 1], chosen[position + 1] = best[position], (-1, -1)
    spans, position = [], len(tokens)
    while position > 0:
        start, which = chosen[position]
        if start < 0:
            position -= 1
        else:
            spans.append((tokens[start][0], tokens[position - 1][1], KINDS[which]))
            position = start
    return spans[::-1]


def _train_step(example: tuple, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the candidates and the gradient of the log likelihood for each candidate and kind."""
    size, first, end, features, truth = example
    scores = weights[features].sum(axis=1)
    forward, backward = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
    forward[0] = backward[size] = 0.0
    at, back = np.searchsorted(end, np.arange(size + 2)), np.argsort(first, kind="stable")
    starts = np.searchsorted(first[back], np.arange(size + 2))
    for position in range(1, size + 1):
        spans = slice(at[position], at[position + 1])
        paths = (forward[first[spans], None] + scores[spans]).ravel()
        forward[position] = np.logaddexp.reduce(np.append(paths, forward[position - 1]))
    for position in range(size - 1, -1, -1):
        spans = back[starts[position] : starts[position + 1]]
        paths = (backward[end[spans], None] + scores[spans]).ravel()
        backward[position] = np.logaddexp.reduce(np.append(paths, backward[position + 1]))
    expected = np.exp(forward[first, None] + scores + backward[end, None] - forward[size])
    return features, truth - expected


def train(stretches: list[tuple[str, str]], rounds: int = 4, rate: float = 0.5) -> np.ndarray:
    """Weights (features by kinds) of the field, learned from (stretch, word before) pairs."""
    examples = []
    for stretch, before in stretches:
        known = {(a, b): KINDS.index(kind) for a, b, kind in pattern_spans(stretch)}
        contexts = [before]
        if before in _SECRET_NAMES and (secret := _SECRET.search(stretch)):
            known[secret.span()] = KINDS.index("secret")
            contexts.append("")  # secrets also stand where no word announces them
        elif _UNCLEAR.search(stretch):
            continue
        tokens = _tokens(stretch)
        for word in contexts:
            first, end, features = _candidates(stretch, word, tokens, range(len(tokens)))
            if not len(first):
                continue
            order = np.argsort(end, kind="stable")
            truth = np.zeros((len(first), len(KINDS)))
            free = 0
            for row, span in enumerate(order):
                place = tokens[first[span]][0], tokens[end[span] - 1][1]
                if place in known and first[span] >= free:
                    truth[row, known[place]] = 1.0
                    free = end[span]
            examples.append((len(tokens), first[order], end[order], features[order], truth))
    weights = np.zeros((_FEATURES, len(KINDS)))
    weights[_feature("bias")] = -2.0
    seen = np.full(weights.shape, 1e-6)
    for _ in range(rounds):
        for example in examples:
            features, gradient = _train_step(example, weights)
            touched, place = np.unique(features, return_inverse=True)
            step = np.zeros((len(touched), len(KINDS)))
            np.add.at(step, place.ravel(), np.repeat(gradient, features.shape[1], axis=0))
            seen[touched] += step**2
            weights[touched] += rate * step / np.sqrt(seen[touched])
    return weights


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the field's where no pattern found anything."""
    base = pattern_spans(text)
    starts = [start for start, _, _ in base]
    # How far the spans reach that begin up to each one.
    reach = [0, *accumulate((end for _, end, _ in base), max)]
    added = []
    for start, stretch, before in _stretches(text):
        for first, last, kind in decode(stretch, before, weights):
            first, last = start + first, start + last
            if reach[bisect_left(starts, last)] <= first:
                added.append((first, last, kind))
    return base, sorted(base + added, key=lambda span: (span[0], KINDS.index(span[2])))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for text in text_array(batch.column(0)) for row in _stretches(text.as_py())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[1][:TRAINING_CHARACTERS] for row in rows], pa.string()), pa.array([row[2] for row in rows], pa.string())],
            names=["stretch", "before"],
        )


def find_personal_data(docs: DataFrame, training_stretches: int = TRAINING_STRETCHES) -> DataFrame:
    """One row per document with the personal data in its text.

    The field is trained on the ``training_stretches`` stretches with the
    smallest hashes over all documents, each up to TRAINING_CHARACTERS.  Places count code points; ends are
    exclusive.  Null and empty texts have no spans.  Rows that repeat an id
    are all searched; no documents give no rows; columns other than
    ``doc_id`` and ``text`` are not read.

    Columns: doc_id, base and spans, both arrays of (start, end, kind): what
    the fixed patterns find, and that with the field's additions.
    """
    sample = (
        docs.select("text")
        .mapInArrow(_sample, "stretch string, before string")
        .distinct()
        .orderBy(F.xxhash64("stretch", "before"), "stretch", "before")
        .limit(training_stretches)
    )
    weights = train([(row["stretch"], row["before"]) for row in sample.collect()])
    kind = docs.schema["doc_id"].dataType.simpleString()
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ("start", "end", "kind")
        for batch in batches:
            found = [find_spans(text.as_py(), weights) for text in text_array(batch.column(1))]
            both = [pa.array([[dict(zip(keys, span, strict=True)) for span in row[c]] for row in found], span_type) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *both], names=["doc_id", "base", "spans"])

    span = "array<struct<start: long, end: long, kind: string>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, base {span}, spans {span}")
