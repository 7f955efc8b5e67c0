"""Training sequences of nearly equal length by Karmarkar-Karp differencing.

Documents are cut into pieces, and a batch of pieces is dealt to windows by
multiway differencing: every piece starts as a partition of its own, with
one filled window and the rest empty, and the two most uneven partitions
are merged again and again, the fullest windows of one onto the emptiest of
the other.  If the fullest window then exceeds the capacity, the batch is
dealt again to more windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from relscope.llm.tokens import word_encoder

CAPACITY = 4096

#: Token id that ends every document.
END_OF_DOCUMENT = 2

#: Documents are cut into pieces of at most this many tokens; short pieces let windows come out even.
PIECE_TOKENS = 1024

#: Windows that one batch fills.
BATCH_WINDOWS = 256


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Assign pieces to windows so that the windows' sums are nearly equal."""
    # A partition has its filled windows' sums in falling order and, for each, a node of the tree of merges.
    left, right = [], []
    heap = [(-int(size) if windows > 1 else 0, i, np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapify(heap)
    count = serial = len(sizes)
    while len(heap) > 1:
        _, _, a, a_nodes = heappop(heap)
        _, _, b, b_nodes = heap[0]
        # The fullest windows of b fill the empty ones of a; the rest go onto a's emptiest, the fullest first.
        free = min(windows - len(a), len(b))
        sums, nodes = np.concatenate([a, b[:free]]), np.concatenate([a_nodes, b_nodes[:free]])
        if over := len(b) - free:
            lightest = np.arange(len(a) - 1, len(a) - 1 - over, -1)
            sums[lightest] += b[free:]
            left.append(nodes[lightest])
            right.append(b_nodes[free:])
            nodes[lightest] = np.arange(count, count + over)
            count += over
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        serial += 1
        heapreplace(heap, (int(sums[-1] * (len(sums) == windows) - sums[0]), serial, sums, nodes))
    owner = np.empty(count, np.int64)
    if heap:
        owner[heap[0][3]] = np.arange(len(heap[0][3]))
    for a, b in zip(reversed(left), reversed(right), strict=True):
        count -= len(a)
        owner[a] = owner[b] = owner[count : count + len(a)]
    return owner[: len(sizes)]


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Window numbers of pieces, with as few more windows than the sum demands as differencing allows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        owner = deal(sizes, windows)
        if np.bincount(owner, sizes, windows).max() <= capacity:
            return owner
        windows += 1


def _cut(tokens: int, capacity: int, piece: int) -> Iterator[int]:
    """Lengths of a document's pieces: full windows first, then short ones."""
    while tokens >= capacity:
        yield capacity
        tokens -= capacity
    while tokens > 0:
        yield min(tokens, piece)
        tokens -= piece


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut all documents into pieces and pack these into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the content of a tokenizer file that ignores case
    and never joins text across white space.  Every document ends with the token END_OF_DOCUMENT,
    also a null or empty one, which has nothing else.  Documents may
    continue in another sequence; each token lies in exactly one piece.
    Rows that repeat an id are packed as documents of their own; no
    documents give no rows; columns other than ``doc_id`` and ``text`` are
    not read.  A task packs its own documents, batch by batch, so nothing
    is shuffled.

    Columns: doc_id, start (tokens of the document before the piece),
    length, ids (little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id, offset (tokens of the sequence before the piece).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        pieces, tokens = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            sizes = np.array([piece[2] for piece in pieces], np.int64)
            whole = sizes == capacity
            owner = np.empty(len(sizes), np.int64)
            owner[whole] = np.arange(whole.sum())
            if not whole.all():
                owner[~whole] = pack(sizes[~whole], capacity) + whole.sum()
            order = np.argsort(owner, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.concatenate([[True], np.diff(owner[order]) > 0])
            offset = before - np.maximum.accumulate(np.where(first, before, 0))
            ids, start, length, data, total = (pa.array([pieces[i][c] for i in order]) for c in range(5))
            batch = pa.RecordBatch.from_arrays(
                [ids.cast(id_type), start, length, data, total, pa.array(owner[order] + sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(owner.max()) + 1
            return batch

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = encoder.encode(text.as_py()) + end
                start = 0
                for length in _cut(len(data) // 4, capacity, PIECE_TOKENS):
                    pieces.append((doc_id, start, length, data[4 * start : 4 * (start + length)], len(data) // 4))
                    start += length
                tokens += start
                if tokens >= BATCH_WINDOWS * capacity:
                    yield packed()
                    pieces, tokens = [], 0
        if pieces:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
