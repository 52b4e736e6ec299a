"""Pack documents into fixed-length training sequences in their stored order.

Every document's ids are followed by an end id, and the stream of a task is cut
into sequences of at most ``length`` ids. Cuts are chosen by dynamic
programming over document ends and sentence ends: the best total up to a
boundary is the least, over the boundaries at most ``length`` before it, of that
boundary's total plus the padding in between, plus a penalty when the cut splits
a document. The least value of the sliding range is kept in a monotone queue, so
each boundary costs constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from courtside.llm.tokens import WORD_END, WordTokenizer, steps

SENTENCE_MARKS = frozenset(".!?")

# Penalties in padding ids: for a cut at a sentence end inside a document, and
# for one in the middle of a sentence, possible every LONG_SENTENCE ids.
SENTENCE_CUT = 4
INNER_CUT = 16
LONG_SENTENCE = 16

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Positions in ``ends`` of the cuts with the least padding plus penalties.

    ``ends`` holds rising offsets, from 0, at most ``length`` apart; the last
    one is always a cut. Position 0 is not returned.
    """
    at, extra = ends.tolist(), penalties.tolist()
    came = [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # total plus offset, offset, position
    for j in range(1, len(at)):
        here = at[j]
        while here - queue[0][1] > length:
            queue.popleft()
        best, _, came[j] = queue[0]
        total = best + length + extra[j]  # is the boundary's total plus its offset
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, here, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def boundaries(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All offsets where a cut may lie, from 0, and the penalty of each.

    A sentence longer than LONG_SENTENCE ids can also be cut inside."""
    ends = np.union1d(np.concatenate([[0], doc_ends]), sentence_ends).astype(np.int64)
    inner = (np.diff(ends) - 1) // LONG_SENTENCE
    nth = np.arange(int(inner.sum())) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    every = np.union1d(ends, np.repeat(ends[:-1], inner) + nth * LONG_SENTENCE)
    penalties = np.full(len(every), INNER_CUT)
    penalties[np.searchsorted(every, ends)] = SENTENCE_CUT
    penalties[np.searchsorted(every, doc_ends)] = 0
    return every, penalties


def split_tail(size: int, length: int) -> list[int]:
    """Lengths for the last ``size`` ids of a task: powers of two, which need no
    padding, unless their cuts cost more than padding one sequence."""
    powers = [1 << k for k in range(size.bit_length() - 1, -1, -1) if size >> k & 1]
    return powers if INNER_CUT * (len(powers) - 1) < length - size else [size]


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its
    sequence (columns of ``PIECES``).

    Nothing is shuffled: each task packs the documents it reads, in their
    order, in steps that carry the last sequence over. Null texts count as
    empty and give one piece with the end id alone; repeated rows are packed as
    they come; an empty table gives no rows. Sequences are to be padded to
    ``length`` except where their length is a power of two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer_json)
        vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
        closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        closes[[k for w, k in vocabulary.items() if w.endswith(WORD_END) and set(w.removesuffix(WORD_END)) <= SENTENCE_MARKS]] = True
        sequence = TaskContext.get().partitionId() << 33
        # The open sequence: ids, and per document its id, part's start, part's length, whole length.
        ids = np.empty(0, dtype="<u4")
        open_docs: list[tuple] = []

        def emit(cuts: np.ndarray, parts: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            doc_ends = np.cumsum([p[2] for p in parts])
            stops = np.union1d(cuts, doc_ends[doc_ends <= cuts[-1]])
            starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
            doc = np.searchsorted(doc_ends, starts, side="right")
            seq = np.searchsorted(cuts, starts, side="right")
            opens = np.concatenate([[0], cuts])[seq]
            begin = doc_ends - [p[2] for p in parts]
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([parts[k][0] for k in doc], pa.int64()),
                    pa.array(starts - begin[doc] + np.array([p[1] for p in parts])[doc]),
                    pa.array(stops - starts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)], pa.int64()),
                    pa.array(np.array([p[3] for p in parts])[doc]),
                    pa.array(seq + sequence),
                    pa.array(starts - opens),
                ],
                names=[c.split()[0] for c in PIECES.split(", ")],
            )
            sequence += len(cuts)
            return out

        for batch in batches:
            for a, b in steps(batch.column("text")):
                part = batch.slice(a, b - a)
                new, lengths = encoder.encode(part.column("text"), end_id)
                ids = np.ascontiguousarray(np.concatenate([ids, new]))
                open_docs += [(d, 0, n, n) for d, n in zip(part.column("doc_id").to_pylist(), lengths.tolist())]
                doc_ends = np.cumsum([p[2] for p in open_docs])
                ends, penalties = boundaries(doc_ends, np.flatnonzero(closes[ids]) + 1)
                cuts = ends[choose_cuts(ends, penalties, length)[:-1]]
                if len(cuts):
                    yield emit(cuts, open_docs)
                    done = int(cuts[-1])
                    k = int(np.searchsorted(doc_ends, done, side="right"))
                    left = int(doc_ends[k]) - done
                    doc_id, start, size, whole = open_docs[k]
                    open_docs = [(doc_id, start + size - left, left, whole), *open_docs[k + 1 :]]
                    ids = ids[done:]
        if len(ids):
            yield emit(np.cumsum(split_tail(len(ids), length)), open_docs)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
