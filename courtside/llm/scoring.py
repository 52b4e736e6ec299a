"""Language-model scores of documents by stupid backoff, computed with joins.

The model is the corpus itself: a table of word counts and a table of counts of
word pairs. A word scores the share of its context's occurrences that it
follows, or, where no other document has the pair, 0.4 times its own share of
all words. Every word has its own count.

Pairs travel packed. Each task cuts its documents into parts of a quarter of a
million words and sends every part's pairs to buckets by hash, one block of numbers per
bucket. A bucket holds all occurrences of its pairs, so it counts them, looks the
counts up for each document and sends one sum per document back to the part.
Tasks hold the counts of frequent words; a pair with a rare word goes to that word's
bucket, which counts the word as well. The commonest pairs, which many
documents share, are counted in one table per task and aren't sent at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.features import summed_table, text_bytes, word_hashes
from courtside.llm.tokens import steps
from courtside.sources.storage import cut_lineage

# Most frequent words whose counts every task holds, and what a pair unseen elsewhere costs.
FREQUENT = 50_000
BACKOFF = 0.4

# Frequent words are coded by a number from 1 on, all others by a hash with this bit set.
START = 0
RARE = 1 << 16

# Words whose pairs are sent together, and words of the corpus for each bucket (about
# 200 MB in a task).
PART_WORDS = 1 << 18
BUCKET_WORDS = 1 << 21

# Commonest pairs are looked for in one of so many documents; they make up more than
# one in so many pairs there.
SAMPLED = 64
COMMON = 50_000

BLOCKS = "part long, bucket int, row binary, n binary, context binary, word binary, score binary"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word of ``texts`` and its hash."""
    data, offsets = text_bytes(texts)
    word, starts = word_hashes(data)
    return np.searchsorted(offsets, starts, side="right") - 1, word | np.uint64(RARE)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n``, its occurrences in all of ``docs``. Word 0
    stands for the start of a text and counts the texts that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in steps(batch.column("text")):
                row, word = _words(batch.column("text").slice(a, b - a))
                if len(word):
                    begun = np.zeros(np.count_nonzero(np.diff(row)) + 1, np.uint64)
                    word, n = np.unique(np.concatenate([begun, word]).view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words of ``counts``, ``most`` at most.

    Counts are binned (sixteen bins for each doubling) and whole bins taken from
    the top, so nothing is sorted and only bins reach the driver."""
    octave = F.floor(16 * F.log2("n"))
    bins = counts.groupBy(octave.alias("bin")).count().orderBy(F.desc("bin")).collect()
    taken = [b for b, reached in zip(bins, accumulate(b["count"] for b in bins)) if reached <= most]
    return counts.where(octave >= taken[-1]["bin"] if taken else F.lit(False))


def _coded(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, context and word of each pair in ``texts``. ``known`` holds the hashes of
    the frequent words, sorted."""
    row, word = _words(texts)
    if len(known):
        at = np.minimum(np.searchsorted(known, word), len(known) - 1)
        word = np.where(known[at] == word, (at + 1).astype(np.uint64), word)
    context = np.where(np.diff(row, prepend=-1) > 0, np.uint64(START), np.roll(word, 1))
    return row, context, word


def _frequent_pairs(texts: pa.Array, known: np.ndarray) -> np.ndarray:
    """The pairs of two frequent words in ``texts``, each as one number."""
    _, context, word = _coded(texts, known)
    both = (context < RARE) & (word < RARE)
    return (context[both] << np.uint64(16) | word[both]).view(np.int64)


def _common_pairs(docs: DataFrame, known: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest pairs of frequent words, sorted, and their exact counts. The
    sample only decides which pairs are worth a place in every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in steps(batch.column("text")):
                pair, n = np.unique(_frequent_pairs(batch.column("text").slice(a, b - a), known), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED)) == 0).select("text")
    found = sample.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") > max(1, words / SAMPLED / COMMON)).select("pair").toPandas()
    common = np.sort(found["pair"].to_numpy(np.int64))
    if not len(common):
        return common, common

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for a, b in steps(batch.column("text")):
            pair = _frequent_pairs(batch.column("text").slice(a, b - a), known)
            at = np.minimum(np.searchsorted(common, pair), len(common) - 1)
            table += np.bincount(at[common[at] == pair], minlength=len(common))

    return common, summed_table(docs.select("text"), len(common), add).astype(np.int64)


def _log_score(n: np.ndarray, total: np.ndarray, count: np.ndarray, words: int) -> np.ndarray:
    """Summed logarithms of a pair's ``n`` occurrences in a document. ``count`` is that of
    the context where other documents have the pair too, else that of the word."""
    elsewhere = total - n
    return n * np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1) / count), np.log(BACKOFF * count / words))


def _cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """``values`` from each edge to the next, as bytes."""
    offsets = (edges * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


def _joined(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """Each row's numbers, as written by ``_cut``."""
    return [np.frombuffer(v.as_buffer(), dtype=kind) for v in column]


def _bucket_of(code: np.ndarray, buckets: int) -> np.ndarray:
    mixed = code * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _blocks(part: int, bucket: np.ndarray, row: np.ndarray, n: np.ndarray, context: np.ndarray, word: np.ndarray) -> dict:
    """One row of ``BLOCKS`` for each bucket, with its pairs in the order of their rows."""
    order = np.argsort(bucket << 32 | row, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    edges = np.append(first, len(bucket))
    return {
        "part": pa.array(np.full(len(first), part)),
        "bucket": pa.array(bucket[first], pa.int32()),
        "row": _cut(row[order].astype("<u4"), edges),
        "n": _cut(n[order].astype("<u4"), edges),
        "context": _cut(context[order], edges),
        "word": _cut(word[order], edges),
    }


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns changes, the first place included."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def backoff_scores(
    docs: DataFrame, frequent: int = FREQUENT, part_words: int = PART_WORDS, bucket_words: int = BUCKET_WORDS
) -> DataFrame:
    """doc_id, n_words, mean_log_score (natural logarithm per word) and perplexity.

    Counts cover all words of all ``docs``; a document's own pairs are taken off the
    pair count before it is scored. Null and empty texts have 0 words and null
    scores; exact copies support one another and so score high; repeated rows
    score alike. ``frequent`` bounds the counts sent to every task, the other two
    bound a task's memory; none has an effect on the scores beyond their seventh digit. ``docs`` should be read from stored files: a task that is
    repeated must find its rows in the same order.
    """
    if not 0 <= frequent < RARE - 1:
        raise ValueError("there must be between 0 and 2**16 - 2 frequent words")
    counts = cut_lineage(word_counts(docs))
    is_word = F.col("word") != START
    sums = counts.agg(F.sum(F.when(is_word, F.col("n"))), F.sum(F.when(~is_word, F.col("n")))).first()
    words, begun = sums[0] or 0, sums[1] or 0
    top = _most_frequent(counts.where(is_word), frequent).toPandas()
    known, held = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(known)
    known, held = known[order], np.append(begun, held[order])
    common, common_n = _common_pairs(docs, known, words)
    buckets = -(-words // bucket_words) or 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of pairs for every bucket. Each part has one more row, with the ids of
        its documents, their words and what its common pairs score, in a bucket below 0."""
        part = TaskContext.get().partitionId() << 32
        ids, pairs, rows = [], [], 0
        for batch in batches:
            for a, b in steps(batch.column("text")):
                row, context, word = _coded(batch.column("text").slice(a, b - a), known)
                ids.append(batch.column("doc_id").slice(a, b - a))
                pairs.append((row + rows, context, word))
                rows += b - a
                if sum(len(p[0]) for p in pairs) >= part_words:
                    yield from packed(part, ids, *map(np.concatenate, zip(*pairs)))
                    part, ids, pairs, rows = part + 1, [], [], 0
        if ids:
            yield from packed(part, ids, *map(np.concatenate, zip(*pairs)))

    def packed(part: int, ids: list, row: np.ndarray, context: np.ndarray, word: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays(ids)
        n_words = np.bincount(row, minlength=len(ids))
        both = (context < RARE) & (word < RARE)
        pair = row[both].astype(np.uint64) << np.uint64(32) | context[both] << np.uint64(16) | word[both]
        pair, n = np.unique(pair, return_counts=True)
        place, pair = (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)
        own = np.zeros(len(ids))
        if len(common):
            at = np.minimum(np.searchsorted(common, pair), len(common) - 1)
            here = common[at] == pair
            total = common_n[at[here]]
            count = held[np.where(total > n[here], pair[here] >> 16, pair[here] & 0xFFFF)]
            own = np.bincount(place[here], _log_score(n[here], total, count, words), len(ids))
            place, pair, n = place[~here], pair[~here], n[~here]
        yield whole(
            part=pa.array([part]),
            bucket=pa.array([-1 - part % buckets], pa.int32()),
            n=_cut(n_words.astype("<u4"), np.array([0, len(ids)])),
            score=_cut(own, np.array([0, len(ids)])),
            ids=pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        )
        # Even buckets hold pairs of frequent words, odd ones those with a rare word.
        to = 2 * _bucket_of(pair.view(np.uint64), buckets)
        yield whole(**_blocks(part, to, place, n, (pair >> 16).astype("<u2"), pair.astype("<u2")))
        row, context, word = row[~both], context[~both], word[~both]
        order = np.lexsort((word, context, row))
        row, context, word = row[order], context[order], word[order]
        first = _runs(row, context, word)
        n = np.diff(np.append(first, len(row)))
        row, context, word = row[first], context[first], word[first]
        # Two rare words have a bucket each, and both get the pair.
        to, other = _bucket_of(context, buckets), _bucket_of(word, buckets)
        by_context = np.flatnonzero(context >= RARE)
        by_word = np.flatnonzero((word >= RARE) & ((context < RARE) | (to != other)))
        to = 2 * np.concatenate([to[by_context], other[by_word]]) + 1
        sent = np.concatenate([by_context, by_word])
        yield whole(**_blocks(part, to, row[sent], n[sent], context[sent], word[sent]))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    layout = f"{BLOCKS}, ids array<{id_type}>"
    kinds = {"ids": pa.list_(docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type)}

    def whole(**columns: pa.Array) -> pa.RecordBatch:
        names = [c.split()[0] for c in layout.split(", ")]
        rows = len(columns["part"])
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(rows, kinds.get(c, pa.binary()))) for c in names], names)

    def look_up(table: pa.Table) -> pa.Table:
        """What each document's pairs of one bucket score."""
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            return table
        kind = "<u8" if bucket % 2 else "<u2"
        rows, parts = _joined(table.column("row"), "<u4"), np.arange(table.num_rows)
        block = np.repeat(parts, [len(r) for r in rows])
        row, n = np.concatenate(rows), np.concatenate(_joined(table.column("n"), "<u4")).astype(np.int64)
        context = np.concatenate(_joined(table.column("context"), kind)).astype(np.uint64)
        word = np.concatenate(_joined(table.column("word"), kind)).astype(np.uint64)
        _, pair = np.unique((context << np.uint64(32) | context >> np.uint64(32)) ^ word, return_inverse=True)
        total = np.bincount(pair, n).astype(np.int64)[pair]
        needed = np.where(total > n, context, word)
        count = held[np.where(needed < RARE, needed, 0).astype(np.int64)]
        if bucket % 2:
            # Every occurrence of the bucket's own rare words is here; the other
            # bucket of a pair scores it if its word's count is the one needed.
            rare, at = np.unique(word, return_inverse=True)
            found = np.minimum(np.searchsorted(rare, needed), len(rare) - 1)
            count = np.where(needed < RARE, count, np.bincount(at, n).astype(np.int64)[found])
            mine = (needed < RARE) | (_bucket_of(needed, buckets) == bucket // 2)
            block, row, n, total, count = block[mine], row[mine], n[mine], total[mine], count[mine]
        score = _log_score(n, total, count, words)
        first = _runs(block, row)
        score = np.add.reduceat(score, first) if len(first) else score
        edges = np.searchsorted(block[first], np.arange(table.num_rows + 1))
        made = whole(
            part=table.column("part").combine_chunks(),
            bucket=table.column("bucket").combine_chunks(),
            row=_cut(row[first].astype("<u4"), edges),
            score=_cut(score.astype("<f4"), edges),
        )
        return pa.Table.from_batches([made])

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of one part, with their scores from all buckets."""
        own = table.filter(pc.less(table.column("bucket"), 0))
        sent = table.filter(pc.greater_equal(table.column("bucket"), 0))
        n_words, score = _joined(own.column("n"), "<u4")[0], _joined(own.column("score"), "<f8")[0]
        if sent.num_rows:
            row = np.concatenate(_joined(sent.column("row"), "<u4"))
            score = score + np.bincount(row, np.concatenate(_joined(sent.column("score"), "<f4")), len(score))
        ids = own.column("ids").combine_chunks().flatten()
        return pa.table({"doc_id": ids, "n_words": pa.array(n_words, pa.int64()), "log_score": pa.array(score)})

    scored = (
        docs.select("doc_id", "text")
        .mapInArrow(send, layout)
        .groupBy("bucket")
        .applyInArrow(look_up, layout)
        .groupBy("part")
        .applyInArrow(add_up, f"doc_id {id_type}, n_words long, log_score double")
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select("doc_id", "n_words", mean.alias("mean_log_score"), F.exp(-mean).alias("perplexity"))
