"""Well-written documents by a small network over random-indexing word vectors.

Runs of letters and digits are words, and so are runs of other signs, which tell much
about quality. Words are hashed into 16,384 buckets, and those of a bucket share their
vectors. Each has a fixed random index vector with two non-zero places. A word's vector is the sum
of the index vectors of its neighbours over the whole corpus, brought to length one,
so words used alike have similar vectors. A document is
the mean and the spread of its words' vectors; a network with one hidden layer,
trained on labelled documents, turns that into a probability, calibrated with a
temperature on documents kept out of the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.features import MARKS, summed_table, text_bytes, word_hashes
from courtside.llm.tokens import steps

WORD_BITS = 14
WIDTH = 32
HIDDEN = 32

# Labelled documents the network is fitted on, at most.
TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors by hashed word, and the network's layers and temperature."""

    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, and each word's text."""
    data, offsets = text_bytes(texts)
    hashes, starts = word_hashes(data, split=MARKS)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), np.searchsorted(offsets, starts, side="right") - 1


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Sum the index vectors of each word's neighbours over all ``docs``."""
    random = np.random.default_rng(2)
    places = random.integers(0, WIDTH, (2, 1 << WORD_BITS))
    signs = random.choice([-1.0, 1.0], (2, 1 << WORD_BITS))

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for a, b in steps(batch.column("text")):
            word, text = _words(batch.column("text").slice(a, b - a))
            joined = np.flatnonzero(text[1:] == text[:-1])
            left, right = word[joined], word[joined + 1]
            for own, other in ((left, right), (right, left)):
                for place, sign in zip(places, signs):
                    table += np.bincount(own * WIDTH + place[other], sign[other], len(table))

    vectors = summed_table(docs.select("text"), WIDTH << WORD_BITS, add).reshape(-1, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors; zero for a text without words."""
    word, text = _words(texts)
    out = np.zeros((len(texts), 2 * WIDTH), dtype=np.float32)
    if len(word):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        n = np.diff(np.append(first, len(text)))[:, None]
        vectors = words[word]
        mean = np.add.reduceat(vectors, first, dtype=np.float64) / n
        square = np.add.reduceat(vectors * vectors, first, dtype=np.float64) / n
        out[text[first]] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0))])
    return out


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(x: np.ndarray, good: np.ndarray, words: np.ndarray) -> QualityModel:
    """Train on four rows of five and choose the temperature on the fifth."""
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    held = np.arange(len(x)) % 5 == 4
    if len(x) < 50:
        held[:] = False
    own, y = x[~held], good[~held].astype(float)
    random = np.random.default_rng(3)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    layers[2] = random.normal(0, HIDDEN**-0.5, HIDDEN)
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, 3001):
        rows = random.integers(0, len(own), 256)
        hidden, margin = _forward(own[rows], tuple(layers))
        error = (_chance(margin) - y[rows]) / len(rows)
        back = np.outer(error, layers[2]) * (hidden > 0)
        slopes = [own[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):  # Adam
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            layers[k] = layers[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    temperature = 1.0
    if held.any():
        _, margin = _forward(x[held], tuple(layers))

        def loss(t: float) -> float:
            chance = np.clip(_chance(margin / t), 1e-9, 1 - 1e-9)
            return -float(np.where(good[held], np.log(chance), np.log(1 - chance)).mean())

        temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return QualityModel(words, centre, scale, tuple(layers), temperature)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all ``docs``, and a network fitted on at most ``most``
    rows of ``labels`` (doc_id, quality) and their texts.

    The rows are chosen by a hash of doc_id. Null labels are passed over, and an
    id labelled twice counts once, as good if either says so. Without labels
    every document gets one half.
    """
    words = learn_word_vectors(docs)
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in steps(batch.column("text")):
                x = pooled(batch.column("text").slice(a, b - a), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("good").slice(a, b - a), pa.array(x.tolist(), pa.list_(pa.float32()))],
                    names=["doc_id", "good", "x"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select("doc_id", (F.col("quality") == 1).alias("good"), "text")
    made = texts.mapInArrow(run, "doc_id long, good boolean, x array<float>").toArrow().sort_by("doc_id")
    if not len(made):
        zero = np.zeros(2 * WIDTH)
        return QualityModel(words, zero, zero + 1, (np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 1.0)
    x = made.column("x").combine_chunks().flatten().to_numpy().reshape(len(made), -1)
    return fit(x, made.column("good").to_numpy(), words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the probability that the text is well written, for every
    row. A null text counts as empty, and an empty text is judged as one without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in steps(batch.column("text")):
                x = (pooled(batch.column("text").slice(a, b - a), model.words) - model.centre) / model.scale
                score = _chance(_forward(x, model.layers)[1] / model.temperature)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(score.astype(np.float64))], names=["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
