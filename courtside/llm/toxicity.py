"""Toxic documents by a linear classifier over character n-grams.

Each gram's count is scaled by its naive Bayes log-count ratio between toxic and
other documents, and by the root of the document's length, so that noise weighs
alike in short and long texts. A logistic regression over the scaled counts,
trained on labelled text, gives the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.features import GAP, gram_buckets, summed_table, text_bytes
from courtside.llm.tokens import steps
from courtside.sources.storage import cut_lineage

BITS = 18
ORDERS = (4, 5, 6)

# A gram is used if its log-count ratio has this size at least and is so many times its
# standard error: a rare gram of a few toxic documents says nothing about others.
TELLING = 1.0
SURE = 3.5

# Values shrink with this power of a text's length, and gradient steps of the fit.
LENGTH_POWER = 0.2
ROUNDS = 150

# Labelled documents the classifier is fitted on, at most.
TRAINING_ROWS = 5000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` for each hashed gram (ratio times coefficient) and the constant."""

    weights: np.ndarray
    constant: float


def _sparse(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct gram buckets of each text and the value of each."""
    data, offsets = text_bytes(texts)
    grams = np.stack([gram_buckets(data, n, BITS) for n in ORDERS])
    for a, b in zip(offsets, offsets[1:]):
        buckets = np.unique(grams[:, a : b - GAP + 1])
        yield buckets.astype(np.int32), np.full(len(buckets), _value(b - a), dtype=np.float32)


def _value(length: np.ndarray | int) -> np.ndarray:
    """What the presence of a gram counts in a text of ``length`` bytes."""
    return (len(ORDERS) * np.asarray(length, dtype=float)) ** -LENGTH_POWER


def log_count_ratios(texts: DataFrame) -> np.ndarray:
    """Per gram, the logarithm of the share of toxic documents with it over that
    of the others; zero where they are about alike or the gram is too rare to tell.
    ``texts`` has text and toxic."""

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        kinds = batch.column("toxic").to_numpy(zero_copy_only=False)
        for a, b in steps(batch.column("text")):
            for toxic, (buckets, _) in zip(kinds[a:b], _sparse(batch.column("text").slice(a, b - a))):
                table[buckets + (int(toxic) << BITS)] += 1
                table[(2 << BITS) + int(toxic)] += 1

    table = summed_table(texts, (2 << BITS) + 2, add)
    clean, toxic = table[: 1 << BITS], table[1 << BITS : 2 << BITS]
    ratio = np.log((toxic + 1) / (table[-1] + 2)) - np.log((clean + 1) / (table[-2] + 2))
    error = np.sqrt(1 / (toxic + 1) + 1 / (clean + 1))
    return np.where((np.abs(ratio) < TELLING) | (np.abs(ratio) < SURE * error), 0, ratio).astype(np.float32)


def fit(buckets: np.ndarray, scaled: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression on documents given as runs of
    (bucket, value) of the given ``sizes``."""
    of_row = np.repeat(np.arange(len(sizes)), sizes)
    weights, constant = np.zeros(1 << BITS), float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 1)))
    # Gradient steps with a rate of its own for each weight, shrinking with its past gradients.
    past, past_constant = np.full(1 << BITS, 1e-8), 1e-8
    for _ in range(ROUNDS):
        margin = np.bincount(of_row, scaled * weights[buckets], len(sizes)) + constant
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(toxic)
        slope = np.bincount(buckets, scaled * error[of_row], 1 << BITS) + 1e-6 * weights
        past += slope**2
        past_constant += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(past)
        constant -= 0.1 * error.sum() / past_constant**0.5
    return weights, constant


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``most`` rows of ``labels`` (doc_id, toxic) and their texts.

    The rows are chosen by a hash of doc_id. Null labels are passed over, and an
    id labelled twice counts once, as toxic if either says so. Without examples
    of both kinds every document gets the same probability.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    ratio = log_count_ratios(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in steps(batch.column("text")):
                rows = list(_sparse(batch.column("text").slice(a, b - a)))
                told = [(k[ratio[k] != 0], v[ratio[k] != 0] * ratio[k[ratio[k] != 0]]) for k, v in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("toxic").slice(a, b - a),
                        pa.array([k.tobytes() for k, _ in told], pa.binary()),
                        pa.array([v.tobytes() for _, v in told], pa.binary()),
                    ],
                    names=["toxic", "buckets", "scaled"],
                )

    made = texts.mapInArrow(run, "toxic boolean, buckets binary, scaled binary").toArrow()
    toxic = made.column("toxic").to_numpy()
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 6.0 if len(toxic) and toxic.all() else -6.0)
    buckets, scaled = (b"".join(x.as_py() for x in made.column(c)) for c in ("buckets", "scaled"))
    sizes = pc.binary_length(made.column("buckets")).to_numpy() // 4
    weights, constant = fit(np.frombuffer(buckets, np.int32), np.frombuffer(scaled, np.float32), sizes, toxic)
    return ToxicityModel((weights * ratio).astype(np.float32), constant)


def probabilities(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; a null text counts as empty."""
    found = []
    for a, b in steps(texts):
        data, offsets = text_bytes(texts.slice(a, b - a))
        met = []
        for n in ORDERS:
            buckets = gram_buckets(data, n, BITS)
            at = np.flatnonzero(model.weights[buckets])
            text = np.searchsorted(offsets, at, side="right") - 1
            own = at <= offsets[text + 1] - GAP  # later ones reach into the next text
            met.append(text[own] << BITS | buckets[at[own]])
        met = np.unique(np.concatenate(met))
        total = np.bincount(met >> BITS, model.weights[met & (1 << BITS) - 1], b - a)
        margin = total * _value(np.diff(offsets)) + model.constant
        found.append(1 / (1 + np.exp(-np.clip(margin, -30, 30).astype(np.float64))))
    return np.concatenate(found) if found else np.empty(0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that the text is toxic, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(probabilities(batch.column("text"), model))], names=["doc_id", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, whole, with a probability below ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(probabilities(batch.column(text_at), model) < least))

    text_at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)
