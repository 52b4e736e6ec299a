"""Languages of documents, as a mixture inferred from letter n-grams.

For every language, the share of each hashed four-byte gram is counted over the
labelled documents. A document is a mixture of languages, one for each of its
words; expectation-maximisation finds the proportions under which its words'
gram likelihoods are highest. The set of languages is grown from the strongest
one on and kept where the log-likelihood, less a penalty for each language
(half the logarithm of the number of words), is best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.features import LETTERS, gram_buckets, summed_table, text_bytes
from courtside.llm.tokens import steps

BITS = 16
ROUNDS = 8
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` and, for each hashed gram, its log-probability in each of them."""

    languages: tuple[str, ...]
    log_shares: np.ndarray


def _word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams at each letter, the first letter of each word (as a position in
    them), and each word's text."""
    data, offsets = text_bytes(texts)
    data = np.where(LETTERS[data], data, 0).astype(np.uint8)
    at = np.flatnonzero(data)
    before = np.concatenate([[0], data[:-1]]).astype(np.uint8)
    grams = gram_buckets(data, 3, 32)[at] * 257 + before[at]
    grams = (grams * 0x9E3779B1 & 0xFFFFFFFF) >> 32 - BITS
    first = np.flatnonzero(before[at] == 0)
    return grams, first, np.searchsorted(offsets, at[first], side="right") - 1


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the grams of every document of ``docs`` (text, lang) with a language.

    Rows with a null text or lang are passed over. The model holds 65,536
    numbers for each language named in ``lang``.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    languages = tuple(sorted(r["lang"] for r in rows.select("lang").distinct().collect()))
    codes = pa.array(languages, pa.string())

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        spoken = pc.index_in(batch.column("lang").cast(pa.string()), codes).to_numpy(zero_copy_only=False)
        for a, b in steps(batch.column("text")):
            grams, first, text = _word_grams(batch.column("text").slice(a, b - a))
            if len(first):
                of_word = spoken[a:b][text].astype(np.int64)
                of_gram = np.repeat(of_word, np.diff(np.append(first, len(grams))))
                found = np.bincount(of_gram << BITS | grams, minlength=len(languages) << BITS)
                table[: len(found)] += found

    counts = summed_table(rows, len(languages) << BITS, add).reshape(len(languages), 1 << BITS).T
    # Grams unseen in a language get a small share there, a tenth of one sighting.
    smooth = counts + 0.1
    return LanguageModel(languages, np.log(smooth / smooth.sum(0)).astype(np.float32))


def _mix(likely: np.ndarray, words_from: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per document under EM, and the log-likelihood they reach."""
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS if allowed.sum() > len(allowed) else 0):  # one language each needs no search
        joint = likely * np.repeat(share, sizes, axis=0)
        total = joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint / np.maximum(total, 1e-300), words_from) / sizes[:, None]
    total = (likely * np.repeat(share, sizes, axis=0)).sum(1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), words_from)


def mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """The share of each language in each text; all zero without words or languages."""
    n = len(model.languages)
    shares = np.zeros((len(texts), n))
    grams, first, text = _word_grams(texts)
    if not len(first) or not n:
        return shares
    logs = np.add.reduceat(model.log_shares[grams], first).astype(np.float64)
    likely = np.exp(logs - logs.max(1, keepdims=True))
    words_from = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(words_from, len(text)))
    full, all_reached = _mix(likely, words_from, sizes, np.ones((len(sizes), n)))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best = np.full(len(sizes), -np.inf)
    chosen = np.zeros_like(full)
    for k in range(1, n + 1):
        share, reached = _mix(likely, words_from, sizes, (rank < k).astype(float)) if k < n else (full, all_reached)
        reached = reached - 0.5 * k * np.log(sizes + 1)
        better = reached > best
        best = np.where(better, reached, best)
        chosen[better] = share[better]
    shares[text[words_from]] = chosen
    return shares


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    names, scores = [], []
    for a, b in steps(texts):
        part = texts.slice(a, b - a)
        shares = mixtures(part, model)
        if not shares.shape[1]:
            shares = np.zeros((len(part), 1))
        top, score = shares.argmax(1), np.clip(shares.max(1), 0, 1)
        # Signs outside ASCII count as letters above; texts without a-z are looked at again.
        plain = pc.match_substring_regex(pc.fill_null(part, ""), "[A-Za-z]").to_numpy(zero_copy_only=False)
        for k in np.flatnonzero(~plain & (score > 0)):
            if not any(map(str.isalpha, part[k].as_py())):
                score[k] = 0
        names += [model.languages[t] if s > 0 else UNKNOWN for t, s in zip(top, score)]
        scores.append(score)
    return names, np.concatenate(scores) if scores else np.empty(0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred (the language with the largest share) and score (that share).

    ``und`` with score 0 where the text is null or has no letter, or where the
    model has no language. Each row is judged by its text alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predict(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, whole, for which ``identify`` names a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _ = _predict(batch.column(text_at), model)
            yield batch.filter(pa.array([name != UNKNOWN for name in names], pa.bool_()))

    text_at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)
