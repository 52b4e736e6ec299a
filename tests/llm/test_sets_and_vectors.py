"""Near-duplicates by word sets, hard negatives and clusters against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import clustering, jobs, minhash, negatives

DOCS = "doc_id LONG, text STRING, size INT, key STRING, family LONG"
VECTORS = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, score DOUBLE, tree STRING"


def changed(rng: random.Random, words: list[str], n: int) -> str:
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Copies with few and many changes, and odd texts."""
    rng = random.Random(3)
    out = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 120]))]
        out += [changed(rng, words, rng.randint(0, len(words) // 9)) for _ in range(12)]
    return [*out, out[0], None, "", " \n\t", "one", "One", "a b", "A\x0bB  ", "É a", "é a", "x " * 1000, "x " * 3]


def word_set(text: str | None) -> frozenset:
    low = (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
    words = re.findall(rb"[^\x20\x09-\x0D]+", low)
    return frozenset(b" ".join(words[k : k + 2]) for k in range(max(1, len(words) - 1))) if words else frozenset()


def grouped(sets: list[frozenset]) -> list[int]:
    """Each set's group by comparing all pairs, numbered by its first member."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                new, old = sorted((group[i], group[j]))
                group = [new if g == old else g for g in group]
    return group


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("small", [False, True])
def test_similar_documents_equal_all_pairs(spark, texts, scratch, monkeypatch, small):
    if small:  # every group is dealt to several tasks and comes in pieces
        monkeypatch.setattr(minhash, "SETS_AT_HOME", 3)
        monkeypatch.setattr(minhash, "SHINGLES_AT_HOME", 150)
        monkeypatch.setattr(minhash, "ROWS_AT_ONCE", 4)
        monkeypatch.setattr(minhash, "SMALL_GROUP", 2)
    order = random.Random(1).sample(range(len(texts)), len(texts))
    write(spark.createDataFrame([(i, texts[i], 1, "k", 2) for i in order], DOCS).repartition(3), scratch, "documents")
    rows = jobs.similar_document_groups(spark, scratch).collect()
    sets = [word_set(t) for t in texts]
    want = {(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, grouped(sets)))}
    assert {tuple(r) for r in rows} == want and len(rows) == len(texts)


def test_near_copies_need_few_links(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    docs = spark.createDataFrame([(i, changed(rng, words, 3)) for i in range(100)], "doc_id LONG, text STRING")
    links = minhash.families(minhash.signatures(docs.repartition(4), 2), 0.6).collect()
    # All are near to each other, in 32 bands; a link for each and a few more connect them.
    assert len({key for link in links for key in link}) == 100
    assert 99 <= len(links) < 130


def test_similar_documents_with_odd_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "x y"), (5, "p q"), (5, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    found = sorted(minhash.near_duplicates(docs, 2).collect(), key=str)
    want = [(None, 1, None, True), (None, 5, 4, False), (4, 5, 4, True), (4, 5, 4, True), (5, 1, 5, True), (5, 5, 4, False)]
    assert sorted((tuple(r) for r in found), key=str) == sorted(want, key=str)
    assert minhash.near_duplicates(docs.limit(0)).isEmpty()


def test_long_texts_are_cut_between_words(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"Word{k}" for k in range(5000))
    whole = list(minhash.word_lists(pa.array([text, None, "b c"])))
    monkeypatch.setattr(minhash, "STEP_BYTES", 100)
    parts = list(minhash.word_lists(pa.array([text, None, "b c"])))
    assert [w.tolist() for w in whole] == [w.tolist() for w in parts] and [len(w) for w in whole] == [5000, 0, 2]


@pytest.fixture(scope="module")
def vectors():
    """Vectors around few directions, some repeated, and odd ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 64))
    own = [(int(k), (centres[k % 6] + rng.normal(size=64)).tolist(), int(k % 10)) for k in range(700)]
    own += [(1000 + k, own[100][1], k % 3) for k in range(40)]
    odd = [None, [], [1.0] * 63, [*[1.0] * 63, None], [*[1.0] * 63, math.nan], [*[1.0] * 63, math.inf], [0.0] * 64]
    return [*own, *((2000 + k, v, 1) for k, v in enumerate(odd)), (2100, own[5][1], None)]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, label, 0.5, "x") for i, v, label in vectors], VECTORS).repartition(4)


def usable(vectors, length=None):
    good = [r for r in vectors if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and len(r[1]) == (length or len(r[1]))]
    return good


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_sorting(spark, vectors, scratch, monkeypatch, small):
    if small:
        monkeypatch.setattr(negatives, "TREE_ROWS", 100)
        monkeypatch.setattr(negatives, "LEAF_ROWS", 3)
        monkeypatch.setattr(negatives, "FANOUT", 2)
        monkeypatch.setattr(negatives, "BROADCAST_BYTES", 0)
    write(table(spark, vectors), scratch, "embeddings")
    rows = jobs.mined_negatives(spark, scratch).collect()
    labelled = [(i, v, (n + 1) % 10 if i % 7 == 0 else n) for i, v, n in usable(vectors, 64) if n is not None]
    numbers = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in labelled}
    want = set()
    for i, _, label in labelled:
        if i % 100:
            continue
        scores = sorted((-int(numbers[i] @ numbers[j]), j, other) for j, _, other in labelled if j != i)
        for positive, p, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(j, -s) for s, j, other in scores if other != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            want |= {(i, p, rank, j, -positive, s) for rank, (j, s) in enumerate(fits[:10], 1)}
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 100


def test_hard_negatives_of_nothing(spark, vectors):
    assert negatives.hard_negatives(table(spark, vectors).limit(0), F.lit(True)).isEmpty()
    alone = table(spark, [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [1.0, 2.0, 3.0], 0), (3, [1.0, 1.0], 1)])
    assert negatives.hard_negatives(alone, F.lit(True)).isEmpty()


def test_clusters_equal_plain_rounds(spark, vectors, scratch):
    write(table(spark, vectors), scratch, "embeddings")
    rows = jobs.vector_clusters(spark, scratch).collect()
    kept = usable(vectors, 64)
    points = np.floor(1024 * np.array([v for _, v, _ in kept], np.float32).astype(float)).astype(int)
    first = sorted(range(len(kept)), key=lambda k: hashlib.sha256(f"3:{kept[k][0]}".encode()).hexdigest())[:8]
    centroids = points[first]
    for _ in range(10):
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[nearest == c].sum(0) // max(1, (nearest == c).sum()) if (nearest == c).any() else centroids[c] for c in range(8)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    nearest, least = distances.argmin(1), distances.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = {(i, c, d, least[nearest == c].sum(), least.sum(), digests[c]) for (i, _, _), c, d in zip(kept, nearest, least)}
    assert {tuple(r) for r in rows} == want and len(rows) == len(kept)


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(4)
    points, centroids = rng.integers(-3, 4, (3000, 4)), rng.integers(-3, 4, (60, 4))
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    cluster, distance = clustering.nearest(points, centroids)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_few_vectors_give_few_clusters(spark):
    order = F.col("vec_id").cast("string")
    assert clustering.clusters(table(spark, [(1, [1.0], 0)]).limit(0), 3, 2, order, 1).isEmpty()
    rows = clustering.clusters(table(spark, [(1, [1.0], 0), (2, [3.0], 0), (2, [3.0], 0)]), 8, 2, order, 1).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in rows) == [(1, 0, 0), (2, 0, 0), (2, 0, 0)]
