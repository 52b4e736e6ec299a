"""Clusters of vectors around centroids, with an equal-average equal-variance search.

Vectors and centroids are whole numbers, so results are exact and don't depend on
how rows are dealt to tasks. The nearest centroid of a vector is searched outward
from the centroid with the most similar mean. The squared distance is at least
length * (difference of means)^2, which ends a vector's search, and at least
(difference of deviations from the mean)^2, which skips a centroid; only what is
left is compared component by component.

A round reads the vectors once. Tasks send counts and sums of each cluster, so what
travels is a few hundred numbers a task, whatever the sizes of the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components beyond this would take squared distances out of the range of a long.
LARGEST = 1 << 27

# Places in a cluster's totals that hold no component.
COUNT, SPREAD = -1, -2


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Rows whose ``embedding`` has ``length`` components, none null or non-finite,
    as ``numbers``, floor(scale * x) of each component."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return vectors.where((F.size("embedding") == length) & fits).withColumn(
        "numbers", F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    )


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smallest) and its
    squared distance, exactly."""
    length = vectors.shape[1]
    totals, centre = vectors.sum(1), centroids.sum(1)

    def deviations(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.sqrt(((rows - sums[:, None] / length) ** 2).sum(1))

    own, others = deviations(vectors, totals), deviations(centroids, centre)
    by_mean = np.argsort(centre, kind="stable")
    ordered = centre[by_mean]
    right = np.searchsorted(ordered, totals)
    left = right - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.full(len(vectors), len(centroids))
    open_ = np.arange(len(vectors))
    while len(open_):
        a, b, total = left[open_], right[open_], totals[open_]
        gap_a = np.where(a >= 0, total - ordered[a], np.inf)
        gap_b = np.where(b < len(ordered), ordered[np.minimum(b, len(ordered) - 1)] - total, np.inf)
        down = gap_a <= gap_b
        # All centroids further out differ by this much in their mean, or by more. Both
        # limits allow for rounding; equal distances must stay, as the smaller number wins.
        ahead = np.minimum(gap_a, gap_b) ** 2 / length <= best[open_] * (1 + 1e-9)
        ahead &= np.isfinite(np.minimum(gap_a, gap_b))
        open_, a, b, down = open_[ahead], a[ahead], b[ahead], down[ahead]
        tried = by_mean[np.where(down, a, b)]
        left[open_[down]] -= 1
        right[open_[~down]] += 1
        apart = np.abs(own[open_] - others[tried])
        alike = apart**2 * (1 - 1e-9) - 1e-3 <= best[open_]
        row, tried = open_[alike], tried[alike]
        distance = ((vectors[row] - centroids[tried]) ** 2).sum(1)
        better = (distance < best[row]) | (distance == best[row]) & (tried < cluster[row])
        best[row[better]], cluster[row[better]] = distance[better], tried[better]
    return cluster, best


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def cluster_totals(rows: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """Per cluster and component the exact sum over the vectors nearest to its
    centroid, and their number and summed distance. The result has one entry a
    component and cluster, whatever the number of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _numbers(batch)
            if not len(vectors):
                continue
            cluster, distance = nearest(vectors, centroids)
            used = np.unique(cluster)
            table = np.array([[m.sum(), distance[m].sum(), *vectors[m].sum(0)] for m in (cluster == c for c in used)])
            columns = [np.repeat(used, len(places)), np.tile(places, len(used)), table.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "place", "total"])

    places = np.array([COUNT, SPREAD, *range(centroids.shape[1])])
    parts = rows.select("numbers").mapInArrow(add, "cluster long, place long, total long")
    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    return {(r.cluster, r.place): int(r.total) for r in parts.groupBy("cluster", "place").agg(exact).collect()}


def clusters(vectors: DataFrame, k: int, rounds: int, order: Column, length: int = 64, scale: int = 1024) -> DataFrame:
    """Assign every vector to one of ``k`` clusters after ``rounds`` of refinement.

    ``vectors`` has vec_id and embedding. Centroids start as the ``k`` vectors that come
    first in ``order`` (equal ones by their numbers). A round assigns every vector to the
    nearest centroid and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. Returns vec_id, cluster, distance (squared), inertia (the
    distances' sum), cluster_inertia, cluster_size and centroid (its numbers).

    Vectors of another length, null ones and those with a null, non-finite or huge
    component (2**27 or more after scaling) are left out. Repeated rows count as often
    as they occur; with fewer than ``k`` vectors there are fewer clusters, and without
    any no rows.
    """
    rows = whole_vectors(vectors, length, scale).select("vec_id", "numbers", order.alias("at"))
    start = rows.orderBy("at", "numbers").limit(k).collect()
    centroids = np.array([r.numbers for r in start], dtype=np.int64).reshape(-1, length)
    for _ in range(rounds if len(start) else 0):
        totals = cluster_totals(rows, centroids)
        for c in range(len(centroids)):
            if n := totals.get((c, COUNT)):
                centroids[c] = [totals[c, place] // n for place in range(length)]
    totals = cluster_totals(rows, centroids) if len(start) else {}
    spread = [totals.get((c, SPREAD), 0) for c in range(len(centroids))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [pa.array(x, pa.int64()) for x in nearest(_numbers(batch), centroids)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *found], names=["vec_id", "cluster", "distance"])

    found = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "numbers").mapInArrow(assign, "vec_id long, cluster long, distance long")
    about = [
        (c, spread[c], totals.get((c, COUNT), 0), sum(spread), centroid.tolist()) for c, centroid in enumerate(centroids)
    ]
    schema = "cluster long, cluster_inertia long, cluster_size long, inertia long, centroid array<long>"
    facts = vectors.sparkSession.createDataFrame(about, schema)
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "cluster_size", "centroid"
    )
