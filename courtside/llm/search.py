"""Exact search for the k highest inner products, by histograms.

Vectors travel in blocks of a few thousand rows, and every block of queries meets
every block of candidates, so scores come from matrix products. The k-th
highest score of each query is located first: all blocks count scores into bins
over the whole range, the bin that holds the k-th is cut into finer bins, and so
on until bins hold one value. Then only scores from that value on are kept.
Each block counts no more than its k highest scores in range, as lower ones
can't be among the k highest of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.storage import cut_lineage

BLOCK = 4096
BINS = 4096

# Bytes of query vectors that every task may hold at once.
BROADCAST_BYTES = 32 << 20


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ``numbers``, floor(scale * x) of each component x. Rows with a null
    vector or id, or a null or non-finite component, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("numbers"),
    )


def _blocks(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows (vec_id, numbers, low) in blocks of equally long vectors, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, low = (batch.column(c).to_numpy() for c in ("vec_id", "low"))
            lengths = batch.column("numbers").value_lengths().to_numpy()
            flat = batch.column("numbers").flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                for at in range(0, len(same), BLOCK):
                    part = same[at : at + BLOCK]
                    numbers = flat[starts[part][:, None] + np.arange(length)]
                    data = [ids[part].tobytes(), low[part].tobytes(), numbers.tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in data], names=names)

    names = [f"{prefix}_{x}" for x in ("ids", "low", "numbers")]
    return rows.select("vec_id", "low", "numbers").mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def _each_query(pairs: DataFrame, found: Callable, schema: str) -> DataFrame:
    """Apply ``found(query id, low, candidate ids, scores)`` to each query and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for row in range(len(batch)):
                q_ids, q_low, q, c_ids, _, c = (
                    np.frombuffer(batch.column(k)[row].as_py(), t) for k, t in enumerate(("<i8", "<i8", "<f8") * 2)
                )
                q, c = q.reshape(len(q_ids), -1), c.reshape(len(c_ids), -1)
                if q.shape[1] != c.shape[1]:
                    continue
                # Sums of doubles are exact below 2**53; beyond it whole numbers are multiplied.
                if np.abs(q).sum(1).max() * np.abs(c).max(initial=0) >= 2**53:
                    q, c = q.astype(np.int64), c.astype(np.int64)
                out = []
                for at in range(0, len(q), 256):
                    scores = (q[at : at + 256] @ c.T).astype(np.int64)
                    for k, own in enumerate(scores, at):
                        out.append(found(q_ids[k], q_low[k], c_ids, own))
                columns = [np.concatenate(x) for x in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)

    return pairs.mapInArrow(run, schema)


def highest_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest score for each vector that ``is_query``
    (a condition on vec_id) picks.

    ``vectors`` has vec_id and embedding; the score is the inner product of the
    vectors of floor(scale * x). Candidates are all vectors of the same length
    but those with the query's own vec_id; ties go to the smaller vec_id. Returns
    query_id, rank, vec_id and score; a query with fewer candidates has fewer
    rows. Null vectors and vectors with a null or non-finite component take no part.
    """
    rows = whole_numbers(vectors, scale).withColumn("low", F.lit(0).cast("long"))
    longest = F.max(F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x * x))
    extent = rows.agg(longest.alias("square"), F.max(F.size("numbers")).alias("size"), F.count_if(is_query).alias("queries")).first()
    # No score lies outside -span to span.
    span = 1 << max(1, int(extent["square"] or 0).bit_length())
    candidates = _blocks(rows, "c")
    queries = rows.where(is_query).dropDuplicates(["vec_id"]).withColumn("low", F.lit(-span).cast("long"))
    queries = cut_lineage(queries.withColumn("above", F.lit(0).cast("long")))
    held = (extent["size"] or 0) * 8 * extent["queries"] <= BROADCAST_BYTES

    def pairs() -> DataFrame:
        blocks = _blocks(queries, "q")
        return (F.broadcast(blocks) if held else blocks).join(candidates).select(*blocks.columns, *candidates.columns)

    width = 2 * span
    while width > 1:
        extent_now, width = width, max(1, width // BINS)

        def count(query, low, ids, scores, reach=extent_now, step=width):
            inside = scores[(scores >= low) & (scores < low + reach) & (ids != query)]
            if len(inside) > k:
                inside = np.partition(inside, len(inside) - k)[len(inside) - k :]
            bins, n = np.unique((inside - low) // step, return_counts=True)
            return np.full(len(bins), query), bins, n

        counts = _each_query(pairs(), count, "vec_id long, bin long, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        reached = counts.withColumn("total", F.sum("n").over(from_top)).join(queries.select("vec_id", "above"), "vec_id")
        kth = (
            reached.where(F.col("total") + F.col("above") >= k)
            .groupBy("vec_id")
            .agg(F.max(F.struct("bin", (F.col("total") - F.col("n")).alias("over"))).alias("at"))
        )
        # A query with fewer than k candidates keeps the lowest bound and so all of them.
        queries = cut_lineage(
            queries.join(kth, "vec_id", "left").select(
                "vec_id",
                "numbers",
                (F.col("low") + F.coalesce(F.col("at.bin"), F.lit(0)) * width).alias("low"),
                (F.col("above") + F.coalesce(F.col("at.over"), F.lit(0))).alias("above"),
            )
        )

    def keep(query, low, ids, scores):
        good = np.flatnonzero((scores >= low) & (ids != query))
        good = good[np.lexsort((ids[good], -scores[good]))[:k]]
        return np.full(len(good), query), ids[good], scores[good]

    found = _each_query(pairs(), keep, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
