"""Hard negatives for contrastive training, found in packed R-trees.

For an anchor vector, the positives are the closest vectors of its own label, and the
hard negatives of a positive are the closest vectors of other labels whose score lies
within a window below the positive's.

Vectors are dealt to tasks by ranges of their first component and packed there into
trees by sort-tile-recursive: sorted by one component and cut into slabs, each slab
sorted by the next component and cut again, down to leaves. A node's box holds the least
and greatest value of each component, so it gives an interval for the inner products
of an anchor with everything inside. A search takes the node with the highest possible
score first, and leaves out nodes whose interval misses every window or can't reach
the k-th score found so far. Blocks of anchors meet all trees, and the best of each
tree are ranked together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.storage import cut_lineage

TREE_ROWS = 8192
LEAF_ROWS = 64
FANOUT = 16
ANCHORS_PER_BLOCK = 256

# Bytes of anchors that every executor may hold; more are dealt to tasks like the trees.
BROADCAST_BYTES = 64 << 20

# Inner products of longer components could leave the range of a long.
LARGEST = 1 << 27



def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _equally_long(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of up to ``most`` vectors of one length."""
    held: dict[int, pa.RecordBatch] = {}
    for batch in batches:
        lengths = batch.column("numbers").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            own = batch.filter(pa.array(lengths == length))
            own = pa.concat_batches([held[length], own]) if length in held else own
            while len(own) >= most:
                yield own.slice(0, most)
                own = own.slice(most)
            held[length] = own
    yield from (rest for rest in held.values() if len(rest))


def _bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _read(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def tiles(points: np.ndarray, size: int) -> np.ndarray:
    """Row numbers in the order of the leaves: sorted by the component that varies most
    and cut into slabs of whole leaves, each slab by the next component, and so on."""
    by_spread = np.argsort(-points.std(0), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> np.ndarray:
        leaves = -(-len(rows) // size)
        if leaves <= 1:
            return rows
        left = max(1, len(by_spread) - depth)
        slabs = max(2, int(np.ceil(leaves ** (1 / left))))
        rows = rows[np.argsort(points[rows, by_spread[depth % len(by_spread)]], kind="stable")]
        step = -(-leaves // slabs) * size
        return np.concatenate([cut(rows[at : at + step], depth + 1) for at in range(0, len(rows), step)])

    return cut(np.arange(len(points)), 0)


class Tree:
    """A packed R-tree over the rows of a batch in the order of its leaves."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.labels, self.points = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch)
        # Sums of doubles are exact below 2**53; beyond it whole numbers are multiplied.
        if np.abs(self.points).max(initial=0) ** 2 * self.points.shape[1] < 2**53:
            self.points = self.points.astype(float)
        # From the leaves up: least and greatest values of each node.
        starts = np.arange(0, len(self.points), LEAF_ROWS)
        self.boxes = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts))]
        while len(self.boxes[-1][0]) > 1:
            low, high = self.boxes[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def best(self, anchor: np.ndarray, own: int, label: int, same: bool, windows: np.ndarray, k: int):
        """Per window (lowest, highest score) the ``k`` best (scores, ids) within it among
        rows with the anchor's label, or with another, but not those with its own id."""
        anchor = anchor.astype(self.points.dtype)
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
        kth = windows[:, 0].copy()  # no score below it can be among the best

        def reach(level: int, a: int, b: int) -> Iterator[tuple]:
            low, high = (side[a:b] for side in self.boxes[level])
            most, least = high @ up + low @ down, low @ up + high @ down
            useful = ((most[:, None] >= kth) & (least[:, None] <= windows[:, 1])).any(1)
            return ((-most[i], level, a + i, least[i]) for i in np.flatnonzero(useful).tolist())

        queue = list(reach(len(self.boxes) - 1, 0, 1))
        while queue:
            most, level, node, least = heapq.heappop(queue)
            if not ((-most >= kth) & (least <= windows[:, 1])).any():
                continue
            if level:
                for child in reach(level - 1, FANOUT * node, FANOUT * (node + 1)):
                    heapq.heappush(queue, child)
                continue
            rows = slice(LEAF_ROWS * node, LEAF_ROWS * (node + 1))
            scores, ids = (self.points[rows] @ anchor).astype(np.int64), self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != own) & (scores >= kth.min())
            scores, ids = scores[fits], ids[fits]
            for w in range(len(windows) if len(scores) else 0):
                inside = (scores >= kth[w]) & (scores <= windows[w, 1])
                if inside.any():
                    s, i = np.append(found[w][0], scores[inside]), np.append(found[w][1], ids[inside])
                    first = np.lexsort((i, -s))[:k]
                    found[w] = s[first], i[first]
                    if len(first) == k:
                        kth[w] = s[first[-1]]
        return found


def plant(rows: DataFrame) -> DataFrame:
    """The rows as trees, one in each row. Equal vectors are dealt by their ids, so
    however many there are, they spread over tasks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _equally_long(batches, TREE_ROWS):
            packed = batch.take(pa.array(tiles(_matrix(batch), LEAF_ROWS)))
            yield pa.RecordBatch.from_arrays([pa.array([_bytes(packed)], pa.binary())], names=["tree"])

    dealt = rows.repartitionByRange(F.element_at("numbers", 1), "vec_id")
    return dealt.select("vec_id", "label", "numbers").mapInArrow(build, "tree binary")


def _search(trees: DataFrame, anchors: DataFrame, held: bool, same: bool, k: int, low: int, high: int) -> DataFrame:
    """The ``k`` best rows of each tree for every anchor and entry of ``asked``: any
    score if the entry has none, else ``low`` to ``high`` % of the entry's score."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _equally_long(batches, ANCHORS_PER_BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([_bytes(batch)], pa.binary())], names=["anchors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tree, block = _read(batch.column("tree")[row]), _read(batch.column("anchors")[row])
                points = _matrix(block)
                if points.shape[1] != _matrix(tree).shape[1]:
                    continue
                tree, out = Tree(tree), []
                for point, own, label, asked in zip(points, *(block.column(c).to_pylist() for c in ("vec_id", "label", "asked"))):
                    windows = np.array([_window(a["score"], low, high) for a in asked])
                    for a, (scores, ids) in zip(asked, tree.best(point, own, label, same, windows, k)):
                        out.extend((own, a["vec_id"], a["score"], i, s) for i, s in zip(ids.tolist(), scores.tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5, names=names)

    names = ["anchor_id", "asked_id", "asked_score", "vec_id", "score"]
    blocks = anchors.mapInArrow(pack, "anchors binary")
    found = trees.join(F.broadcast(blocks) if held else blocks).mapInArrow(run, ", ".join(f"{n} long" for n in names))
    best = Window.partitionBy(*names[:3]).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _window(score: int | None, low: int, high: int) -> tuple[int, int]:
    """Lowest and highest whole score from ``low`` to ``high`` % of ``score``."""
    return (-(1 << 62), 1 << 62) if score is None else (-(-low * score // 100), high * score // 100)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its ``positives`` closest vectors of the same label,
    the ``negatives`` closest of other labels that score ``low`` to ``high`` % of the positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id.
    The score is the inner product of the vectors of floor(scale * x); ties go to the
    smaller vec_id. Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score, with fewer rows where fewer vectors qualify and none for a positive
    with a negative score.

    Rows without an id, label or vector, or with a null, non-finite or huge component
    (2**27 or more after scaling) take no part, and vectors of different lengths never
    meet. Repeated rows are candidates as often as they occur; an anchor id on
    several rows stands for the one with the smallest label and components.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("numbers"),
    )
    trees = cut_lineage(plant(rows))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "numbers")).alias("row")).select("vec_id", "row.*")
    anchors = cut_lineage(anchors)
    held = (anchors.agg(F.sum(F.size("numbers") + 2)).first()[0] or 0) * 8 <= BROADCAST_BYTES
    anyone = anchors.withColumn("asked", F.array(F.struct(F.lit(None).cast("long").alias("vec_id"), F.lit(None).cast("long").alias("score"))))
    closest = _search(trees, anyone, held, True, positives, low, high)
    asked = closest.groupBy("anchor_id").agg(F.collect_set(F.struct("vec_id", "score")).alias("asked"))
    asked = cut_lineage(anchors.join(asked, anchors["vec_id"] == asked["anchor_id"]).select("vec_id", "label", "numbers", "asked"))
    return _search(trees, asked, held, False, negatives, low, high).select(
        "anchor_id",
        F.col("asked_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("asked_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
