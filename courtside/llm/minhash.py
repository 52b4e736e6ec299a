"""Near-duplicate documents by b-bit MinHash, with links confirmed on whole sets.

A document is the set of its word shingles. 160 hash functions each keep the
least hash of a set. Sets that agree in all five minima of one of 32 bands are
candidates; a pair with 80 % in common is missed with a chance of 3 in a million.
Only the lowest two bits of each minimum travel with a band, 40 bytes in all. How
many of them agree, less the quarter that agrees by chance, estimates the
similarity, and candidates that may be similar form families.

The sets of a family are then compared in full. Families, like bands, may be huge:
such a group is dealt to several tasks, each of which has a part of it at home
and is visited by all the rest. A task reports enough links to connect whatever
its close pairs connect, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.features import text_bytes, word_hashes
from courtside.llm.sizes import counted_side
from courtside.llm.tokens import STEP_BYTES, steps
from courtside.operators.graph import connected_components
from courtside.operators.joins import join_heavy
from courtside.sources.storage import cut_lineage

BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS

# An estimate strays by 0.038 (one standard deviation); candidates may fall short by five.
SLACK = 0.2

# What is at home in one task of a large group: sets in a band, shingles in a family.
SETS_AT_HOME = 4096
SHINGLES_AT_HOME = 1 << 19

# Rows of one group handled at once; of a longer one, those at home stay for the next.
ROWS_AT_ONCE = 1 << 17

# Groups up to this size are compared all at once, larger ones member by member.
SMALL_GROUP = 48

ODD = np.random.default_rng(5).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """A 64-bit hash of every word of each text, A-Z lower-cased. Long texts are
    cut at white space, so memory for a text doesn't follow its length in full."""
    for a, b in steps(texts):
        part = texts.slice(a, b - a)
        if (pc.sum(pc.binary_length(part)).as_py() or 0) < 4 * STEP_BYTES:
            data, offsets = text_bytes(part)
            hashes, starts = word_hashes(data)
            yield from np.split(hashes, np.searchsorted(starts, offsets[1:-1]))
            continue
        for text in part:
            data = text.as_buffer() if text.is_valid else b""
            yield np.concatenate([np.empty(0, np.uint64), *(word_hashes(text_bytes(pa.array([x.decode()]))[0])[0] for x in _cuts(data))])


def _cuts(data: pa.Buffer | bytes) -> Iterator[bytes]:
    """``data`` in pieces of about STEP_BYTES that end after a blank (or at its end)."""
    data, at = memoryview(data), 0
    while at < len(data):
        end = at + STEP_BYTES
        while end < len(data) and data[end - 1] not in b" \t\n\v\f\r":
            end += 1
        yield bytes(data[at:end])
        at = end


def shingle_set(words: np.ndarray, shingle: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``shingle`` words; fewer words are one run."""
    span = min(shingle, len(words))
    if not span:
        return words
    mixed = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for k in range(span):
        mixed = (mixed ^ mixed >> np.uint64(29)) * ODD[0] + words[k : k + len(mixed)] * ODD[1]
    return np.unique(mixed ^ mixed >> np.uint64(32))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    factors = np.random.default_rng(7).integers(0, 1 << 32, (2, MINIMA, 1), dtype=np.uint32)
    factors[0] |= 1
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (factors[0] * short[at : at + 4096] + factors[1]).min(1), out=least)
    return least


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value of each row of ``rows``."""
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit hash that stands for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: doc_id, ``size`` of its set, ``key`` of the set (null if empty), ``low``
    bits of the minima and hashes of the ``bands``."""
    places = np.arange(32, dtype=np.uint64) * np.uint64(2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(words, shingle) for words in word_lists(batch.column("text"))]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            least = np.array([minima(s) for s in sets], dtype=np.uint64).reshape(len(sets), MINIMA)
            low = ((least & np.uint64(3)).reshape(-1, MINIMA // 32, 32) << places).sum(2, dtype=np.uint64)
            bands = least.reshape(-1, BANDS, BAND_ROWS) * ODD[:BAND_ROWS]
            bands = bands.sum(2, dtype=np.uint64) * ODD[6] + np.arange(BANDS, dtype=np.uint64) * ODD[7]
            bands ^= bands >> np.uint64(32)
            used = sizes > 0
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), keys, _binary(low), _lists(bands[used].ravel(), BANDS * used)],
                names=["doc_id", "size", "key", "low", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, size long, key long, low binary, bands array<long>")


def deal(rows: DataFrame, group: str, weight: Column, at_home: int) -> DataFrame:
    """``rows`` sorted by ``place``, a task's share of a ``group``.

    A group whose weights exceed ``at_home`` has several places. Each of its rows is
    at home in one and visits all others (``visits``).
    """
    heavy = rows.groupBy(group).agg(F.sum(weight).alias("weight")).where(F.col("weight") > at_home)
    heavy, _ = counted_side(heavy.select(group, F.ceil(F.col("weight") / at_home).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("key"), F.col("parts"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    spread = rows.join(heavy, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select("*", own.alias("own"), parts)
    names = [c for c in rows.columns if c != group]
    return (
        spread.select(F.xxhash64(group, "part").alias("place"), (F.col("part") != F.col("own")).alias("visits"), *names)
        .repartition("place")
        .sortWithinPartitions("place", "visits")
    )


def whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches that end where a place does. A very long place comes in
    several, each led by the rows at home."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        if not len(held):
            continue
        place = held.column("place").to_numpy()
        last = int(np.searchsorted(place, place[-1]))
        if len(held) - last > ROWS_AT_ONCE:
            yield held
            held = held.slice(last)
            held = held.filter(pc.invert(held.column("visits")))
        elif last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None and len(held):
        yield held


def connect(label: np.ndarray, near: np.ndarray) -> np.ndarray:
    """One of ``near`` for each label among them; from then on they share one."""
    labels, at = np.unique(label[near], return_index=True)
    if len(labels) > 1:
        label[np.isin(label, labels)] = labels[0]
    return near[at]


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that connect the same keys as all pairs (a, b), one for each key at most: to
    the least key it is connected to."""
    keys, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(keys))
    while (apart := least[a] != least[b]).any():
        a, b = least[a[apart]], least[b[apart]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (further := least[least] != least).any():
            least[further] = least[least[further]]
    linked = np.flatnonzero(least != np.arange(len(keys)))
    return pa.RecordBatch.from_arrays([pa.array(keys[least[linked]], pa.int64()), pa.array(keys[linked], pa.int64())], names=["a", "b"])


def few_links(links: DataFrame) -> DataFrame:
    """Links that connect the same keys as ``links`` (a < b), which may hold a key once for
    each task that saw it. What a key is linked to is linked to the least of it instead,
    so a large group comes down to little more than a link for each key."""
    near = links.groupBy("b").agg(F.min("a").alias("a"), F.collect_set("a").alias("seen"))
    return near.select("a", F.explode(F.array_append("seen", F.col("b"))).alias("b")).where("a != b").distinct()


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the two-bit minima of signatures ``a`` and ``b`` differ."""
    bits = a ^ b
    return np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(-1, dtype=np.int64)


def families(sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between keys of ``sets`` that share a band and whose similarity is
    estimated at ``least`` or more: enough to connect all such candidates."""
    most = int(MINIMA * 0.75 * (1 - least))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_places(batches):
            place, key = batch.column("place").to_numpy(), batch.column("key").to_numpy()
            home = ~batch.column("visits").to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.diff(place, prepend=place[0] - 1))
            sizes = np.diff(np.append(first, len(place)))
            shared = np.repeat(sizes > 1, sizes)
            low = np.zeros((len(place), MINIMA // 32), np.uint64)
            low[shared] = np.frombuffer(b"".join(batch.column("low").filter(pa.array(shared)).to_pylist()), np.uint64).reshape(-1, MINIMA // 32)
            which = np.repeat(np.arange(len(first)), sizes)
            one = np.flatnonzero(shared & home & (sizes[which] <= SMALL_GROUP))
            n = sizes[which[one]]
            left = np.repeat(one, n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[which[one]], n)
            near = differing(low[left], low[right]) <= most
            a, b = [key[left[near]]], [key[right[near]]]
            for start, size in zip(first[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
                own = start + np.flatnonzero(home[start : start + size])
                label = np.arange(len(own))
                for k in range(start, start + size):
                    close = np.flatnonzero(differing(low[own], low[k]) <= most)
                    if len(close):
                        b.append(key[own[connect(label, close)]])
                        a.append(np.full(len(b[-1]), key[k]))
            yield _links(np.concatenate(a), np.concatenate(b))

    bands = sets.select("key", "low", F.explode("bands").alias("band"))
    return few_links(deal(bands, "band", F.lit(1), SETS_AT_HOME).mapInArrow(compare, "a long, b long"))


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one family with at least ``percent`` % in common: enough to
    connect all such pairs. ``members`` has family, key, size and hashes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_places(batches):
            key, size = batch.column("key").to_numpy(), batch.column("size").to_numpy()
            hashes = batch.column("hashes").flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(size)
            # Equal shingles of different places must not meet.
            hashes = hashes ^ np.repeat(batch.column("place").to_numpy().view(np.uint64) * ODD[2], size)
            home = np.flatnonzero(~batch.column("visits").to_numpy(zero_copy_only=False))
            number = np.full(len(key), -1)
            number[home] = np.arange(len(home))
            owner = np.repeat(number, size)
            at_home = owner >= 0
            order = np.argsort(hashes[at_home])
            known, owner = hashes[at_home][order], owner[at_home][order]
            label, a, b = np.arange(len(home)), [key[:0]], [key[:0]]
            for k, end in enumerate(ends):
                own = hashes[end - size[k] : end]
                start = np.searchsorted(known, own)
                n = np.searchsorted(known, own, "right") - start
                met = owner[np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                common = np.bincount(met, minlength=len(home))
                near = np.flatnonzero(100 * common >= percent * (size[home] + size[k] - common))
                if len(near):
                    b.append(key[home[connect(label, near)]])
                    a.append(np.full(len(b[-1]), key[k]))
            yield _links(np.concatenate(a), np.concatenate(b))

    return few_links(deal(members, "family", F.col("size"), SHINGLES_AT_HOME).mapInArrow(compare, "a long, b long"))


def _whole_sets(docs: DataFrame, chosen: DataFrame, shingle: int) -> DataFrame:
    """``chosen`` (doc_id, key, family) with size and hashes of the set, from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(words, shingle) for words in word_lists(batch.column("text"))]
            # Where ids repeat, only the text that the key stands for counts.
            same = np.array([len(s) > 0 and set_key(s) == k for s, k in zip(sets, batch.column("key").to_pylist())], dtype=bool)
            kept = [s for s, good in zip(sets, same) if good]
            sizes = np.fromiter(map(len, kept), np.int64, len(kept))
            part = batch.select(["family", "key"]).filter(pa.array(same, pa.bool_()))
            values = np.concatenate([np.empty(0, np.uint64), *kept])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sizes), _lists(values, sizes)], names=names)

    names = ["family", "key", "size", "hashes"]
    chosen, _ = counted_side(chosen.withColumnRenamed("doc_id", "_id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id"))).select("family", "key", "text")
    return found.mapInArrow(run, "family long, key long, size long, hashes array<long>")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by sets of word shingles with ``percent`` % in common.

    Returns a row per row of ``docs``: doc_id, n_shingles (the size of its set),
    component_id (the smallest doc_id of its group) and kept (whether that is its own).
    A text with fewer words than ``shingle`` is one shingle; one without words, or
    null, has an empty set and is a group by itself. Repeated rows are copies like any
    other. A null doc_id is never a component_id unless no row of the group has an id.
    An empty table gives no rows; further columns play no part.
    """
    rows = cut_lineage(signatures(docs, shingle))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id"))["doc_id"]
    sets = rows.where("key IS NOT NULL").groupBy("key").agg(
        first.alias("doc_id"), F.count(F.lit(1)).alias("n"), F.first("low").alias("low"), F.first("bands").alias("bands")
    )
    sets = cut_lineage(sets)
    family = connected_components(families(sets, percent / 100 - SLACK), [], "a", "b")
    members = family.select(F.col("node").alias("key"), F.col("component").alias("family")).join(sets.select("key", "doc_id"), "key")
    links = confirmed_links(cut_lineage(_whole_sets(docs, members, shingle)), percent)
    groups = connected_components(links, [], "a", "b").select(F.col("node").alias("key"), F.col("component").alias("group"))
    keys = cut_lineage(
        sets.select("key", "doc_id", "n").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    )
    leaders = keys.groupBy("group").agg(first.alias("component_id"), F.count(F.lit(1)).alias("sets"))
    of_key = join_heavy(keys.select("key", "n", "group"), cut_lineage(leaders), "group", "sets").select("key", "n", "component_id")
    own = F.col("doc_id").alias("component_id")
    found = join_heavy(rows.select("doc_id", "size", "key"), cut_lineage(of_key), "key").select("doc_id", "size", "component_id")
    return found.unionByName(rows.where("key IS NULL").select("doc_id", "size", own)).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
