"""Near-duplicate documents by SimHash fingerprints and covering codes.

Fingerprints are 64 bits, taken from the hashes of word shingles. Two documents
are linked when their fingerprints differ in few bits, and a group is
everything reachable through links.

Links are found without comparing all pairs. The first 60 bits are cut into six
blocks of ten, and six triples of blocks are chosen so that at most four
differing bits leave some triple with at most one. A triple's 30 bits are
covered by the Hamming code of length 31, whose words are the anchors: each
value lies within one bit of an anchor (its home). If two values differ in at
most one bit, the home of one lies within two bits of the other, so every
fingerprint is sent to all anchors within two bits of it (covering radius plus
threshold, 16 anchors at most) and compared there with the fingerprints at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.sizes import counted_side
from courtside.operators.graph import connected_components
from courtside.operators.joins import join_heavy
from courtside.sources.storage import cut_lineage

SEED = 42
LARGEST_DISTANCE = 4

# Triples of the six blocks: every way to spread four differing bits over the
# blocks leaves a triple with one of them at most.
TRIPLES = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))

# Fingerprints at home with one anchor before they are spread over more tasks.
HOMES_PER_TASK = 4096

# Groups up to this size are compared all at once, larger ones member by member.
SMALL_GROUP = 48


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: a bit is 1 where over half of the shingle hashes have it.

    A-Z are lower-cased; words are separated by ASCII white space; shorter texts
    are one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    span = min(shingle, len(words))
    starts = (ends - lengths + 1)[: len(words) - span + 1].tolist()
    ends = ends[span - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, ``text_key`` (a 64-bit hash of the whole text) and ``bits``, the
    fingerprint as a signed long. A null text counts as empty; its key is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_key", "bits"],
            )

    text_key = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key")
    return docs.select("doc_id", text_key, "text").mapInArrow(run, "doc_id long, text_key long, bits long")


def _flips() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the bits to flip to reach each anchor within two bits, home
    first, and how many there are."""
    flips, sizes = np.zeros((32, 16), dtype=np.int64), np.ones(32, dtype=np.int64)
    bit = [0, *(1 << p for p in range(31))]
    for s in range(1, 32):
        pairs = [bit[i] | bit[i ^ s] for i in range(1, 32) if i < i ^ s]
        flips[s, : 1 + len(pairs)] = [bit[s], *pairs]
        sizes[s] = 1 + len(pairs)
    return flips, sizes


def anchors_of(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of each fingerprint: row number, anchor key, and whether it is a visitor there."""
    flips, sizes = _flips()
    tables = np.zeros((3, 1024), dtype=np.int64)  # syndrome of ten bits at each place of a triple
    for place in range(3):
        for b in range(10):
            tables[place] ^= np.where(np.arange(1024) >> b & 1, 10 * place + b + 1, 0)
    rows, keys, visits = [], [], []
    blocks = [(bits >> np.uint64(10 * b) & np.uint64(1023)).astype(np.int64) for b in range(6)]
    for number, (a, b, c) in enumerate(TRIPLES):
        value = blocks[a] | blocks[b] << 10 | blocks[c] << 20
        syndrome = tables[0][blocks[a]] ^ tables[1][blocks[b]] ^ tables[2][blocks[c]]
        used = np.arange(16) < sizes[syndrome][:, None]
        row, column = np.nonzero(used)
        rows.append(row)
        keys.append(value[row] ^ flips[syndrome[row], column] | number << 31)
        visits.append(column > 0)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(visits)


def _link_small(group: np.ndarray, visits: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs of a home and any member, over many small groups at once."""
    first = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(np.append(first, len(group)))
    which = np.repeat(np.arange(len(first)), sizes)
    homes = np.flatnonzero(~visits & (sizes[which] > 1))
    n = sizes[which[homes]]
    left = np.repeat(homes, n)
    right = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[which[homes]], n)
    close = (np.bitwise_count(bits[left] ^ bits[right]) <= most) & (left != right)
    return bits[left[close]], bits[right[close]]


def _link_large(homes: np.ndarray, members: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever the close pairs of a home and a member connect,
    at most two for each member."""
    label = np.arange(len(homes))
    a, b = [], []
    for member in members:
        near = np.flatnonzero(np.bitwise_count(homes ^ member) <= most)
        if len(near):
            labels, at = np.unique(label[near], return_index=True)
            for k in at:
                if homes[near[k]] != member:
                    a.append(int(member))
                    b.append(int(homes[near[k]]))
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    return a, b


def close_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between distinct ``bits`` of ``prints`` at most ``most`` bits
    apart: not all pairs, but enough to connect everything they connect."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1 << 13):
                bits = batch.column("bits").slice(at, 1 << 13).to_numpy(zero_copy_only=False)
                row, key, visits = anchors_of(bits.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key << 1 | visits), pa.array(bits[row])], names=["place", "bits"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(group, visits, bits):
            size = np.diff(np.append(first := np.flatnonzero(np.diff(group, prepend=group[0] - 1)), len(group)))
            small = np.repeat(size, size) <= SMALL_GROUP
            a, b = _link_small(group[small], visits[small], bits[small], most) if small.any() else (bits[:0], bits[:0])
            found = [np.stack([a, b])]
            for at, n in zip(first[size > SMALL_GROUP], size[size > SMALL_GROUP]):
                own, away = bits[at : at + n], visits[at : at + n]
                if not away.all():
                    found.append(np.array(_link_large(own[~away], own, most), dtype=np.uint64).reshape(2, -1))
            both = np.concatenate(found, axis=1)
            both = np.unique(np.stack([both.min(0), both.max(0)]), axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

        kept = [np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.uint64)]
        for batch in batches:
            place = batch.column("place").to_numpy()
            new = [batch.column("anchor").to_numpy(), (place & 1).astype(bool), batch.column("bits").to_numpy().view(np.uint64)]
            kept = [np.concatenate(x) for x in zip(kept, new)]
            if not len(kept[0]):
                continue
            # The last anchor's rows may go on in the next batch. Of a long run only
            # the fingerprints at home, which come first, are kept for the rows to come.
            last = int(np.searchsorted(kept[0] != kept[0][-1], False)) if kept[0][0] != kept[0][-1] else 0
            if len(kept[0]) - last > 1 << 18:
                yield pairs(*kept)
                stay = np.arange(len(kept[0])) >= last
                stay &= ~kept[1]
            else:
                if last:
                    yield pairs(*(x[:last] for x in kept))
                stay = np.arange(len(kept[0])) >= last
            kept = [x[stay] for x in kept]
        if len(kept[0]):
            yield pairs(*kept)

    places = prints.select("bits").distinct().mapInArrow(spread, "place long, bits long")
    anchor = F.shiftright("place", 1)
    # An anchor with very many fingerprints at home is served by several tasks: each
    # takes a part of those at home, and all others, at home or not, visit it.
    busy = (
        places.where(F.col("place").bitwiseAND(1) == 0)
        .groupBy(anchor.alias("anchor"))
        .count()
        .where(F.col("count") > HOMES_PER_TASK)
        .select("anchor", F.ceil(F.col("count") / HOMES_PER_TASK).cast("int").alias("parts"))
    )
    own_part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    dealt = (
        places.withColumn("anchor", anchor)
        .join(busy, "anchor", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("anchor", "place", "bits", own_part.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .withColumn("place", F.when(F.col("part") == F.col("own"), F.col("place")).otherwise(F.col("place").bitwiseOR(F.lit(1))))
    )
    return (
        dealt.select(((F.col("anchor") * 4099) + F.col("part")).alias("anchor"), "place", "bits")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "place")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``most`` bits apart.

    Returns a row per row of ``docs`` with doc_id, text_key, ``bits``, and
    ``group_bits``, the same for all rows of a group. Rows with equal text share
    a fingerprint and so a group; null and empty texts have fingerprint 0 and
    are linked like others; null doc_ids are kept; an empty table gives no rows.
    """
    if not 0 <= most <= LARGEST_DISTANCE:
        raise ValueError(f"the anchors cover distances of 0 to {LARGEST_DISTANCE} bits")
    prints = cut_lineage(fingerprints(docs, shingle))
    groups = connected_components(close_links(prints, most), [], "a", "b")
    groups = groups.select(F.col("node").alias("bits"), F.col("component").alias("group_bits"))
    # One fingerprint may stand for very many copies.
    distinct = prints.groupBy("bits").agg(F.count(F.lit(1)).alias("n")).join(groups, "bits", "left")
    distinct = cut_lineage(distinct.withColumn("group_bits", F.coalesce("group_bits", "bits")))
    return join_heavy(prints, distinct, "bits").select("doc_id", "text_key", "bits", "group_bits")


def component_ids(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """Per row: doc_id, fingerprint as 16 hexadecimal digits, and component_id,
    the smallest doc_id of its group (null where the group has none)."""
    rows = cut_lineage(near_duplicates(docs, shingle, most))
    least = rows.groupBy("group_bits").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    return join_heavy(rows, cut_lineage(least), "group_bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest doc_id, then text key.

    All columns are kept. Of rows equal in doc_id and text, one stays; a row
    without a doc_id stays only if no row of its group has one.
    """
    keys = ["doc_id", "text_key"]
    rows = near_duplicates(docs, shingle, most).groupBy("group_bits", *keys).agg(F.count(F.lit(1)).alias("rows"))
    rows = cut_lineage(rows)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col("text_key").isNull(), "text_key")
    first = rows.groupBy("group_bits").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("members"))
    placed = join_heavy(rows, cut_lineage(first), "group_bits", "members").withColumn("is_first", order.eqNullSafe(F.col("first")))
    others = placed.where("NOT is_first").select(*keys)
    again = placed.where("rows > 1 AND is_first")

    def picked(side: DataFrame) -> Column:
        text_key = F.when(docs["text"].isNotNull(), F.xxhash64(docs["text"]))
        return docs["doc_id"].eqNullSafe(side["_id"]) & text_key.eqNullSafe(side["_key"])

    names = [F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")]
    repeated, n = counted_side(again.select(*names))
    left_out, _ = counted_side(others.unionByName(again.select(*keys)).select(*names))
    kept = docs.join(left_out, picked(left_out), "left_anti")
    if n:
        kept = kept.unionByName(docs.join(repeated, picked(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept
