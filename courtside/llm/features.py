"""Number features of texts, computed for many texts at once from their bytes.

A column of texts becomes one run of bytes, A-Z lower-cased, with line ends
after each text, so array operations do the work and Python never loops over
words or characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(97, 123), *range(128, 256)]] = True  # a-z and every byte of longer characters

SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True

# All but letters and digits.
MARKS = ~LETTERS
MARKS[48:58] = False

# Line ends after each text: as many as the longest gram, so none joins two texts' letters.
GAP = 8

# Cells of a summed table that travel in one row.
CELLS_PER_ROW = 1024


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one run of bytes, and the offset where each begins, plus the
    run's length. A null text counts as empty."""
    end, none = pa.scalar("\n" * GAP, texts.type), pa.scalar("", texts.type)
    lines = pc.binary_join_element_wise(pc.ascii_lower(texts), none, end, null_handling="replace")
    _, offsets, data = lines.buffers()
    width = np.int64 if pa.types.is_large_string(lines.type) else np.int32
    at = np.frombuffer(offsets, dtype=width)[lines.offset : lines.offset + len(lines) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def gram_buckets(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A bucket of 2**bits for the ``n`` bytes (3 to 8) from each position on."""
    padded = np.concatenate([data, np.zeros(n, np.uint8)])
    value = np.zeros(len(data), dtype=np.uint64)
    for k in range(n):
        value |= padded[k : k + len(data)].astype(np.uint64) << np.uint64(8 * k)
    value *= np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - bits)).astype(np.int64)


def word_hashes(
    data: np.ndarray, apart: np.ndarray = SPACES, split: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (a run without bytes of ``apart``) and its offset.
    With ``split``, runs of its bytes and of all others are words of their own.

    Tabulation hashing: the sum of random numbers chosen by each byte and its
    place in the word; places repeat after 64 bytes, with the run's number mixed in.
    """
    inside = ~apart[data]
    begins = ~np.concatenate([[False], inside[:-1]])
    if split is not None:
        begins[1:] |= split[data[1:]] != split[data[:-1]]
    starts = np.flatnonzero(inside & begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    random = np.random.default_rng(1).integers(0, 1 << 63, (64, 256), dtype=np.uint64).ravel()
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    place = at - np.repeat(starts, np.diff(np.append(first, len(at))))
    mixed = random[(place & 63) << 8 | data[at]] * (2 * (place >> 6) + 1).astype(np.uint64)
    return np.add.reduceat(mixed, first), starts


def summed_table(
    rows: DataFrame, cells: int, add: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """The sum over all tasks of a table of ``cells`` numbers.

    Each task adds its batches to a table of its own with ``add``; the tables are
    summed part by part in a second stage. The result comes to the driver: it
    has ``cells`` numbers whatever the size of ``rows``.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(-(-cells // CELLS_PER_ROW) * CELLS_PER_ROW)
        for batch in batches:
            add(table[:cells], batch)
        yield from emit({k: part for k, part in enumerate(table.reshape(-1, CELLS_PER_ROW)) if part.any()})

    def emit(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        values = [p.astype("<f8").tobytes() for p in parts.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array(values, pa.binary())], names=["part", "numbers"]
        )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                numbers = np.frombuffer(data.as_py(), dtype="<f8")
                sums[part] = sums[part] + numbers if part in sums else numbers
        yield from emit(sums)

    schema = "part int, numbers binary"
    made = rows.mapInArrow(fill, schema).repartition("part").mapInArrow(total, schema).collect()
    table = np.zeros((-(-cells // CELLS_PER_ROW), CELLS_PER_ROW))
    for row in made:
        table[row["part"]] = np.frombuffer(row["numbers"], dtype="<f8")
    return table.ravel()[:cells]
