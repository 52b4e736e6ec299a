"""Token ids of documents in compressed files that can be read in parts.

A file holds the ids of consecutive documents as little-endian unsigned 32-bit
integers, cut into frames of equal length. Each frame is compressed on its own
with zstandard and carries a checksum; the frame after them holds the index
(id and number of tokens of each document) as an Arrow stream, and a trailing
seek table in the public zstandard seekable format gives every frame's sizes
and checksum. A reader fetches the table, the index and the frames that its
documents lie in, and nothing else.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from courtside.llm.tokens import WordTokenizer, steps

# Constants of the public zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

FRAME_IDS = 1 << 17


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes ids in frames of ``frame_ids``; ``close`` adds index and seek table."""

    def __init__(self, sink, frame_ids: int = FRAME_IDS):
        self.sink, self.frame_ids = sink, frame_ids
        self.pending: list[np.ndarray] = []
        self.waiting = 0
        self.table: list[tuple[int, int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.sink.write(packed)
        self.table.append((len(packed), len(data), _check(data)))

    def add(self, ids: np.ndarray) -> None:
        self.pending.append(ids.astype("<u4", copy=False))
        self.waiting += len(ids)
        if self.waiting >= self.frame_ids:
            ready = np.concatenate(self.pending)
            full = len(ready) // self.frame_ids * self.frame_ids
            for at in range(0, full, self.frame_ids):
                self._frame(ready[at : at + self.frame_ids].tobytes())
            self.pending, self.waiting = [ready[full:].copy()], len(ready) - full

    def close(self, index: pa.Table) -> None:
        if self.waiting:
            self._frame(np.concatenate(self.pending).tobytes())
        out = io.BytesIO()
        with pa.ipc.new_stream(out, index.schema) as stream:
            stream.write_table(index)
        self._frame(out.getvalue())
        body = b"".join(struct.pack("<III", *entry) for entry in self.table)
        body += struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)


class TokenFile:
    """Random access to one file; ``source`` needs ``seek``, ``read`` and ``tell``."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END) or source.tell()
        source.seek(end - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file, or one cut short")
        source.seek(end - 9 - 12 * frames)
        table = np.frombuffer(source.read(12 * frames), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.sizes, self.checks = table[:, 0], table[:, 2]
        self.at = np.cumsum(self.sizes) - self.sizes
        self.frame_ids = int(table[0, 1]) // 4 if frames > 1 else 1
        self.last: tuple[int, np.ndarray] = (-1, np.empty(0, "<u4"))
        index = pa.ipc.open_stream(self._read(frames - 1)).read_all()
        self.doc_ids = index.column("doc_id")
        self.lengths = index.column("n_tokens").to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _read(self, k: int) -> bytes:
        self.source.seek(int(self.at[k]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.sizes[k])))
        if _check(data) != self.checks[k]:
            raise ValueError(f"frame {k} does not match its checksum")
        return data

    def _frame(self, k: int) -> np.ndarray:
        if self.last[0] != k:
            self.last = (k, np.frombuffer(self._read(k), dtype="<u4"))
        return self.last[1]

    def ids(self, position: int) -> np.ndarray:
        """Ids of the document at ``position`` of the index, from its own frames only."""
        a, n = int(self.starts[position]), int(self.lengths[position])
        parts = []
        while n > 0:
            k, offset = divmod(a, self.frame_ids)
            parts.append(self._frame(k)[offset : offset + n])
            a, n = a + len(parts[-1]), n - len(parts[-1])
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


@dataclass(frozen=True)
class Shard:
    """One written file: its path, documents, ids, and the ids in files before it."""

    path: str
    n_docs: int
    n_tokens: int
    first_token: int


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> list[Shard]:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order.

    Each task writes one file below ``folder``, a location that all executors
    share, under a name of its attempt, and then gives it its final name, so a
    repeated task replaces its own file by an equal one. Null texts count as
    empty, null ids come first, repeated rows are all kept, and an empty table
    gives no file. Returns the files in order (one entry per file).
    """
    location = str(folder).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(location)
        store.create_dir(root, recursive=True)
        name = f"tokens-{task.partitionId():06d}.zst"
        attempt = f"{root}/.{name}.{task.taskAttemptId()}"
        encoder = WordTokenizer(tokenizer_json)
        index: list[pa.Table] = []
        with store.open_output_stream(attempt, compression=None) as sink:
            writer = TokenFileWriter(sink)
            for batch in batches:
                for a, b in steps(batch.column("text")):
                    part = batch.slice(a, b - a)
                    ids, lengths = encoder.encode(part.column("text"), end_id)
                    writer.add(ids)
                    index.append(pa.table({"doc_id": part.column("doc_id"), "n_tokens": lengths}))
            if index:
                writer.close(whole := pa.concat_tables(index).combine_chunks())
        if not index:
            store.delete_file(attempt)
            return
        store.move(attempt, f"{root}/{name}")
        total = int(whole.column("n_tokens").to_numpy().sum())
        yield pa.RecordBatch.from_pydict(
            {"shard": [task.partitionId()], "name": [name], "n_docs": [len(whole)], "n_tokens": [total]}
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    made = ordered.mapInArrow(write, "shard long, name string, n_docs long, n_tokens long").collect()
    shards, before = [], 0
    for row in sorted(made, key=lambda r: r["shard"]):
        shards.append(Shard(f"{location}/{row['name']}", row["n_docs"], row["n_tokens"], before))
        before += row["n_tokens"]
    return shards


def read_token_files(spark: SparkSession, shards: Iterable[Shard]) -> DataFrame:
    """One row per document of the files, read back by one task per file:
    doc_id, start (ids in all documents before it), n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    for at in range(0, len(file.lengths), 10_000):
                        to = min(at + 10_000, len(file.lengths))
                        checks = [zlib.crc32(file.ids(k)) for k in range(at, to)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.concat_arrays(file.doc_ids.slice(at, to - at).chunks).cast(pa.int64()),
                                pa.array(file.starts[at:to] + row["first_token"]),
                                pa.array(file.lengths[at:to]),
                                pa.array(checks, pa.int64()),
                            ],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    rows = [(s.path, s.first_token) for s in shards]
    files = spark.createDataFrame(rows, "path string, first_token long").repartition(max(1, len(rows)))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
