"""Ledgers of streaming jobs: each micro-batch adds an entry, readers merge them.

An entry is named by its batch id, so a replayed batch overwrites its own. Once over
``MOST_ENTRIES`` have gathered, reading merges them with the last snapshot into a new
one, named by the last batch in it. It is published only when whole: a stop before that
leaves the old snapshot and all entries after it. Reads therefore touch one snapshot
and few entries, however many batches a job has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtside.sources import snapshots
from courtside.sources.sinks import write_parquet
from courtside.sources.storage import child_names

# Entries that a reader merges by itself.
MOST_ENTRIES = 16

MERGED = "merged"


def add_entry(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Record the rows of a micro-batch, replacing those of an earlier try."""
    write_parquet(rows, f"{folder}/entries/batch={batch_id}")


def read_ledger(spark: SparkSession, folder: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All entries merged.

    ``merge`` reduces rows to fewer of the same columns; merging merged rows with new
    ones must equal merging all at once. Call this only while no batch is running.
    """
    version = snapshots.newest_version(spark, folder)
    held = snapshots.tables_of(spark, folder, version).get(MERGED, {})
    through = max(map(int, held), default=-1)
    batches = (int(n.removeprefix("batch=")) for n in child_names(spark, f"{folder}/entries") if n.startswith("batch="))
    entries = {str(n): f"{folder}/entries/batch={n}" for n in sorted(batches) if n > through}
    if len(entries) > MOST_ENTRIES:
        merged = snapshots.store(merge(snapshots.open_parts(spark, held | entries, schema)), folder, MERGED)
        held, entries = {max(entries, key=int): merged[""]}, {}
        snapshots.publish(spark, folder, {MERGED: held}, version)
    rows = snapshots.open_parts(spark, held | entries, schema)
    return merge(rows) if entries else rows
