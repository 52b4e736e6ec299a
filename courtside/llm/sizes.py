"""Broadcasts behind a check of the size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.sources.storage import cut_lineage

# Rows that every executor may hold (short ones: tens of bytes each).
MOST_ROWS = 1_000_000


def counted_side(rows: DataFrame, most: int = MOST_ROWS) -> tuple[DataFrame, int]:
    """``rows``, computed once, for the small side of a join, and their number.

    Up to ``most`` rows are broadcast; with more the join shuffles both sides.
    """
    rows = cut_lineage(rows)
    n = rows.count()
    return (F.broadcast(rows) if n <= most else rows), n
