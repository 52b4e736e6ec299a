"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_heavy(rows: DataFrame, values: DataFrame, key: str, n: str = "n", most: int = 1000) -> DataFrame:
    """``rows`` joined with the one row of ``values`` for each ``key``, which may be
    very frequent.

    ``values`` says in column ``n`` how many of ``rows`` have each key. Keys that hold
    over a ``most``-th of the rows, of which there can't be more than ``most``, are
    broadcast, so their rows stay where they are; only the rest is shuffled. Both
    sides are read twice and should be stored.
    """
    limit = (values.agg(F.sum(n)).first()[0] or 0) / most
    heavy = F.broadcast(values.where(F.col(n) > limit).drop(n))
    rest = rows.join(heavy.select(key), key, "left_anti").join(values.where(F.col(n) <= limit).drop(n), key)
    return rows.join(heavy, key).unionByName(rest)
