"""Competition ranks without sorting a whole partition in one task.

A rank "1 plus the number of rows of the group with a strictly better value"
depends only on how many rows hold each value. So instead of a window over
all rows of a group (a season can hold millions of team rows, and a few
groups would each land in one task), the rows are first counted per
(group, value) with a hash aggregate, the small histogram is ranked with a
running sum, and the rank is joined back on (group, value). The histogram is
bounded by the number of distinct values, not by the number of rows; Spark's
adaptive execution broadcasts it when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Histogram of ``value`` per group with the competition rank of each value.

    Rank is 1 plus the number of rows of the group with a strictly better
    non-null value (greater when ``descending``). A NULL value ranks after all
    non-null values: 1 plus their number. Returns groups, value, ``rank_col``.
    """
    groups = list(groups)
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    better = F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_rows"))).over(before), F.lit(0))
    return hist.select(*groups, value, (better + 1).cast("long").alias(rank_col))


def with_rank(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """``df`` with the competition rank of ``value`` within ``groups`` added."""
    keys = list(groups) + [value]
    ranks = value_ranks(df, groups, value, descending, rank_col)
    ranks = ranks.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)], rank_col)
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{i}")) for i, k in enumerate(keys)]
    joined = df.join(ranks, cond, "inner")
    return joined.select(*df.columns, rank_col)
