"""Running sums and previous-row values along an ordered sequence, split
across tasks.

A window partitioned by a group key processes each group in one task. When
one group may be very large, rows are instead range-partitioned on (group,
order): the sampled range bounds cut a large group into several chunks, each
a separate task. Each chunk computes its own running sums; a small table of
chunk totals, summed over the earlier chunks of the same group, is added
back, and the last row of the previous chunk supplies the previous-row value
for a chunk's first row. The result equals the single-window computation.
The chunked rows are checkpointed once, which costs one write of the input
and keeps every chunk id stable across retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.storage import cut_lineage


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_j_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_j_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_j_{k}" for k in keys])


def split_running(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column],
    previous: dict[str, str] | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Add running sums and previous-row values within ``groups`` in ``order``.

    ``sums`` maps output names to value expressions summed from the first row
    of the group through the current one (NULL values are skipped; NULL
    while all are NULL). ``previous`` maps output names to a column whose
    value on the previous row of the group is wanted (NULL on the first).
    ``order`` must be a total order within a group (include tie-breakers).
    ``chunks`` is the number of range partitions (the session's shuffle
    partitions by default).
    """
    groups = list(groups)
    previous = previous or {}
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    values = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    chunked = values.repartitionByRange(n, *group_order, *order).withColumn("_chunk", F.spark_partition_id())
    # The chunk of a row comes from sampled range bounds; checkpoint it once so
    # the chunk totals and the rows below see the same assignment.
    chunked = cut_lineage(chunked)

    in_chunk = Window.partitionBy(*groups, "_chunk").orderBy(*order)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.select(
        "*",
        *[F.sum(f"_v_{name}").over(running).alias(f"_l_{name}") for name in sums],
        *[F.lag(col).over(in_chunk).alias(f"_p_{name}") for name, col in previous.items()],
        F.row_number().over(in_chunk).alias("_row"),
    )

    totals = local.groupBy(*groups, "_chunk").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums],
        *[F.max_by(F.col(col), F.col("_row")).alias(f"_e_{name}") for name, col in previous.items()],
    )
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy("_chunk")
    carry = totals.select(
        *groups,
        "_chunk",
        *[F.sum(f"_t_{name}").over(earlier).alias(f"_c_{name}") for name in sums],
        *[F.lag(f"_e_{name}").over(before).alias(f"_q_{name}") for name in previous],
    )
    joined = _null_safe_join(local, carry, groups + ["_chunk"])

    def add_carry(name: str) -> Column:
        local_sum, carried = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        return F.when(local_sum.isNull(), carried).when(carried.isNull(), local_sum).otherwise(local_sum + carried)

    out = joined.select(
        *df.columns,
        *[add_carry(name).alias(name) for name in sums],
        *[
            F.when(F.col("_row") == 1, F.col(f"_q_{name}")).otherwise(F.col(f"_p_{name}")).alias(name)
            for name in previous
        ],
    )
    return out



def split_trailing(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: Column,
    n: int,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``_trail_sum`` and ``_trail_rows``: the sum of ``value`` and the row
    count over each row and up to ``n - 1`` rows before it in its group,
    with a large group split across tasks.

    Every chunk of a group holds at least one of its rows, so the ``n - 1``
    rows before a chunk lie within the ``n - 1`` chunks before it: each chunk
    passes on its last ``n - 1`` values, and a chunk's first rows complete
    their window from those, newest first.
    """
    groups = list(groups)
    size = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    with_value = df.select("*", value.cast("long").alias("_val"))
    chunked = cut_lineage(
        with_value.repartitionByRange(size, *group_order, *order).withColumn("_chunk", F.spark_partition_id())
    )
    in_chunk = Window.partitionBy(*groups, "_chunk").orderBy(*order)
    trailing = in_chunk.rowsBetween(1 - n, Window.currentRow)
    local = chunked.select(
        "*",
        F.sum("_val").over(trailing).alias("_l_sum"),
        F.count(F.lit(1)).over(trailing).alias("_l_rows"),
        F.row_number().over(in_chunk).alias("_row"),
    )
    # Last n - 1 values of each chunk, oldest first.
    newest = Window.partitionBy(*groups, "_chunk").orderBy(F.col("_row").desc())
    tails = (
        local.select(*groups, "_chunk", "_row", "_val", F.row_number().over(newest).alias("_back"))
        .where(F.col("_back") < n)
        .groupBy(*groups, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct("_row", "_val"))).alias("_tail"))
        .select(*groups, "_chunk", F.transform("_tail", lambda t: t["_val"]).alias("_tail"))
    )
    previous_chunks = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(1 - n, -1)
    carry = tails.select(
        *groups,
        "_chunk",
        F.flatten(F.collect_list("_tail").over(previous_chunks)).alias("_carry"),
    ).select(
        *groups,
        "_chunk",
        F.slice("_carry", F.greatest(F.size("_carry") - (n - 1) + 1, F.lit(1)), n - 1).alias("_carry"),
    )
    joined = _null_safe_join(local, carry, groups + ["_chunk"])
    # Rows at local position i < n take the last n - i carried values.
    need = F.greatest(F.lit(n) - F.col("_row"), F.lit(0))
    carried = F.coalesce(F.col("_carry"), F.array().cast("array<bigint>"))
    take = F.least(need, F.size(carried))
    extra = F.slice(carried, F.size(carried) - take + 1, take)
    extra_sum = F.aggregate(extra, F.lit(0).cast("long"), lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("long")))
    return joined.select(
        *df.columns,
        F.when(take > 0, F.coalesce(F.col("_l_sum"), F.lit(0)) + extra_sum).otherwise(F.col("_l_sum")).alias(
            "_trail_sum"
        ),
        (F.col("_l_rows") + take).alias("_trail_rows"),
    )


def split_runs(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    label: str,
    chunks: int | None = None,
) -> DataFrame:
    """Runs of equal ``value`` per group in ``order``, with large groups split
    across tasks. One row per group: rows, longest run of ``value == 1``,
    longest run of other values, and the final run's value, length and
    ``label`` (of the group's last row).

    Each chunk is summarised by its first run, last run and longest runs;
    the summaries of a group, one per chunk it spans (so at most one per
    partition), are merged in chunk order, joining a chunk's first run to the
    previous chunk's last run when their values match.
    """
    groups = list(groups)
    size = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    chunked = cut_lineage(
        df.select(*groups, *[c for c in df.columns if c not in groups])
        .repartitionByRange(size, *group_order, *order)
        .withColumn("_chunk", F.spark_partition_id())
    )
    in_chunk = Window.partitionBy(*groups, "_chunk").orderBy(*order)
    changed = F.when(F.lag(value).over(in_chunk).eqNullSafe(F.col(value)), 0).otherwise(1)
    marked = chunked.select(
        *groups, "_chunk", value, label, changed.alias("_new"), F.row_number().over(in_chunk).alias("_pos")
    )
    by_pos = Window.partitionBy(*groups, "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        marked.select(*groups, "_chunk", value, label, "_pos", F.sum("_new").over(by_pos).alias("_run"))
        .groupBy(*groups, "_chunk", "_run")
        .agg(
            F.first(value).alias("v"),
            F.count(F.lit(1)).alias("n"),
            F.max_by(label, "_pos").alias("last_label"),
        )
    )
    win = F.col("v") == 1
    summary = runs.groupBy(*groups, "_chunk").agg(
        F.sum("n").alias("rows"),
        F.min_by(F.struct("v", "n"), "_run").alias("head"),
        F.max_by(F.struct("v", "n", "last_label"), "_run").alias("tail"),
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.max(F.when(win, F.col("n"))), F.lit(0)).alias("best_w"),
        F.coalesce(F.max(F.when(~win | F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("best_l"),
    )
    parts = summary.groupBy(*groups).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "_chunk",
                    "rows",
                    "runs",
                    "best_w",
                    "best_l",
                    F.col("head.v").alias("hv"),
                    F.col("head.n").alias("hn"),
                    F.col("tail.v").alias("tv"),
                    F.col("tail.n").alias("tn"),
                    F.col("tail.last_label").alias("tl"),
                )
            )
        ).alias("_parts")
    )
    start = F.struct(
        F.lit(0).cast("long").alias("rows"),
        F.lit(0).cast("long").alias("best_w"),
        F.lit(0).cast("long").alias("best_l"),
        F.lit(None).cast("int").alias("tv"),
        F.lit(0).cast("long").alias("tn"),
        F.lit(None).cast(df.schema[label].dataType).alias("tl"),
    )

    def merge(acc, p):
        joins = (acc["rows"] > 0) & acc["tv"].eqNullSafe(p["hv"])
        joined_len = acc["tn"] + p["hn"]
        is_win = p["hv"] == 1
        tail_len = F.when(joins & (p["runs"] == 1), joined_len).otherwise(p["tn"].cast("long"))
        return F.struct(
            (acc["rows"] + p["rows"]).alias("rows"),
            F.greatest(acc["best_w"], p["best_w"], F.when(joins & is_win, joined_len).otherwise(0)).alias("best_w"),
            F.greatest(acc["best_l"], p["best_l"], F.when(joins & ~is_win, joined_len).otherwise(0)).alias("best_l"),
            p["tv"].alias("tv"),
            tail_len.alias("tn"),
            p["tl"].alias("tl"),
        )

    total = F.aggregate("_parts", start, merge)
    return parts.select(
        *groups,
        total["rows"].alias("rows"),
        total["best_w"].alias("longest_win"),
        total["best_l"].alias("longest_other"),
        total["tv"].alias("final_value"),
        total["tn"].alias("final_length"),
        total["tl"].alias("final_label"),
    )
