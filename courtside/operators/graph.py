"""Schedule graphs: connected components of clubs linked by games, and
opponent-adjusted ratings solved per component.

Games are first reduced to distinct club pairs per season, so the graph has
one edge per pair that met, however many games they played. Components are
found by min-label propagation with pointer jumping: every club starts
labelled by its own code, and each round takes the least label among itself
and its neighbours, then the label of that label, until no label changes
(about log of the longest shortest path in rounds). Each round is two joins
and a grouped minimum, checkpointed, so the plan does not grow with the rounds
and nothing stays cached.

Ratings need a linear solve per component. The rows of a component are
totalled per ordered club pair (count and margin sum) in Spark, so the solve
sees at most one row per pair, never the games themselves; each component is
solved in one pandas group, sized by its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from courtside.sources.storage import cut_lineage
from courtside.sources.workers import ship_by_value

# The per-component solve runs in Python workers; ship it with the task so
# workers need no installed copy of this package.
ship_by_value(__name__)


def _edges(rows: DataFrame, groups: Sequence[str], a: str, b: str) -> DataFrame:
    pairs = rows.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        *groups, F.col(a).alias("node"), F.col(b).alias("other")
    )
    both = pairs.unionByName(pairs.select(*groups, F.col("other").alias("node"), F.col("node").alias("other")))
    return both.distinct()


def connected_components(rows: DataFrame, groups: Sequence[str], a: str, b: str) -> DataFrame:
    """Components of the graph with an edge (a, b) for every row, per ``groups``.

    Returns groups, ``node``, ``component`` (the least node of its component
    in binary order) and ``component_size``. Rows with a null end are left
    out; without edges the result is empty.
    """
    groups = list(groups)
    edges = cut_lineage(_edges(rows, groups, a, b))
    labels = edges.groupBy(*groups, "node").agg(F.min("other").alias("least"))
    labels = cut_lineage(labels.select(*groups, "node", F.least("node", "least").alias("label")))
    changed = True
    while changed:
        offered = (
            edges.join(labels.withColumnRenamed("node", "other").withColumnRenamed("label", "offer"), groups + ["other"])
            .groupBy(*groups, "node")
            .agg(F.min("offer").alias("offer"))
        )
        hooked = labels.join(offered, groups + ["node"], "left").select(
            *groups,
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.col("label").alias("_old"),
        )
        # Pointer jumping: take the label of one's label. Labels only ever
        # fall to a smaller node of the same component, so this is safe, and it
        # halves long chains each round (about log(diameter) rounds in all).
        parents = labels.select(*groups, F.col("node").alias("label"), F.col("label").alias("_jump"))
        updated = cut_lineage(
            hooked.join(parents, groups + ["label"], "left").select(
                *groups, "node", F.coalesce("_jump", "label").alias("label"), "_old"
            )
        )
        changed = not updated.where(F.col("label") != F.col("_old")).isEmpty()
        labels = updated.drop("_old")
    sizes = labels.groupBy(*groups, "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, groups + ["label"]).select(
        *groups, "node", F.col("label").alias("component"), "component_size"
    )


RATING_SCHEMA = StructType(
    [
        StructField("season", LongType()),
        StructField("team_code", StringType()),
        StructField("rating", DoubleType()),
    ]
)


def _solve_component(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one component from its pair totals.

    Minimises sum over games of (margin - (r[team] - r[opp]))^2. The normal
    equations are L r = b with L the game-count Laplacian, solved by conjugate
    gradients over the list of pairs, so memory follows the pairs. Starting
    from zero keeps the ratings' sum at zero, which makes them unique.
    """
    clubs, ends = np.unique(pdf[["team_code", "opp_code"]].to_numpy(dtype=str).T.ravel(), return_inverse=True)
    t, o = ends.reshape(2, -1)
    n = pdf["n"].to_numpy(dtype=float)
    k = len(clubs)

    def spread(per_pair: np.ndarray) -> np.ndarray:
        return np.bincount(t, per_pair, k) - np.bincount(o, per_pair, k)

    ratings = np.zeros(k)
    left = spread(pdf["margin_sum"].to_numpy(dtype=float))
    step, size = left.copy(), float(left @ left)
    enough = 1e-20 * size
    while size > enough:
        moved = spread(n * (step[t] - step[o]))
        length = size / float(step @ moved)
        ratings += length * step
        left -= length * moved
        size, before = float(left @ left), size
        step = left + size / before * step
    season = int(pdf["season"].iloc[0])
    return pd.DataFrame({"season": season, "team_code": clubs, "rating": ratings - ratings.mean()})


def least_squares_ratings(fact: DataFrame, season: str = "int") -> DataFrame:
    """Per season, ratings r minimising sum of (margin - (r[team] - r[opp]))^2
    over rows with both codes and a margin, summing to 0 in each component,
    with ``games``, the rows of each club as team. One row per club that
    appears as team or opponent. ``season`` is the type of the season column, which
    may hold any whole number that tells groups apart."""
    rows = fact.where(
        F.col("team_code").isNotNull() & F.col("opp_code").isNotNull() & F.col("margin").isNotNull()
    ).select(F.col("season").cast("long").alias("season"), "team_code", "opp_code", "margin")
    # One row per ordered pair that met; used by the components and the solve.
    pairs = cut_lineage(
        rows.groupBy("season", "team_code", "opp_code").agg(
            F.count(F.lit(1)).alias("n"), F.sum("margin").cast("long").alias("margin_sum")
        )
    )
    comps = connected_components(pairs, ["season"], "team_code", "opp_code")
    keyed = pairs.join(
        comps.select("season", F.col("node").alias("team_code"), "component"), ["season", "team_code"]
    )
    solved = keyed.groupBy("season", "component").applyInPandas(_solve_component, schema=RATING_SCHEMA)
    games = rows.groupBy("season", "team_code").agg(F.count(F.lit(1)).alias("games"))
    out = solved.join(games, ["season", "team_code"], "left")
    return out.select(
        F.col("season").cast(season).alias("season"),
        "team_code",
        "rating",
        F.coalesce(F.col("games"), F.lit(0)).cast("long").alias("games"),
    )
