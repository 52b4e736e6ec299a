"""Team and season dimensions built from the fact, and the load summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import season_label


def team_aliases(fact: DataFrame) -> DataFrame:
    """Every distinct (team_code, team) pair, as (team_code, team_name).

    Names compare exactly; a NULL in either column is a value of its own.
    This is the alias table: a renamed club has one row per name.
    """
    return fact.select("team_code", F.col("team").alias("team_name")).distinct()


def team_dimension(fact: DataFrame) -> DataFrame:
    """One row per club code, named by its greatest display name in binary order.

    The greatest name, not the latest, so the result does not depend on row
    order. Totals distinct pairs first so the string maximum runs on few rows. Their
    count is used because Spark drops a mere ``distinct`` below a maximum, and then
    sorts every row.
    """
    names = fact.groupBy("team_code", "team").agg(F.count(F.lit(1)).alias("n"))
    return names.groupBy("team_code").agg(F.max(F.when(F.col("n") > 0, F.col("team"))).alias("team_name"))


def season_dimension(fact: DataFrame) -> DataFrame:
    """One row per non-null season with its label (2023 gives '2023-24')."""
    seasons = fact.select("season").where(F.col("season").isNotNull()).distinct()
    return seasons.select("season", season_label("season").alias("season_label"))


def load_summary(fact: DataFrame, rows: str | None = None) -> DataFrame:
    """One row: fact rows, distinct (team_code, team) pairs and distinct seasons.
    If ``fact`` is counted already, column ``rows`` says how many rows each row stands for.

    A NULL counts as a value in the pair and season counts. One pass over the
    fact: rows are first reduced per (team_code, team, season), then counted.
    """
    per_key = fact.groupBy("team_code", "team", "season").agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("n"))
    # A struct is never NULL itself, so distinct structs count NULL fields as values.
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count_distinct(F.struct("team_code", "team")).cast("long").alias("team_rows"),
        F.count_distinct(F.struct("season")).cast("long").alias("season_rows"),
    )


TEAM_ALIASES_SQL = "SELECT DISTINCT team_code, team AS team_name FROM team_games"

TEAM_DIMENSION_SQL = "SELECT team_code, MAX(team) AS team_name FROM team_games GROUP BY team_code"

SEASON_DIMENSION_SQL = """
SELECT DISTINCT season, CAST(season AS VARCHAR) || '-' || lpad(CAST((season + 1) % 100 AS VARCHAR), 2, '0') AS season_label
FROM team_games WHERE season IS NOT NULL
"""

LOAD_SUMMARY_SQL = """
SELECT COUNT(*) AS fact_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT team_code, team FROM team_games)) AS team_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT season FROM team_games)) AS season_rows
FROM team_games
"""
