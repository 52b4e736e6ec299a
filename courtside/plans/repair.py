"""Turn a loaded star into one that its keys and its grain accept.

The repair changes only what breaks a rule: repeated rows count once, games without
exactly one home and one away row are set aside, and the dimensions are completed from
the rows that stay. Repairing a repaired star changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.dims import season_dimension, team_dimension

GAME = ["season", "gamecode"]


def sides_by_completeness(fact: DataFrame) -> DataFrame:
    """The distinct rows of ``fact`` with a ``reason``: null where the game has exactly
    one home and one away row, else ``incomplete_game``."""
    rows = fact.distinct()
    venues = rows.groupBy(*GAME).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("venue") == "home").alias("home"), F.count_if(F.col("venue") == "away").alias("away")
    )
    whole = venues.where("n = 2 AND home = 1 AND away = 1").select(*GAME, F.lit(True).alias("whole"))
    return rows.join(whole, GAME, "left").select(*fact.columns, F.when(F.col("whole").isNull(), "incomplete_game").alias("reason"))


def complete_team_dimension(dim_team: DataFrame, fact: DataFrame) -> DataFrame:
    """One row for each club code of ``dim_team`` or ``fact``, named by the greatest name
    in binary order that either gives it. A null code has no row."""
    names = dim_team.select("team_code", F.col("team_name").alias("team")).unionByName(fact.select("team_code", "team"))
    return team_dimension(names.where(F.col("team_code").isNotNull()))


def complete_season_dimension(dim_season: DataFrame, fact: DataFrame) -> DataFrame:
    """One row for each season of ``dim_season`` or ``fact``, labelled like 2023-24."""
    return season_dimension(dim_season.select("season").unionByName(fact.select("season")))


# The repaired fact, for DuckDB.
REPAIRED_FACT_SQL = """
WITH rows AS (SELECT DISTINCT * FROM team_games),
whole AS (
  SELECT season, gamecode FROM rows GROUP BY season, gamecode
  HAVING COUNT(*) = 2 AND COUNT(*) FILTER (WHERE venue = 'home') = 1 AND COUNT(*) FILTER (WHERE venue = 'away') = 1)
SELECT rows.* FROM rows JOIN whole USING (season, gamecode)
"""
