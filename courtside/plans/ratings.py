"""Schedule components and opponent-adjusted ratings per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.graph import connected_components, least_squares_ratings


def schedule_components(fact: DataFrame) -> DataFrame:
    """Per season, clubs grouped into components linked by games (rows with
    both codes). Ratings are only comparable within a component."""
    pairs = (
        fact.where(F.col("team_code").isNotNull() & F.col("opp_code").isNotNull())
        .select("season", "team_code", "opp_code")
        .distinct()
    )
    comps = connected_components(pairs, ["season"], "team_code", "opp_code")
    return comps.select(
        "season", F.col("node").alias("team_code"), "component", F.col("component_size").cast("long")
    )


def team_ratings_least_squares(fact: DataFrame) -> DataFrame:
    """Per season, the point margin each club is worth against an average club
    of its component, by least squares over game margins."""
    return least_squares_ratings(fact)


def rating_vs_record(fact: DataFrame) -> DataFrame:
    """Per club-season: least-squares rating beside the win rate it predicts.

    A line win_rate = intercept + slope * rating is fitted per season over
    clubs with both; ``luck`` is the actual rate minus the fitted one, so a
    large positive value marks a record better than the club's point margins
    against its schedule support. The fit is a grouped aggregate per season,
    joined back on season (one row per season).
    """
    ratings = least_squares_ratings(fact)
    rates = fact.where(F.col("team_code").isNotNull()).groupBy("team_code", "season").agg(
        (F.sum("win") / F.count(F.lit(1))).alias("win_rate")
    )
    joined = ratings.join(rates, ["season", "team_code"], "inner")
    fit = joined.groupBy("season").agg(
        F.regr_slope("win_rate", "rating").alias("slope"),
        F.regr_intercept("win_rate", "rating").alias("intercept"),
    )
    expected = F.col("intercept") + F.col("slope") * F.col("rating")
    return joined.join(fit, "season").select(
        "season",
        "team_code",
        "rating",
        "win_rate",
        expected.alias("expected_win_rate"),
        (F.col("win_rate") - expected).alias("luck"),
    )


SCHEDULE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT season, team_code AS a, opp_code AS b FROM team_games
  WHERE team_code IS NOT NULL AND opp_code IS NOT NULL
  UNION
  SELECT DISTINCT season, opp_code, team_code FROM team_games
  WHERE team_code IS NOT NULL AND opp_code IS NOT NULL),
reach(season, node, other) AS (
  SELECT DISTINCT season, a, a FROM e
  UNION
  SELECT r.season, r.node, e.b FROM reach r JOIN e ON e.season = r.season AND e.a = r.other),
comp AS (SELECT season, node, MIN(other) AS component FROM reach GROUP BY season, node)
SELECT season, node AS team_code, component,
       COUNT(*) OVER (PARTITION BY season, component) AS component_size
FROM comp
"""
