"""How a running season may end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.latest import latest_report_per_game
from courtside.operators.replay import REPLAYS, first_chances
from courtside.sources.storage import cut_lineage

CLUB = ["competition", "team_code"]


def open_and_played(reports: DataFrame, season: int) -> DataFrame:
    """The season's games as last reported: competition, gamecode, home, away, and
    home_win, null for a game still to be played. Games without both clubs, or with
    one score alone, are left out."""
    games = latest_report_per_game(reports.where(F.col("Season") == season))
    scores = [F.col("home_score"), F.col("away_score")]
    known = F.col("home_code").isNotNull() & F.col("away_code").isNotNull() & (scores[0].isNull() == scores[1].isNull())
    away_win = scores[1] > scores[0]
    return games.where(known).select(
        "competition",
        "gamecode",
        F.col("home_code").alias("home"),
        F.col("away_code").alias("away"),
        (scores[0] > scores[1]).alias("home_win"),
        away_win.alias("away_win"),
    )


def season_forecast(reports: DataFrame, season: int = 2024, replays: int = REPLAYS) -> DataFrame:
    """Every club's wins so far, open games, expected final wins and chance of
    finishing first in its competition (equal leaders share it).

    In an open game the home club's chance to win is the mean of how often it wins at
    home and how often the away club doesn't win away, each counted with one more win
    and one more loss than played, so that a few games don't decide.
    """
    games = cut_lineage(open_and_played(reports, season))
    side = lambda club, venue: F.struct(F.col(club).alias("team_code"), F.lit(venue).alias("venue"), F.col(f"{venue}_win").alias("win"))
    sides = games.select("competition", F.inline(F.array(side("home", "home"), side("away", "away"))))

    def rate(venue: str):
        """Share of games won at a venue, with a win and a loss added."""
        own = F.col("venue") == venue
        return (F.count_if(own & F.col("win")) + 1) / (F.count_if(own & F.col("win").isNotNull()) + 2)

    clubs = sides.groupBy(*CLUB).agg(
        F.count_if("win").alias("wins"),
        F.count_if(F.col("win").isNull()).alias("games_left"),
        rate("home").alias("at_home"),
        rate("away").alias("away_from_home"),
    )
    clubs = cut_lineage(clubs)
    host = clubs.select("competition", F.col("team_code").alias("home"), "at_home")
    guest = clubs.select("competition", F.col("team_code").alias("away"), "away_from_home")
    still_open = (
        games.where("home_win IS NULL")
        .join(host, ["competition", "home"])
        .join(guest, ["competition", "away"])
        .select("competition", "gamecode", "home", "away", ((F.col("at_home") + 1 - F.col("away_from_home")) / 2).alias("chance"))
    )
    still_open = cut_lineage(still_open)
    hopes = still_open.select(
        "competition",
        F.inline(
            F.array(
                F.struct(F.col("home").alias("team_code"), F.col("chance").alias("more")),
                F.struct(F.col("away").alias("team_code"), (1 - F.col("chance")).alias("more")),
            )
        ),
    )
    hopes = hopes.groupBy(*CLUB).agg(F.sum("more").alias("more"))
    chances = first_chances(
        clubs.select(F.col("competition").alias("league"), F.col("team_code").alias("club"), "wins"),
        still_open.select(F.col("competition").alias("league"), F.col("gamecode").alias("game"), "home", "away", "chance"),
        replays,
    ).toDF(*CLUB, "first_chance")
    return (
        clubs.join(hopes, CLUB, "left")
        .join(chances, CLUB)
        .select(*CLUB, "wins", "games_left", (F.col("wins") + F.coalesce("more", F.lit(0.0))).alias("expected_wins"), "first_chance")
    )


# All columns of the forecast but the chance of finishing first, for DuckDB.
EXPECTED_WINS_SQL = """
WITH ranked AS (
  SELECT competition, Gamecode AS game, local.club.code AS home, road.club.code AS away,
         CASE WHEN isnan(local.score) THEN NULL ELSE local.score END AS hs,
         CASE WHEN isnan(road.score) THEN NULL ELSE road.score END AS aws,
         ROW_NUMBER() OVER (PARTITION BY competition, Gamecode ORDER BY pulled_at DESC) AS rn
  FROM game_reports WHERE Season = 2024),
games AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND home IS NOT NULL AND away IS NOT NULL AND (hs IS NULL) = (aws IS NULL)),
host AS (
  SELECT competition, home AS club, (COUNT(*) FILTER (WHERE hs > aws) + 1) / (COUNT(hs) + 2) AS rate
  FROM games GROUP BY ALL),
guest AS (
  SELECT competition, away AS club, (COUNT(*) FILTER (WHERE aws > hs) + 1) / (COUNT(hs) + 2) AS rate
  FROM games GROUP BY ALL),
chances AS (
  SELECT g.*, (host.rate + 1 - guest.rate) / 2 AS chance
  FROM games g
  JOIN host ON host.competition = g.competition AND host.club = g.home
  JOIN guest ON guest.competition = g.competition AND guest.club = g.away),
sides AS (
  SELECT competition, home AS team_code, hs IS NULL AS still_open, coalesce(hs > aws, FALSE) AS won, chance FROM chances
  UNION ALL
  SELECT competition, away, hs IS NULL, coalesce(aws > hs, FALSE), 1 - chance FROM chances)
SELECT competition, team_code, COUNT(*) FILTER (WHERE won) AS wins, COUNT(*) FILTER (WHERE still_open) AS games_left,
       SUM(CASE WHEN won THEN 1.0 WHEN still_open THEN chance ELSE 0.0 END)::DOUBLE AS expected_wins
FROM sides GROUP BY competition, team_code
"""
