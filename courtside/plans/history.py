"""Every version of the fact's rows, with the time each was valid.

A landed report is its game's state until the next one lands. The fact as it stood at
any time can be read back from the versions that were valid then, so figures published
earlier can be reproduced and explained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import kickoff_local
from courtside.operators.latest import GAME, flat_report_fields, greatest_per_key, latest_as_games
from courtside.operators.reshape import FACT_SQL_COLUMNS, games_sql, sides_sql, unpivot_sides, with_outcome
from courtside.schemas import FACT_COLUMNS

VERSION = ["competition", "season", "gamecode", "venue"]


def fact_history(reports: DataFrame) -> DataFrame:
    """One row per version: competition, the fact's columns, valid_from and valid_to
    (null for rows still valid).

    While successive reports of a game give the same row for a venue, it is one version.
    A row that vanishes, as its score or date is withdrawn, and returns has two.
    """
    flat = flat_report_fields(reports)
    keys = [c.lower() if c != "competition" else c for c in GAME] + ["pulled_at"]
    # Rows that landed at the same time are copies: one stays, whatever their number.
    rest = F.struct(*[c for c in flat.columns if c not in keys])
    states = greatest_per_key(flat, keys, rest).select(*keys, "_best.*")
    games = latest_as_games(states.withColumn("valid_from", F.col("pulled_at")))
    sides = with_outcome(unpivot_sides(games, ["competition", "valid_from"])).withColumn("game_date", kickoff_local("game_date"))
    held = F.when(F.col("pts").isNotNull() & F.col("game_date").isNotNull(), F.struct(*FACT_COLUMNS))
    in_turn = Window.partitionBy(*VERSION).orderBy("valid_from")
    rows = sides.select(*VERSION, "valid_from", held.alias("row"))
    changes = rows.withColumn("before", F.lag("row").over(in_turn)).where(~F.col("row").eqNullSafe(F.col("before")))
    versions = changes.withColumn("valid_to", F.lead("valid_from").over(in_turn)).where(F.col("row").isNotNull())
    return versions.select("competition", *[F.col("row")[c].alias(c) for c in FACT_COLUMNS], "valid_from", "valid_to")


FACT_HISTORY_SQL = f"""
WITH reports AS (SELECT DISTINCT ON (competition, Season, Gamecode, pulled_at) * FROM game_reports),
games AS ({games_sql("reports", flat=False, keep="competition, pulled_at")}),
sides AS ({sides_sql("games", keep="competition, pulled_at")}),
states AS (
  SELECT competition, pulled_at, season, gamecode, venue,
         CASE WHEN pts IS NOT NULL AND try_strptime(game_date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              THEN {{{FACT_SQL_COLUMNS}}} END AS held
  FROM sides),
changes AS (
  SELECT * FROM states
  QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY competition, season, gamecode, venue ORDER BY pulled_at)),
versions AS (
  SELECT *, lead(pulled_at) OVER (PARTITION BY competition, season, gamecode, venue ORDER BY pulled_at) AS valid_to FROM changes)
SELECT competition, unnest(held), pulled_at AS valid_from, valid_to FROM versions WHERE held IS NOT NULL
"""
