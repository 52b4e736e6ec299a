"""What was known before and around each game: training rows for models of game
results, and form set against the strength of the opponents met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import pct
from courtside.operators.graph import least_squares_ratings
from courtside.operators.scan import split_trailing
from courtside.plans.sequences import TEAM_SEASON, by_date
from courtside.sources.storage import cut_lineage

# Latest games that make up a club's form.
FORM_GAMES = 5


def _season_past(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """For each season, club and time in ``rows`` or ``asked``: the club's games of
    that season at earlier times. Rows are totalled by time first, so a window
    holds the times of one club-season."""
    played = rows.select("season", "team_code", "game_date", F.lit(1).alias("g"), "win", "margin")
    times = (
        played.unionByName(asked.select("*", F.lit(0).alias("g"), F.lit(0).alias("win"), F.lit(None).cast("int").alias("margin")))
        .groupBy("season", "team_code", "game_date")
        .agg(F.sum("g").alias("g"), F.sum("win").alias("w"), F.sum("margin").alias("m"), F.count("margin").alias("with_m"))
    )
    before = Window.partitionBy("season", "team_code").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    summed = times.select(
        "season", "team_code", "game_date", "g",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"past_{c}") for c in ("g", "w", "m", "with_m")],
    )
    # Form starts at the latest time that leaves enough games from there on.
    starts = F.collect_list(F.when(F.col("g") > 0, F.struct("past_g", "past_w"))).over(before)
    enough = F.filter("starts", lambda s: s["past_g"] <= F.col("past_g") - FORM_GAMES)
    start = F.coalesce(F.array_max(enough), F.struct(F.lit(0).cast("long").alias("past_g"), F.lit(0).cast("long").alias("past_w")))
    latest = F.last(F.when(F.col("g") > 0, F.col("game_date")), ignorenulls=True).over(before)
    return summed.select("*", starts.alias("starts"), latest.alias("latest")).select(
        "season", "team_code", "game_date",
        F.col("past_g").alias("games"),
        _share("past_w", "past_g").alias("win_rate"),
        _share("past_m", "past_with_m").alias("avg_margin"),
        _share(F.col("past_w") - start["past_w"], F.col("past_g") - start["past_g"]).alias("form"),
        F.datediff("game_date", "latest").alias("rest_days"),
    )


def _share(part: str | Column, whole: str | Column) -> Column:
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    return F.when(whole > 0, part / whole)


def pregame_features(fact: DataFrame) -> DataFrame:
    """One row per game with both clubs' records before it, and who won.

    Rows loaded twice count once. Only games at strictly earlier times are looked at,
    so no result leaks into its own features. Values without a past are null, counts 0.
    """
    rows = fact.distinct().where(F.col("team_code").isNotNull() & F.col("game_date").isNotNull())
    pair = Window.partitionBy("team_code", "opp_code")
    until, now = pair.orderBy("game_date"), Window.partitionBy("team_code", "opp_code", "game_date")
    met = rows.where(F.col("opp_code").isNotNull()).select(
        "season", "gamecode", "game_date", F.col("team_code").alias("home_code"), F.col("opp_code").alias("away_code"),
        "venue", "opp_pts",
        (F.count(F.lit(1)).over(until) - F.count(F.lit(1)).over(now)).alias("meetings"),
        (F.sum("win").over(until) - F.sum("win").over(now)).alias("meeting_wins"),
        F.col("win").alias("home_win"),
    )
    games = met.where((F.col("venue") == "home") & F.col("opp_pts").isNotNull())
    away = rows.where((F.col("venue") == "home") & F.col("opp_code").isNotNull())
    past = _season_past(rows, away.select("season", F.col("opp_code").alias("team_code"), "game_date"))
    known = ["games", "win_rate", "avg_margin", "form", "rest_days"]
    for side in ("home", "away"):
        own = past.select("season", "game_date", F.col("team_code").alias(f"{side}_code"), *[F.col(c).alias(f"{side}_{c}") for c in known])
        games = games.join(own, ["season", "game_date", f"{side}_code"])
    return games.select(
        "season", "gamecode", "game_date", "home_code", "away_code",
        *[f"{side}_{c}" for side in ("home", "away") for c in known], "meetings", "meeting_wins", "home_win",
    )


PREGAME_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM team_games),
h AS (SELECT row_number() OVER () AS id, * FROM r
      WHERE venue = 'home' AND team_code IS NOT NULL AND opp_code IS NOT NULL AND opp_pts IS NOT NULL AND game_date IS NOT NULL),
side AS (SELECT id, 'home' AS side, season, team_code AS code, game_date FROM h
         UNION ALL SELECT id, 'away', season, opp_code, game_date FROM h),
past AS (SELECT s.id, s.side, s.game_date AS now, r.game_date, r.win, r.margin,
                RANK() OVER (PARTITION BY s.id, s.side ORDER BY r.game_date DESC) AS back
         FROM side s JOIN r ON r.season = s.season AND r.team_code = s.code AND r.game_date < s.game_date),
known AS (SELECT id, side, COUNT(*) AS games, AVG(win) AS win_rate, AVG(margin) AS avg_margin,
                 AVG(win) FILTER (WHERE back <= 5) AS form,
                 date_diff('day', CAST(MAX(game_date) AS DATE), CAST(MAX(now) AS DATE)) AS rest_days
          FROM past GROUP BY id, side),
met AS (SELECT h.id, COUNT(*) AS meetings, SUM(r.win) AS meeting_wins
        FROM h JOIN r ON r.team_code = h.team_code AND r.opp_code = h.opp_code AND r.game_date < h.game_date GROUP BY h.id)
SELECT h.season, h.gamecode, h.game_date, h.team_code AS home_code, h.opp_code AS away_code,
       COALESCE(a.games, 0) AS home_games, a.win_rate AS home_win_rate, a.avg_margin AS home_avg_margin,
       a.form AS home_form, CAST(a.rest_days AS INT) AS home_rest_days,
       COALESCE(b.games, 0) AS away_games, b.win_rate AS away_win_rate, b.avg_margin AS away_avg_margin,
       b.form AS away_form, CAST(b.rest_days AS INT) AS away_rest_days,
       COALESCE(meetings, 0) AS meetings, CAST(COALESCE(meeting_wins, 0) AS BIGINT) AS meeting_wins, h.win AS home_win
FROM h LEFT JOIN known a ON a.id = h.id AND a.side = 'home' LEFT JOIN known b ON b.id = h.id AND b.side = 'away'
LEFT JOIN met ON met.id = h.id
"""


def club_form_by_rating(fact: DataFrame, n: int = 5) -> DataFrame:
    """Each club's win % over its last ``n`` games of the season, beside how strong the
    opponents were (``opp_rating``, 0 is an average club) and by how many points a game the
    club beat what both ratings foretell (``above_rating``).

    Means skip games without a rating or margin. Rows without a club code form one
    group per season, which is split across tasks; they have no rating of their own.
    """
    ratings = cut_lineage(least_squares_ratings(fact).select("season", "team_code", "rating"))
    # Rows without an opponent's code find no rating; they get keys of their own so
    # that they don't meet in one task.
    key = F.coalesce(F.concat(F.lit("c"), "opp_code"), F.concat(F.lit("n"), F.col("gamecode").cast("string")))
    theirs = ratings.select("season", F.concat(F.lit("c"), "team_code").alias("_key"), F.col("rating").alias("_theirs"))
    rows = fact.withColumn("_key", key).join(theirs, ["season", "_key"], "left").drop("_key")
    shown = ["team_code", "season", "gamecode", "game_date", "round", "win"]

    window = Window.partitionBy(*TEAM_SEASON).orderBy(*by_date()).rowsBetween(1 - n, 0)
    above = F.col("margin") - (F.col("rating") - F.col("_theirs"))
    coded = rows.where(F.col("team_code").isNotNull()).join(ratings, ["season", "team_code"], "left").select(
        *shown,
        pct(F.sum("win").over(window), F.count(F.lit(1)).over(window)).alias("rolling_form"),
        F.avg("_theirs").over(window).alias("opp_rating"),
        F.avg(above).over(window).alias("above_rating"),
    )
    # One whole number carries a game's rating in millionths, whether it has one, and its win.
    place = 1 << n.bit_length()
    rated = F.coalesce(F.round(F.col("_theirs") * 1_000_000).cast("long"), F.lit(0))
    packed = (rated * place + F.col("_theirs").isNotNull().cast("int")) * place + F.col("win")
    total = split_trailing(rows.where(F.col("team_code").isNull()), TEAM_SEASON, by_date(), packed, n)
    wins, with_rating = F.pmod("_trail_sum", F.lit(place)), F.pmod(F.floor(F.col("_trail_sum") / place), F.lit(place))
    uncoded = total.select(
        *shown,
        pct(wins, "_trail_rows").alias("rolling_form"),
        F.when(with_rating > 0, F.floor(F.col("_trail_sum") / (place * place)) / with_rating / 1_000_000).alias("opp_rating"),
        F.lit(None).cast("double").alias("above_rating"),
    )
    return coded.unionByName(uncoded)
