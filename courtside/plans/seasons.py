"""Grouped analyses per club and season.

All of them start from one team-season tally of the fact (see
``operators.tally``): a hash aggregate with map-side combine, then a small
second aggregate for the representative name. Percentages are rounded
exactly (``functions.rounding``). Rankings over a whole season use value
histograms (``operators.ranking``), so no season is sorted in one task.

The SQL constants beside each function state the same question for DuckDB
over the tables ``team_games`` and ``dim_team``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import floor_div, floor_of_sum, fraction, pct, pct1, rounded_mean
from courtside.operators.ranking import with_rank
from courtside.operators.tally import CLOSE_MARGIN, TEAM_SEASON, tally

# Team-season tally shared by the SQL statements below.
TEAM_SEASON_SQL = """
WITH ts AS (
  SELECT team_code, season, MAX(team) AS team_name,
         COUNT(*) AS games, SUM(win) AS wins,
         COUNT(*) FILTER (WHERE venue = 'home') AS home_games,
         COUNT(*) FILTER (WHERE venue = 'home' AND win = 1) AS home_wins,
         COUNT(*) FILTER (WHERE venue = 'away') AS away_games,
         COUNT(*) FILTER (WHERE venue = 'away' AND win = 1) AS away_wins,
         COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) <= 5) AS close_games,
         COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) <= 5 AND win = 1) AS close_wins
  FROM team_games GROUP BY team_code, season
)
"""


def _sql_pct(a: str, b: str) -> str:
    return f"CAST(CASE WHEN {b} > 0 THEN (200 * {a} + {b}) // (2 * {b}) END AS BIGINT)"


def _sql_pct1(a: str, b: str) -> str:
    return f"CAST(CASE WHEN {b} > 0 THEN ((2000 * {a} + {b}) // (2 * {b})) / 10.0 END AS DOUBLE)"


# --- win percentage by name or by club ---------------------------------------


def win_pct_by_season(fact: DataFrame, by: str = "name") -> DataFrame:
    """Win % to one decimal per display name and season (``by="name"``): a
    renamed club splits into one row per name and clubs sharing a name merge;
    ``by="code"`` groups by club code instead.

    Every row counts, repeated loads included. Sorted by season, then
    win_percentage descending.
    """
    if by == "code":
        return win_pct_by_season_code(fact)
    out = fact.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").alias("wins")
    )
    return out.select(
        "team", "season", pct1("wins", "games").alias("win_percentage")
    ).orderBy(F.col("season").asc_nulls_last(), F.col("win_percentage").desc())


WIN_PCT_BY_SEASON_SQL = f"""
SELECT team, season, {_sql_pct1('SUM(win)', 'COUNT(*)')} AS win_percentage
FROM team_games GROUP BY team, season
"""


def win_pct_by_season_code(fact: DataFrame) -> DataFrame:
    """Win % to one decimal per club code and season, named by ``max(team)``,
    so that a renamed club stays one row."""
    ts = tally(fact, TEAM_SEASON)
    return ts.select(
        "team_code", "team_name", "season", pct1("wins", "games").alias("win_percentage")
    ).orderBy("season", F.col("win_percentage").desc(), "team_code")


WIN_PCT_BY_SEASON_CODE_SQL = (
    TEAM_SEASON_SQL
    + f"SELECT team_code, team_name, season, {_sql_pct1('wins', 'games')} AS win_percentage FROM ts"
)


# --- points scored and allowed ------------------------------------------------


def points_for_against(fact: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Mean points scored and allowed over all seasons per dimension team name.

    The fact joins the dimension on equal non-null club code; a fact row meets
    every dimension row of its code, so each alias name gets the club's
    totals. The fact is totalled per code before the join, so the join sees
    one row per club instead of one per game. Means round half away from zero.
    """
    per_code = (
        fact.where(F.col("team_code").isNotNull())
        .groupBy("team_code")
        .agg(
            F.sum("pts").cast("long").alias("pts_sum"),
            F.count("pts").alias("pts_n"),
            F.coalesce(F.sum("opp_pts"), F.lit(0)).cast("long").alias("opp_sum"),
            F.count("opp_pts").alias("opp_n"),
        )
    )
    names = dim_team.where(F.col("team_code").isNotNull()).select("team_code", "team_name")
    joined = per_code.join(names, "team_code", "inner")
    by_name = joined.groupBy("team_name").agg(
        F.sum("pts_sum").alias("pts_sum"),
        F.sum("pts_n").alias("pts_n"),
        F.sum("opp_sum").alias("opp_sum"),
        F.sum("opp_n").alias("opp_n"),
    )
    return by_name.select(
        "team_name",
        rounded_mean("pts_sum", "pts_n").alias("average_points_scored"),
        rounded_mean("opp_sum", "opp_n").alias("average_points_allowed"),
    ).orderBy(F.col("average_points_scored").desc(), "team_name")


def _sql_mean(total: str, n: str) -> str:
    return (
        f"CAST(CASE WHEN {n} > 0 THEN sign({total}) * ((2 * ABS({total}) + {n}) // (2 * {n})) END AS BIGINT)"
    )


POINTS_FOR_AGAINST_SQL = f"""
SELECT t.team_name,
       {_sql_mean('SUM(f.pts)', 'COUNT(f.pts)')} AS average_points_scored,
       {_sql_mean('SUM(f.opp_pts)', 'COUNT(f.opp_pts)')} AS average_points_allowed
FROM team_games f JOIN dim_team t ON t.team_code = f.team_code
GROUP BY t.team_name
"""


# --- venue splits and home edge -----------------------------------------------


def venue_splits(fact: DataFrame) -> DataFrame:
    """Home and away win % per club and season; NULL for a venue without games."""
    ts = tally(fact, TEAM_SEASON)
    return ts.select(
        "team_code",
        "team_name",
        "season",
        pct("home_wins", "home_games").alias("home_win_percentage"),
        pct("away_wins", "away_games").alias("away_win_percentage"),
    ).orderBy("team_code", "season")


VENUE_SPLITS_SQL = TEAM_SEASON_SQL + f"""
SELECT team_code, team_name, season,
       {_sql_pct('home_wins', 'home_games')} AS home_win_percentage,
       {_sql_pct('away_wins', 'away_games')} AS away_win_percentage
FROM ts
"""


def home_edge(fact: DataFrame, more_than: int = 10) -> DataFrame:
    """Home minus away win % for club-seasons with more than ``more_than`` games.

    The difference is taken after rounding each side, so it is the difference
    of the two percentages as shown.
    """
    ts = tally(fact, TEAM_SEASON).where(F.col("games") > more_than)
    out = ts.select(
        "team_code",
        "team_name",
        "season",
        pct("home_wins", "home_games").alias("home_win_pct"),
        pct("away_wins", "away_games").alias("away_win_pct"),
    )
    return out.withColumn("home_edge", F.col("home_win_pct") - F.col("away_win_pct"))


HOME_EDGE_SQL = TEAM_SEASON_SQL + f"""
SELECT team_code, team_name, season,
       {_sql_pct('home_wins', 'home_games')} AS home_win_pct,
       {_sql_pct('away_wins', 'away_games')} AS away_win_pct,
       {_sql_pct('home_wins', 'home_games')} - {_sql_pct('away_wins', 'away_games')} AS home_edge
FROM ts WHERE games > 10
"""


def home_edge_ranking(fact: DataFrame, more_than: int = 10) -> DataFrame:
    """:func:`home_edge` ranked within each season, largest edge first.

    Equal edges share a rank; NULL edges rank after every non-null edge.
    Sorted by season, then rank.
    """
    edges = home_edge(fact, more_than)
    ranked = with_rank(edges, ["season"], "home_edge", descending=True, rank_col="edge_rank")
    return ranked.orderBy("season", "edge_rank", "team_code")


HOME_EDGE_RANKING_SQL = f"""
WITH e AS ({HOME_EDGE_SQL})
SELECT e.*, CAST(CASE WHEN home_edge IS NULL
                  THEN 1 + (SELECT COUNT(*) FROM e e2 WHERE e2.season = e.season AND e2.home_edge IS NOT NULL)
                  ELSE 1 + (SELECT COUNT(*) FROM e e2 WHERE e2.season = e.season AND e2.home_edge > e.home_edge)
             END AS BIGINT) AS edge_rank
FROM e
"""


# --- standings and ranks --------------------------------------------------------


def season_standings(fact: DataFrame) -> DataFrame:
    """Clubs ranked within each season by win rate, best first.

    Ranked on the unrounded rate (an exact fraction: distinct fractions of
    counts below 2**26 never share a double), ties share a rank and leave
    gaps: 3/4, 3/4 and 1/4 rank 1, 1 and 3.
    """
    ts = tally(fact, TEAM_SEASON).select(
        "season",
        "team_code",
        "team_name",
        pct("wins", "games").alias("win_pct"),
        (F.col("wins") / F.col("games")).alias("rate"),
    )
    ranked = with_rank(ts, ["season"], "rate", descending=True, rank_col="season_rank")
    return ranked.drop("rate").orderBy("season", "season_rank", "team_code")


SEASON_STANDINGS_SQL = TEAM_SEASON_SQL + f"""
SELECT season, team_code, team_name, {_sql_pct('wins', 'games')} AS win_pct,
       CAST(RANK() OVER (PARTITION BY season ORDER BY wins * 1.0 / games DESC) AS BIGINT) AS season_rank
FROM ts
"""


def team_season_ranks(fact: DataFrame) -> DataFrame:
    """Each club's seasons ranked against one another, worst rounded win % first.

    Partitions are single clubs (a handful of seasons each), so a plain
    window rank is used.
    """
    ts = tally(fact, TEAM_SEASON).select(
        "season", "team_code", "team_name", pct("wins", "games").alias("win_pct")
    )
    w = Window.partitionBy("team_code").orderBy(F.col("win_pct").asc_nulls_last())
    return ts.withColumn("season_rank", F.rank().over(w).cast("long")).orderBy(
        "season", "season_rank", "team_code"
    )


TEAM_SEASON_RANKS_SQL = TEAM_SEASON_SQL + f"""
SELECT season, team_code, team_name, {_sql_pct('wins', 'games')} AS win_pct,
       CAST(RANK() OVER (PARTITION BY team_code ORDER BY {_sql_pct('wins', 'games')}) AS BIGINT) AS season_rank
FROM ts
"""


# --- season against the club's own baseline ------------------------------------


def with_own_baseline(ts: DataFrame) -> DataFrame:
    """Add the exact mean of a club's season rates to a team-season tally.

    The mean of k fractions w_i / n_i has no single division. Rounding it needs
    only the whole part of a sum of fractions, which ``floor_of_sum`` finds
    exactly for any number of seasons and games. Adds ``career_avg_win_pct``
    and ``diff_from_own_avg`` (100 * (rate - mean), rounded after subtracting).
    """
    w, n, k = F.col("wins").cast("long"), F.col("games").cast("long"), F.col("_k")
    seasons_of_club = F.collect_list(F.struct(w.alias("w"), n.alias("n"))).over(Window.partitionBy("team_code"))

    def terms(count, own) -> Column:
        """200 * count / n of every season, and the row's own ``200 * k * own / n``."""
        each = F.transform("_seasons", lambda s: fraction(200 * count(s), s["n"]))
        return each if own is None else F.concat(each, F.array(fraction(200 * k * own, n)))

    # Each step is its own projection so the window and the sums run once per row.
    listed = ts.withColumn("_seasons", seasons_of_club).withColumn("_k", F.size("_seasons").cast("long"))
    sums = listed.withColumns(
        {
            "_mean": floor_of_sum(terms(lambda s: s["w"], None)),
            # The difference and its negative, both kept positive by adding 200 * k.
            "_above": floor_of_sum(terms(lambda s: s["n"] - s["w"], w)) - 200 * k,
            "_below": floor_of_sum(terms(lambda s: s["w"], n - w)) - 200 * k,
        }
    )
    rounded = sums.withColumns({c: floor_div(F.col(c) + k, 2 * k) for c in ("_mean", "_above", "_below")})
    # They are each other's negative except at a half, where the larger one is away from zero.
    away = F.when(F.abs("_above") >= F.abs("_below"), F.col("_above")).otherwise(-F.col("_below"))
    return rounded.withColumns({"career_avg_win_pct": F.col("_mean"), "diff_from_own_avg": away}).drop(
        "_seasons", "_k", "_mean", "_above", "_below"
    )


def season_vs_baseline(fact: DataFrame) -> DataFrame:
    """Each season's win % against the club's unweighted mean of season rates.

    Seasons of 20/40 and 26/40 give a baseline of 58 and differences of -8
    and 8: the difference is taken before rounding, exactly.
    """
    ts = with_own_baseline(tally(fact, TEAM_SEASON))
    return ts.select(
        "team_code",
        "team_name",
        "season",
        pct("wins", "games").alias("win_pct"),
        "career_avg_win_pct",
        "diff_from_own_avg",
    ).orderBy("team_code", "season")


SEASON_VS_BASELINE_SQL = TEAM_SEASON_SQL + f"""
, b AS (SELECT *, AVG(wins * 1.0 / games) OVER (PARTITION BY team_code) AS base FROM ts)
SELECT team_code, team_name, season, {_sql_pct('wins', 'games')} AS win_pct,
       CAST(ROUND(ROUND(base * 100, 9)) AS BIGINT) AS career_avg_win_pct,
       CAST(ROUND(ROUND((wins * 1.0 / games - base) * 100, 9)) AS BIGINT) AS diff_from_own_avg
FROM b
"""


# --- close games ---------------------------------------------------------------


def clutch_performance(fact: DataFrame, max_margin: int = CLOSE_MARGIN) -> DataFrame:
    """Count and share of close games per club-season and the win % among them.

    A game is close when its margin is known and at most ``max_margin`` in
    absolute value; a tie is close. With no close game: 0, 0 and NULL.
    """
    ts = tally(fact, TEAM_SEASON, close_margin=max_margin)
    return ts.select(
        "team_code",
        "team_name",
        "season",
        F.col("games").alias("total_games"),
        F.col("close_games").alias("clutch_games"),
        pct("close_games", "games").alias("clutch_pct_of_games"),
        pct("close_wins", "close_games").alias("clutch_win_pct"),
    ).orderBy("team_code", "season")


CLUTCH_PERFORMANCE_SQL = TEAM_SEASON_SQL + f"""
SELECT team_code, team_name, season, CAST(games AS BIGINT) AS total_games,
       CAST(close_games AS BIGINT) AS clutch_games,
       {_sql_pct('close_games', 'games')} AS clutch_pct_of_games,
       {_sql_pct('close_wins', 'close_games')} AS clutch_win_pct
FROM ts
"""


# --- one wide row per club-season ------------------------------------------------


def team_season_report(fact: DataFrame) -> DataFrame:
    """Record, venue splits, close games, mean margin and own-baseline difference
    per club-season, in one row, from a single tally of the fact."""
    ts = with_own_baseline(tally(fact, TEAM_SEASON))
    return ts.select(
        "team_code",
        "team_name",
        "season",
        "games",
        "wins",
        pct1("wins", "games").alias("win_pct"),
        pct("home_wins", "home_games").alias("home_win_pct"),
        pct("away_wins", "away_games").alias("away_win_pct"),
        F.col("close_games").alias("clutch_games"),
        pct("close_wins", "close_games").alias("clutch_win_pct"),
        (F.col("margin_sum") / F.when(F.col("margin_games") > 0, F.col("margin_games"))).alias(
            "avg_margin"
        ),
        "diff_from_own_avg",
    ).orderBy("team_code", "season")


# --- season over season ------------------------------------------------------------


def season_over_season_change(fact: DataFrame) -> DataFrame:
    """Change of each club's rounded win % from its previous season in the data."""
    ts = tally(fact, TEAM_SEASON).select(
        "team_code", "team_name", "season", pct("wins", "games").alias("win_pct")
    )
    w = Window.partitionBy("team_code").orderBy(F.col("season").asc_nulls_first())
    prev_season = F.lag("season").over(w)
    prev_pct = F.lag("win_pct").over(w)
    out = ts.select(
        "team_code",
        "team_name",
        "season",
        "win_pct",
        prev_season.alias("prev_season"),
        prev_pct.alias("prev_win_pct"),
    )
    return out.withColumn("change", F.col("win_pct") - F.col("prev_win_pct")).orderBy(
        "team_code", "season"
    )


SEASON_OVER_SEASON_CHANGE_SQL = TEAM_SEASON_SQL + f"""
, p AS (SELECT team_code, team_name, season, {_sql_pct('wins', 'games')} AS win_pct FROM ts)
SELECT team_code, team_name, season, win_pct,
       LAG(season) OVER (PARTITION BY team_code ORDER BY season) AS prev_season,
       LAG(win_pct) OVER (PARTITION BY team_code ORDER BY season) AS prev_win_pct,
       win_pct - LAG(win_pct) OVER (PARTITION BY team_code ORDER BY season) AS change
FROM p
"""


TEAM_SEASON_REPORT_SQL = """
WITH ts AS (
  SELECT team_code, season, MAX(team) AS team_name, COUNT(*) AS games, SUM(win) AS wins,
         COUNT(*) FILTER (WHERE venue = 'home') AS hg, COUNT(*) FILTER (WHERE venue = 'home' AND win = 1) AS hw,
         COUNT(*) FILTER (WHERE venue = 'away') AS ag, COUNT(*) FILTER (WHERE venue = 'away' AND win = 1) AS aw,
         COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) <= 5) AS cg,
         COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) <= 5 AND win = 1) AS cw,
         AVG(margin) AS avg_margin
  FROM team_games GROUP BY team_code, season),
b AS (SELECT *, AVG(wins * 1.0 / games) OVER (PARTITION BY team_code) AS base FROM ts)
SELECT team_code, team_name, season, games, CAST(wins AS BIGINT) AS wins,
       CAST(((2000 * wins + games) // (2 * games)) / 10.0 AS DOUBLE) AS win_pct,
       CAST(CASE WHEN hg > 0 THEN (200 * hw + hg) // (2 * hg) END AS BIGINT) AS home_win_pct,
       CAST(CASE WHEN ag > 0 THEN (200 * aw + ag) // (2 * ag) END AS BIGINT) AS away_win_pct,
       cg AS clutch_games,
       CAST(CASE WHEN cg > 0 THEN (200 * cw + cg) // (2 * cg) END AS BIGINT) AS clutch_win_pct,
       avg_margin,
       CAST(ROUND(ROUND((wins * 1.0 / games - base) * 100, 9)) AS BIGINT) AS diff_from_own_avg
FROM b
"""
