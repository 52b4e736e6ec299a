"""League-wide views of the fact: home advantage, scoring, margins, pairs,
schedule strength, names, and approximate distributions.

Each is a grouped aggregate with a map-side combine; joins happen only
between already-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import pct, pct1
from courtside.operators.ranking import value_ranks
from courtside.operators.tally import CLOSE_MARGIN, TEAM, TEAM_SEASON, tally


def _mean(total: str, n: str):
    return (F.col(total) / F.when(F.col(n) > 0, F.col(n))).cast("double")


# --- home advantage ---------------------------------------------------------------


def home_advantage_by_season(fact: DataFrame) -> DataFrame:
    """League-wide home win % per season (one decimal) and mean home margin."""
    home = F.col("venue") == "home"
    per = fact.groupBy("season").agg(
        F.count_if(home).alias("home_rows"),
        F.count_if(home & (F.col("win") == 1)).alias("home_wins"),
        F.avg(F.when(home, F.col("margin"))).alias("avg_home_margin"),
    )
    return per.select(
        "season",
        "home_rows",
        "home_wins",
        pct1("home_wins", "home_rows").alias("home_win_pct"),
        "avg_home_margin",
    ).orderBy("season")


HOME_ADVANTAGE_BY_SEASON_SQL = """
WITH s AS (SELECT season, COUNT(*) FILTER (WHERE venue = 'home') AS home_rows,
                  COUNT(*) FILTER (WHERE venue = 'home' AND win = 1) AS home_wins,
                  AVG(margin) FILTER (WHERE venue = 'home') AS avg_home_margin
           FROM team_games GROUP BY season)
SELECT season, home_rows, home_wins,
       CAST(CASE WHEN home_rows > 0 THEN ((2000 * home_wins + home_rows) // (2 * home_rows)) / 10.0 END AS DOUBLE) AS home_win_pct,
       avg_home_margin
FROM s
"""


def home_advantage_share(fact: DataFrame) -> DataFrame:
    """Per season: club-seasons with both venues, those whose home rate does not
    beat the away rate (exact fractions), and the share that does (one decimal)."""
    ts = tally(fact, TEAM_SEASON)
    eligible = (F.col("home_games") > 0) & (F.col("away_games") > 0)
    exception = eligible & (
        F.col("home_wins") * F.col("away_games") <= F.col("away_wins") * F.col("home_games")
    )
    per = ts.groupBy("season").agg(
        F.count_if(eligible).alias("eligible"), F.count_if(exception).alias("exceptions")
    )
    return per.select(
        "season",
        "eligible",
        "exceptions",
        pct1(F.col("eligible") - F.col("exceptions"), "eligible").alias("share_home_better"),
    ).orderBy("season")


HOME_ADVANTAGE_SHARE_SQL = """
WITH t AS (SELECT team_code, season,
                  COUNT(*) FILTER (WHERE venue = 'home') AS hg, COUNT(*) FILTER (WHERE venue = 'home' AND win = 1) AS hw,
                  COUNT(*) FILTER (WHERE venue = 'away') AS ag, COUNT(*) FILTER (WHERE venue = 'away' AND win = 1) AS aw
           FROM team_games GROUP BY team_code, season),
s AS (SELECT season, COUNT(*) FILTER (WHERE hg > 0 AND ag > 0) AS eligible,
             COUNT(*) FILTER (WHERE hg > 0 AND ag > 0 AND hw * ag <= aw * hg) AS exceptions
      FROM t GROUP BY season)
SELECT season, eligible, exceptions,
       CAST(CASE WHEN eligible > 0 THEN ((2000 * (eligible - exceptions) + eligible) // (2 * eligible)) / 10.0 END AS DOUBLE) AS share_home_better
FROM s
"""


# --- season totals and scoring --------------------------------------------------------


def season_summary(fact: DataFrame) -> DataFrame:
    """Per season: rows, distinct games, distinct clubs, tie rows, mean points
    and mean absolute margin."""
    return fact.groupBy("season").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("gamecode").alias("games"),
        F.count_distinct("team_code").alias("clubs"),
        F.count_if(F.col("margin") == 0).alias("tie_rows"),
        F.avg("pts").alias("avg_points"),
        F.avg(F.abs("margin")).alias("avg_abs_margin"),
    ).orderBy("season")


SEASON_SUMMARY_SQL = """
SELECT season, COUNT(*) AS fact_rows, COUNT(DISTINCT gamecode) AS games,
       COUNT(DISTINCT team_code) AS clubs, COUNT(*) FILTER (WHERE margin = 0) AS tie_rows,
       AVG(pts) AS avg_points, AVG(ABS(margin)) AS avg_abs_margin
FROM team_games GROUP BY season
"""


def scoring_by_round(fact: DataFrame) -> DataFrame:
    """Mean points per team game and home win % (one decimal) per season and round."""
    home = F.col("venue") == "home"
    per = fact.groupBy("season", "round").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("pts").alias("avg_points"),
        F.count_if(home).alias("_hg"),
        F.count_if(home & (F.col("win") == 1)).alias("_hw"),
    )
    return per.select(
        "season", "round", "rows", "avg_points", pct1("_hw", "_hg").alias("home_win_pct")
    ).orderBy("season", F.col("round").asc_nulls_last())


SCORING_BY_ROUND_SQL = """
WITH s AS (SELECT season, round, COUNT(*) AS rows, AVG(pts) AS avg_points,
                  COUNT(*) FILTER (WHERE venue = 'home') AS hg,
                  COUNT(*) FILTER (WHERE venue = 'home' AND win = 1) AS hw
           FROM team_games GROUP BY season, round)
SELECT season, round, rows, avg_points,
       CAST(CASE WHEN hg > 0 THEN ((2000 * hw + hg) // (2 * hg)) / 10.0 END AS DOUBLE) AS home_win_pct
FROM s
"""


def margin_distribution(fact: DataFrame) -> DataFrame:
    """How many team rows of each season ended with each signed margin."""
    return (
        fact.where(F.col("margin").isNotNull())
        .groupBy("season", "margin")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("season", "margin")
    )


MARGIN_DISTRIBUTION_SQL = """
SELECT season, margin, COUNT(*) AS rows FROM team_games WHERE margin IS NOT NULL GROUP BY season, margin
"""


def biggest_wins_top_k(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest winning margins of each season, ties at the edge kept.

    The rank of a margin depends only on how many rows of the season have a
    greater margin, so margins are ranked from a per-season histogram (a few
    hundred values at most) and only rows whose margin made the cut are kept
    by a join on (season, margin). No season is sorted.
    """
    wins = fact.where(F.col("margin").isNotNull() & (F.col("margin") > 0))
    top = value_ranks(wins, ["season"], "margin", descending=True, rank_col="win_rank").where(
        F.col("win_rank") <= k
    )
    return wins.join(top, ["season", "margin"], "inner").select(
        "season", "gamecode", "team_code", "team", "opp_code", "pts", "opp_pts", "margin", "win_rank"
    )


BIGGEST_WINS_TOP_K_SQL = """
WITH w AS (SELECT * FROM team_games WHERE margin IS NOT NULL AND margin > 0),
r AS (SELECT season, gamecode, team_code, team, opp_code, pts, opp_pts, margin,
             CAST(RANK() OVER (PARTITION BY season ORDER BY margin DESC) AS BIGINT) AS win_rank FROM w)
SELECT * FROM r WHERE win_rank <= 10
"""


def pythagorean_luck(fact: DataFrame, exponent: float = 14.0) -> DataFrame:
    """Expected win rate from points scored and allowed against the actual rate.

    Points count only over rows with a known opponent score. The expected
    rate ``pf^e / (pf^e + pa^e)`` is computed as ``1 / (1 + (pa/pf)^e)`` to
    stay in range; NULL when no points were scored or allowed at all.
    """
    ts = tally(fact, TEAM_SEASON)
    pf, pa = F.col("scored_pts_sum"), F.col("opp_pts_sum")
    expected = (
        F.when(pf + pa == 0, F.lit(None).cast("double"))
        .when(pf == 0, F.lit(0.0))
        .otherwise(1.0 / (1.0 + F.pow(pa / pf, F.lit(float(exponent)))))
    )
    actual = (F.col("wins") / F.col("games")).cast("double")
    return ts.select(
        "team_code",
        "team_name",
        "season",
        pf.alias("pf"),
        pa.alias("pa"),
        actual.alias("actual_rate"),
        expected.alias("expected_rate"),
        (actual - expected).alias("luck"),
    ).orderBy("team_code", "season")


PYTHAGOREAN_LUCK_SQL = """
WITH t AS (SELECT team_code, season, MAX(team) AS team_name,
                  CAST(COALESCE(SUM(pts) FILTER (WHERE opp_pts IS NOT NULL), 0) AS BIGINT) AS pf,
                  CAST(COALESCE(SUM(opp_pts), 0) AS BIGINT) AS pa,
                  SUM(win) * 1.0 / COUNT(*) AS actual_rate
           FROM team_games GROUP BY team_code, season)
SELECT team_code, team_name, season, pf, pa, actual_rate,
       CASE WHEN pf + pa = 0 THEN NULL ELSE POW(pf, 14) / (POW(pf, 14) + POW(pa, 14)) END AS expected_rate,
       actual_rate - CASE WHEN pf + pa = 0 THEN NULL ELSE POW(pf, 14) / (POW(pf, 14) + POW(pa, 14)) END AS luck
FROM t
"""


def close_game_record(fact: DataFrame, max_margin: int = CLOSE_MARGIN) -> DataFrame:
    """Record in close games and in decided games per club over all seasons.

    Close: known margin at most ``max_margin`` in absolute value; decided:
    any other known margin. Rows without a margin are not counted.
    """
    t = tally(fact, TEAM, close_margin=max_margin)
    return t.select(
        "team_code",
        F.col("close_wins"),
        (F.col("close_games") - F.col("close_wins")).alias("close_losses"),
        F.col("decided_wins"),
        (F.col("decided_games") - F.col("decided_wins")).alias("decided_losses"),
    ).orderBy("team_code")


CLOSE_GAME_RECORD_SQL = """
SELECT team_code,
       COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) <= 5 AND win = 1) AS close_wins,
       COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) <= 5 AND win <> 1) AS close_losses,
       COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) > 5 AND win = 1) AS decided_wins,
       COUNT(*) FILTER (WHERE margin IS NOT NULL AND ABS(margin) > 5 AND win <> 1) AS decided_losses
FROM team_games GROUP BY team_code
"""


def venue_margin_splits(fact: DataFrame) -> DataFrame:
    """Mean margin and mean points at home and away per club-season."""
    ts = tally(fact, TEAM_SEASON)
    return ts.select(
        "team_code",
        "team_name",
        "season",
        _mean("home_margin_sum", "home_margin_games").alias("home_avg_margin"),
        _mean("away_margin_sum", "away_margin_games").alias("away_avg_margin"),
        _mean("home_pts_sum", "home_games").alias("home_avg_pts"),
        _mean("away_pts_sum", "away_games").alias("away_avg_pts"),
    ).orderBy("team_code", "season")


VENUE_MARGIN_SPLITS_SQL = """
SELECT team_code, MAX(team) AS team_name, season,
       AVG(margin) FILTER (WHERE venue = 'home') AS home_avg_margin,
       AVG(margin) FILTER (WHERE venue = 'away') AS away_avg_margin,
       AVG(pts) FILTER (WHERE venue = 'home') AS home_avg_pts,
       AVG(pts) FILTER (WHERE venue = 'away') AS away_avg_pts
FROM team_games GROUP BY team_code, season
"""


# --- pairs of clubs and schedule strength ----------------------------------------------


def head_to_head(fact: DataFrame) -> DataFrame:
    """All-time record of each unordered pair of clubs that met.

    ``team_a`` is the lesser code in binary order. Counts come from the rows
    whose own code is ``team_a``, so each game is seen once from one side.
    """
    rows = fact.where(F.col("team_code").isNotNull() & F.col("opp_code").isNotNull())
    a = F.least("team_code", "opp_code")
    b = F.greatest("team_code", "opp_code")
    own_a = F.col("team_code") == a
    per = rows.groupBy(a.alias("team_a"), b.alias("team_b")).agg(
        F.count_if(own_a).alias("games"),
        F.coalesce(F.sum(F.when(own_a, F.col("win"))), F.lit(0)).cast("long").alias("wins_a"),
        F.count_if(own_a & (F.col("opp_pts") > F.col("pts"))).alias("wins_b"),
        F.coalesce(F.sum(F.when(own_a, F.col("pts"))), F.lit(0)).cast("long").alias("points_a"),
        F.coalesce(F.sum(F.when(own_a, F.col("opp_pts"))), F.lit(0)).cast("long").alias("points_b"),
    )
    return per.orderBy("team_a", "team_b")


HEAD_TO_HEAD_SQL = """
WITH r AS (SELECT *, LEAST(team_code, opp_code) AS team_a, GREATEST(team_code, opp_code) AS team_b
           FROM team_games WHERE team_code IS NOT NULL AND opp_code IS NOT NULL)
SELECT team_a, team_b, COUNT(*) FILTER (WHERE team_code = team_a) AS games,
       CAST(COALESCE(SUM(win) FILTER (WHERE team_code = team_a), 0) AS BIGINT) AS wins_a,
       COUNT(*) FILTER (WHERE team_code = team_a AND opp_pts > pts) AS wins_b,
       CAST(COALESCE(SUM(pts) FILTER (WHERE team_code = team_a), 0) AS BIGINT) AS points_a,
       CAST(COALESCE(SUM(opp_pts) FILTER (WHERE team_code = team_a), 0) AS BIGINT) AS points_b
FROM r GROUP BY team_a, team_b
"""


def strength_of_schedule(fact: DataFrame) -> DataFrame:
    """Mean season win rate of the opponents each club faced, beside its own rate.

    Rows are first counted per (club, season, opponent); that small table is
    joined to the opponents' season rates, so the join never sees game rows.
    """
    rates = fact.groupBy("team_code", "season").agg(
        (F.sum("win") / F.count(F.lit(1))).alias("rate")
    )
    meetings = (
        fact.where(F.col("opp_code").isNotNull())
        .groupBy("team_code", "season", "opp_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    opp_rates = rates.select(
        F.col("team_code").alias("opp_code"), "season", F.col("rate").alias("opp_rate")
    ).where(F.col("opp_code").isNotNull())
    faced = meetings.join(opp_rates, ["opp_code", "season"], "inner")
    per = faced.groupBy("team_code", "season").agg(
        F.sum("n").cast("long").alias("opp_rows"),
        (F.sum(F.col("n") * F.col("opp_rate")) / F.sum("n")).alias("sos"),
    )
    own = rates.select("team_code", "season", F.col("rate").alias("own_win_rate"))
    cond = [own["team_code"].eqNullSafe(per["team_code"]), own["season"] == per["season"]]
    return own.join(per, cond, "left").select(
        own["team_code"],
        own["season"],
        own["own_win_rate"].cast("double"),
        F.coalesce(per["opp_rows"], F.lit(0)).cast("long").alias("opp_rows"),
        per["sos"].cast("double"),
    ).orderBy("team_code", "season")


STRENGTH_OF_SCHEDULE_SQL = """
WITH rates AS (SELECT team_code, season, SUM(win) * 1.0 / COUNT(*) AS rate FROM team_games GROUP BY team_code, season),
f AS (SELECT g.team_code, g.season, r.rate AS opp_rate
      FROM team_games g JOIN rates r ON r.team_code = g.opp_code AND r.season = g.season
      WHERE g.opp_code IS NOT NULL),
p AS (SELECT team_code, season, COUNT(*) AS opp_rows, AVG(opp_rate) AS sos FROM f GROUP BY team_code, season)
SELECT o.team_code, o.season, o.rate AS own_win_rate, COALESCE(p.opp_rows, 0) AS opp_rows, p.sos
FROM rates o LEFT JOIN p ON o.team_code IS NOT DISTINCT FROM p.team_code AND o.season = p.season
"""


# --- names ---------------------------------------------------------------------------


def rename_history(fact: DataFrame) -> DataFrame:
    """Each club's display names with first and last game, games and seasons."""
    return (
        fact.groupBy("team_code", "team")
        .agg(
            F.min("game_date").alias("first_game"),
            F.max("game_date").alias("last_game"),
            F.count(F.lit(1)).alias("games"),
            F.count_distinct("season").alias("seasons"),
        )
        .withColumnRenamed("team", "team_name")
        .orderBy("team_code", "first_game")
    )


RENAME_HISTORY_SQL = """
SELECT team_code, team AS team_name, MIN(game_date) AS first_game, MAX(game_date) AS last_game,
       COUNT(*) AS games, COUNT(DISTINCT season) AS seasons
FROM team_games GROUP BY team_code, team
"""


def shared_team_names(fact: DataFrame) -> DataFrame:
    """Display names used by two or more club codes, with the sorted codes.

    Pairs are made distinct first, so each name's list holds its distinct
    codes only, not its games.
    """
    pairs = (
        fact.where(F.col("team").isNotNull() & F.col("team_code").isNotNull())
        .select("team", "team_code")
        .distinct()
    )
    per = pairs.groupBy("team").agg(
        F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_list("team_code")).alias("codes")
    )
    return per.where(F.col("n_codes") >= 2).orderBy("team")


SHARED_TEAM_NAMES_SQL = """
WITH p AS (SELECT DISTINCT team, team_code FROM team_games WHERE team IS NOT NULL AND team_code IS NOT NULL)
SELECT team, COUNT(*) AS n_codes, LIST_SORT(LIST(team_code)) AS codes FROM p GROUP BY team HAVING COUNT(*) >= 2
"""


# --- approximate distributions ---------------------------------------------------------

# Rank accuracy of the quantile sketches: relative rank error is 1 / this.
QUANTILE_ACCURACY = 10000


def approx_margin_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate quartiles and median of final margins per season.

    A mergeable quantile sketch per season (partial per task, merged after
    the shuffle); each value is a real margin whose rank is within 1/10000
    of the exact quantile's.
    """
    q = F.percentile_approx("margin", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per = fact.where(F.col("margin").isNotNull()).groupBy("season").agg(q.alias("_q"))
    return per.select(
        "season",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    ).orderBy("season")


def approx_median_points_by_team(fact: DataFrame) -> DataFrame:
    """Approximate median points scored per club over all seasons."""
    return (
        fact.groupBy("team_code")
        .agg(F.percentile_approx("pts", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_pts"))
        .orderBy("team_code")
    )



def rest_advantage(fact: DataFrame) -> DataFrame:
    """Home results by how many more days the home club has rested than its guest.

    Rest runs from the club's latest earlier game of the season; home rows
    where either club has none are left out. Earlier games are looked up per
    club on its distinct game dates, so repeated loads change no club's rest.
    """
    home = (
        fact.where(F.col("venue") == "home")
        .where(F.col("team_code").isNotNull() & F.col("opp_code").isNotNull() & F.col("game_date").isNotNull())
        .groupBy("season", "team_code", "opp_code", "game_date")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("win").alias("wins"),
            F.sum("margin").alias("margin"),
            F.count("margin").alias("margins"),
        )
    )
    # A guest's own row of the game may be missing, so its dates come from both.
    played = fact.where(F.col("team_code").isNotNull() & F.col("game_date").isNotNull()).select(
        "season", F.col("team_code").alias("club"), "game_date", F.col("game_date").alias("own")
    )
    met = home.select("season", F.col("opp_code").alias("club"), "game_date", F.lit(None).cast("timestamp_ntz").alias("own"))
    dates = played.unionByName(met).groupBy("season", "club", "game_date").agg(F.max("own").alias("own"))
    before = Window.partitionBy("season", "club").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dates.select("season", "club", "game_date", F.max("own").over(before).alias("earlier"))

    def of(club: str, name: str) -> DataFrame:
        return earlier.where(F.col("earlier").isNotNull()).select(
            "season", F.col("club").alias(club), "game_date", F.col("earlier").alias(name)
        )

    both = home.join(of("team_code", "home_last"), ["season", "team_code", "game_date"]).join(
        of("opp_code", "away_last"), ["season", "opp_code", "game_date"]
    )
    totals = both.groupBy(F.date_diff("away_last", "home_last").alias("rest_edge")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("games", "wins", "margin", "margins")]
    )
    return totals.select(
        "rest_edge",
        "games",
        "wins",
        pct("wins", "games").alias("win_pct"),
        (F.col("margin") / F.when(F.col("margins") > 0, F.col("margins"))).alias("avg_margin"),
    )


REST_ADVANTAGE_SQL = """
WITH h AS (SELECT season, team_code, opp_code, game_date, win, margin FROM team_games
           WHERE venue = 'home' AND team_code IS NOT NULL AND opp_code IS NOT NULL AND game_date IS NOT NULL),
r AS (SELECT h.*,
             (SELECT MAX(t.game_date) FROM team_games t
              WHERE t.season = h.season AND t.team_code = h.team_code AND t.game_date < h.game_date) AS home_last,
             (SELECT MAX(t.game_date) FROM team_games t
              WHERE t.season = h.season AND t.team_code = h.opp_code AND t.game_date < h.game_date) AS away_last
      FROM h)
SELECT CAST(date_diff('day', CAST(home_last AS DATE), CAST(away_last AS DATE)) AS INTEGER) AS rest_edge,
       COUNT(*) AS games, CAST(SUM(win) AS BIGINT) AS wins,
       CAST((200 * SUM(win) + COUNT(*)) // (2 * COUNT(*)) AS BIGINT) AS win_pct, AVG(margin) AS avg_margin
FROM r WHERE home_last IS NOT NULL AND away_last IS NOT NULL GROUP BY 1
"""
