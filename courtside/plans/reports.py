"""Questions about the landed reports themselves: quality, landing, league tables.

Reports are the largest input and one competition can hold a large share of
them, so everything here is a grouped aggregate with a map-side combine.
The latest report of a game is chosen by a grouped maximum (see
``operators.latest``), never by sorting a game's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import hours_between, kickoff_local, kickoff_utc, score_int, score_present
from courtside.operators.latest import latest_as_reports, latest_report_per_game
from courtside.operators.ranking import with_rank
from courtside.operators.reshape import fact_from_reports

# DuckDB spelling of "date text is a real yyyy-MM-ddTHH:mm:ss".
VALID_DATE_SQL = (
    "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)"
)


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


# Latest report per game, flattened, for the statements below.
LATEST_SQL = """
WITH ranked AS (
  SELECT competition, Season AS season, Gamecode AS gamecode, Round AS round,
         phaseType.name AS phase, date AS date_text,
         local.club.code AS home_code, local.club.name AS home_name,
         CASE WHEN isnan(local.score) THEN NULL ELSE local.score END AS home_score,
         road.club.code AS away_code, road.club.name AS away_name,
         CASE WHEN isnan(road.score) THEN NULL ELSE road.score END AS away_score,
         pulled_at,
         ROW_NUMBER() OVER (PARTITION BY competition, Season, Gamecode ORDER BY pulled_at DESC) AS rn
  FROM game_reports),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""


def report_quarantine(reports: DataFrame) -> DataFrame:
    """Landed reports that cannot enter the fact as they stand, with the reason.

    'bad_date': some side is scored and the date text is missing or not a
    real ``yyyy-MM-ddTHH:mm:ss``. 'missing_code': some scored side has no club
    code. A report can carry both; exact repeats give one row.
    """
    home = score_present("local.score")
    away = score_present("road.score")
    bad_date = (home | away) & kickoff_local("date").isNull()
    missing_code = (home & F.col("local.club.code").isNull()) | (away & F.col("road.club.code").isNull())
    reasons = F.filter(
        F.array(F.when(bad_date, F.lit("bad_date")), F.when(missing_code, F.lit("missing_code"))),
        lambda r: r.isNotNull(),
    )
    flagged = reports.where(bad_date | missing_code).select(
        "competition",
        F.col("Season").alias("season"),
        F.col("Gamecode").alias("gamecode"),
        "pulled_at",
        F.explode(reasons).alias("reason"),
    )
    return flagged.distinct()


REPORT_QUARANTINE_SQL = f"""
WITH r AS (SELECT *, {_present_sql('local.score')} AS hs, {_present_sql('road.score')} AS rs FROM game_reports)
SELECT DISTINCT competition, Season AS season, Gamecode AS gamecode, pulled_at, 'bad_date' AS reason
FROM r WHERE (hs OR rs) AND NOT COALESCE({VALID_DATE_SQL}, FALSE)
UNION
SELECT DISTINCT competition, Season, Gamecode, pulled_at, 'missing_code'
FROM r WHERE (hs AND local.club.code IS NULL) OR (rs AND road.club.code IS NULL)
"""


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Games landed more than once: rows, distinct pulls and distinct scored versions."""
    both = score_present("local.score") & score_present("road.score")
    version = F.when(both, F.struct(F.col("local.score").alias("h"), F.col("road.score").alias("a")))
    per = reports.groupBy("competition", "Season", "Gamecode").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("pulled_at").alias("distinct_pulls"),
        F.count_distinct(version).alias("scored_versions"),
    )
    return per.where(F.col("report_rows") > 1).select(
        "competition",
        F.col("Season").alias("season"),
        F.col("Gamecode").alias("gamecode"),
        "report_rows",
        "distinct_pulls",
        "scored_versions",
    )


DUPLICATE_REPORTS_SQL = f"""
SELECT competition, Season AS season, Gamecode AS gamecode, COUNT(*) AS report_rows,
       COUNT(DISTINCT pulled_at) AS distinct_pulls,
       COUNT(DISTINCT CASE WHEN {_present_sql('local.score')} AND {_present_sql('road.score')}
                           THEN (local.score, road.score) END) AS scored_versions
FROM game_reports GROUP BY competition, Season, Gamecode HAVING COUNT(*) > 1
"""


def half_scored_games(reports: DataFrame) -> DataFrame:
    """Landed reports where exactly one side has a score (NULL or NaN is missing)."""
    home = score_present("local.score")
    away = score_present("road.score")
    rows = reports.where(home != away).select(
        "competition",
        F.col("Season").alias("season"),
        F.col("Gamecode").alias("gamecode"),
        "pulled_at",
        F.when(~home, F.lit("home")).otherwise(F.lit("away")).alias("missing_side"),
        F.when(home, score_int("local.score")).otherwise(score_int("road.score")).alias("present_score"),
    )
    return rows.distinct()


HALF_SCORED_GAMES_SQL = f"""
SELECT DISTINCT competition, Season AS season, Gamecode AS gamecode, pulled_at,
       CASE WHEN NOT {_present_sql('local.score')} THEN 'home' ELSE 'away' END AS missing_side,
       CAST(CASE WHEN {_present_sql('local.score')} THEN local.score ELSE road.score END AS INTEGER) AS present_score
FROM game_reports WHERE {_present_sql('local.score')} <> {_present_sql('road.score')}
"""


def competition_season_summary(reports: DataFrame) -> DataFrame:
    """Per competition and season, from the latest report of each game: games,
    played, unplayed and half-scored, all landed rows, and mean total points."""
    latest = latest_report_per_game(reports)
    h, a = F.col("home_score").isNotNull(), F.col("away_score").isNotNull()
    per_game = latest.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(h & a).alias("played"),
        F.count_if(~h & ~a).alias("unplayed"),
        F.count_if(h != a).alias("half_scored"),
        F.avg(F.when(h & a, score_int("home_score") + score_int("away_score"))).alias("avg_total_points"),
    )
    landed = reports.groupBy(F.col("competition"), F.col("Season").alias("season")).agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    return per_game.join(landed, ["competition", "season"], "inner").select(
        "competition", "season", "games", "played", "unplayed", "half_scored", "landed_rows", "avg_total_points"
    )


COMPETITION_SEASON_SUMMARY_SQL = LATEST_SQL + """
, g AS (SELECT competition, season, COUNT(*) AS games,
               COUNT(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS played,
               COUNT(*) FILTER (WHERE home_score IS NULL AND away_score IS NULL) AS unplayed,
               COUNT(*) FILTER (WHERE (home_score IS NULL) <> (away_score IS NULL)) AS half_scored,
               AVG(CAST(home_score AS INTEGER) + CAST(away_score AS INTEGER)) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS avg_total_points
        FROM latest GROUP BY competition, season),
l AS (SELECT competition, Season AS season, COUNT(*) AS landed_rows FROM game_reports GROUP BY competition, Season)
SELECT g.competition, g.season, games, played, unplayed, half_scored, landed_rows, avg_total_points
FROM g JOIN l USING (competition, season)
"""


def _counted_sides(latest: DataFrame) -> DataFrame:
    """Home and away rows of counted games (both scores present), codes non-null."""
    both = latest.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    hs, as_ = score_int("home_score"), score_int("away_score")
    sides = F.array(
        F.struct(F.col("home_code").alias("team_code"), hs.alias("pf"), as_.alias("pa")),
        F.struct(F.col("away_code").alias("team_code"), as_.alias("pf"), hs.alias("pa")),
    )
    return both.select("competition", "season", F.inline(sides)).where(F.col("team_code").isNotNull())


def standings_from_latest(latest: DataFrame) -> DataFrame:
    """Record, points for and against per (competition, season, club) from
    latest-report rows."""
    per = _counted_sides(latest).groupBy("competition", "season", "team_code").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.sum("pf").cast("long").alias("points_for"),
        F.sum("pa").cast("long").alias("points_against"),
    )
    return per.withColumn("losses", F.col("games") - F.col("wins")).select(
        "competition", "season", "team_code", "games", "wins", "losses", "points_for", "points_against"
    )


def league_tables(reports: DataFrame) -> DataFrame:
    """Final standings per competition and season from the latest report of
    each game. Position: more wins first, then greater point difference; equal
    on both share a position. Both ranks come from counts per value, so no
    task sorts a competition's clubs."""
    table = standings_from_latest(latest_report_per_game(reports))
    league = ["competition", "season"]
    by_wins = with_rank(table, league, "wins", rank_col="_by_wins")
    rows = by_wins.withColumn("_difference", F.col("points_for") - F.col("points_against"))
    ranked = with_rank(rows, [*league, "wins"], "_difference", rank_col="_by_points")
    return ranked.select(*table.columns, (F.col("_by_wins") + F.col("_by_points") - 1).alias("position"))


# Club totals per competition and season from the latest counted reports.
LEAGUE_TOTALS_SQL = LATEST_SQL + """
, c AS (SELECT * FROM latest WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT competition, season, home_code AS team_code, CAST(home_score AS INTEGER) AS pf, CAST(away_score AS INTEGER) AS pa FROM c
      UNION ALL
      SELECT competition, season, away_code, CAST(away_score AS INTEGER), CAST(home_score AS INTEGER) FROM c),
t AS (SELECT competition, season, team_code, COUNT(*) AS games, COUNT(*) FILTER (WHERE pf > pa) AS wins,
             COUNT(*) - COUNT(*) FILTER (WHERE pf > pa) AS losses,
             CAST(SUM(pf) AS BIGINT) AS points_for, CAST(SUM(pa) AS BIGINT) AS points_against
      FROM s WHERE team_code IS NOT NULL GROUP BY competition, season, team_code)
"""

LEAGUE_TABLES_SQL = LEAGUE_TOTALS_SQL + """
SELECT *, CAST(RANK() OVER (PARTITION BY competition, season ORDER BY wins DESC, points_for - points_against DESC) AS BIGINT) AS position
FROM t
"""


def report_landing_lag(reports: DataFrame) -> DataFrame:
    """How late scored reports land after kick-off (both read as UTC), per
    competition and season: rows, rows over 72 hours late, and the largest lag."""
    kickoff = kickoff_utc("date")
    scored = reports.where(
        kickoff.isNotNull() & score_present("local.score") & score_present("road.score")
    ).select("competition", F.col("Season").alias("season"), hours_between("pulled_at", kickoff).alias("lag"))
    return scored.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > 72).alias("late_rows"),
        F.max("lag").alias("max_lag_hours"),
    )


REPORT_LANDING_LAG_SQL = f"""
WITH r AS (SELECT competition, Season AS season,
                  (epoch_us(pulled_at) - epoch_us(strptime(date, '%Y-%m-%dT%H:%M:%S'))) / 3.6e9 AS lag
           FROM game_reports
           WHERE {VALID_DATE_SQL} AND {_present_sql('local.score')} AND {_present_sql('road.score')})
SELECT competition, season, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 72) AS late_rows, MAX(lag) AS max_lag_hours
FROM r GROUP BY competition, season
"""


def approx_distinct_clubs_per_season(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct club codes (home or away) per season, by HyperLogLog++.

    Sketches are built per task and merged, so a season of any size costs one
    small sketch per task. ``rsd`` is the relative standard deviation.
    """
    codes = reports.select(
        F.col("Season").alias("season"),
        F.explode(F.array(F.col("local.club.code"), F.col("road.club.code"))).alias("code"),
    )
    return codes.groupBy("season").agg(
        F.approx_count_distinct("code", rsd).cast("long").alias("approx_clubs")
    )


def approx_top_competitions(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Competitions holding at least ``min_share`` of all landed report rows.

    Rows are counted per competition with a map-side combine, so the hot
    competition costs one partial count per task; the counts are exact,
    which is within any tolerance. The total is a scalar subquery over that
    small table.
    """
    per = reports.groupBy("competition").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per.agg(F.sum("approx_rows").alias("_n")).scalar()
    out = per.withColumn("_n", total)
    return out.where(F.col("approx_rows") >= F.col("_n") * min_share).select(
        "competition", "approx_rows", (F.col("approx_rows") / F.col("_n")).alias("share")
    )


def reconcile_reports_to_fact(reports: DataFrame) -> DataFrame:
    """Per season: games, the fact rows the latest reports promise, the rows the
    fact built from them holds, and the difference (rows quarantined for dates)."""
    latest = latest_report_per_game(reports)
    h, a = F.col("home_score").isNotNull(), F.col("away_score").isNotNull()
    promised = latest.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        (2 * F.count_if(h & a) + F.count_if(h != a)).cast("long").alias("expected_rows"),
    )
    built = fact_from_reports(latest_as_reports(latest)).groupBy(
        F.col("season").alias("_season")
    ).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = promised.join(built, F.col("season").eqNullSafe(F.col("_season")), "left")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long")
    return joined.select(
        "season",
        "games",
        "expected_rows",
        fact_rows.alias("fact_rows"),
        (F.col("expected_rows") - fact_rows).alias("quarantined"),
    )


RECONCILE_REPORTS_TO_FACT_SQL = LATEST_SQL + f"""
, v AS (SELECT *, (regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   AND try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') IS NOT NULL) AS ok FROM latest)
SELECT season, COUNT(*) AS games,
       CAST(2 * COUNT(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
            + COUNT(*) FILTER (WHERE (home_score IS NULL) <> (away_score IS NULL)) AS BIGINT) AS expected_rows,
       CAST(COUNT(*) FILTER (WHERE ok AND home_score IS NOT NULL) + COUNT(*) FILTER (WHERE ok AND away_score IS NOT NULL) AS BIGINT) AS fact_rows,
       CAST(2 * COUNT(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
            + COUNT(*) FILTER (WHERE (home_score IS NULL) <> (away_score IS NULL))
            - COUNT(*) FILTER (WHERE ok AND home_score IS NOT NULL) - COUNT(*) FILTER (WHERE ok AND away_score IS NOT NULL) AS BIGINT) AS quarantined
FROM v GROUP BY season
"""

LATEST_REPORT_PER_GAME_SQL = LATEST_SQL + "SELECT * FROM latest"


def competition_balance(reports: DataFrame) -> DataFrame:
    """How even each competition-season is, from its final league table.

    Per (competition, season): clubs, mean games per club, the spread of win
    rates (population standard deviation), best and worst win %, and the
    Noll-Scully ratio: the spread divided by the spread a league of equal
    clubs would show by chance, 0.5 / sqrt(mean games). Near 1 is a lottery;
    larger values mean a less even league. Built from club totals, so the
    work after the latest-report step is over one row per club.
    """
    table = standings_from_latest(latest_report_per_game(reports))
    rate = F.col("wins") / F.col("games")
    per = table.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("clubs"),
        F.avg("games").alias("mean_games"),
        F.stddev_pop(rate).alias("win_rate_spread"),
        F.max(rate).alias("_best"),
        F.min(rate).alias("_worst"),
    )
    chance = F.lit(0.5) / F.sqrt(F.col("mean_games"))
    return per.select(
        "competition",
        "season",
        "clubs",
        "mean_games",
        "win_rate_spread",
        (100.0 * F.col("_best")).alias("best_win_pct"),
        (100.0 * F.col("_worst")).alias("worst_win_pct"),
        (F.col("win_rate_spread") / chance).alias("noll_scully"),
    )


COMPETITION_BALANCE_SQL = LEAGUE_TOTALS_SQL + """
SELECT competition, season, COUNT(*) AS clubs, AVG(games) AS mean_games,
       STDDEV_POP(wins * 1.0 / games) AS win_rate_spread,
       100.0 * MAX(wins * 1.0 / games) AS best_win_pct, 100.0 * MIN(wins * 1.0 / games) AS worst_win_pct,
       STDDEV_POP(wins * 1.0 / games) / (0.5 / SQRT(AVG(games))) AS noll_scully
FROM t GROUP BY competition, season
"""


APPROX_TOP_COMPETITIONS_SQL = """
SELECT competition, COUNT(*) AS approx_rows, COUNT(*) / (SELECT COUNT(*) FROM game_reports) AS share
FROM game_reports GROUP BY competition
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM game_reports)
"""

STREAM_RUNNING_STANDINGS_SQL = LEAGUE_TOTALS_SQL + """
SELECT competition, season, team_code, games, wins, losses, points_for, points_against FROM t
"""


def score_corrections(reports: DataFrame) -> DataFrame:
    """Games whose first published score differs from the last one, and whether
    the outcome (home win, away win or tie) changed with it.

    Pulls without both scores are passed over. The first and last pull of a game
    are a grouped minimum and maximum, so repeats cost nothing after the map side.
    """
    pull = F.struct("pulled_at", score_int("local.score").alias("home"), score_int("road.score").alias("away"))
    scored = reports.where(score_present("local.score") & score_present("road.score"))
    ends = scored.groupBy("competition", F.col("Season").alias("season"), F.col("Gamecode").alias("gamecode")).agg(
        F.min(pull).alias("first"), F.max(pull).alias("last")
    )
    changed = (F.col("first.home") != F.col("last.home")) | (F.col("first.away") != F.col("last.away"))
    return ends.where(changed).select(
        "competition",
        "season",
        "gamecode",
        *[F.col(f"{end}.{side}").alias(f"{end}_{side}") for end in ("first", "last") for side in ("home", "away")],
        (
            F.signum(F.col("first.home") - F.col("first.away")) != F.signum(F.col("last.home") - F.col("last.away"))
        ).alias("result_changed"),
    )


SCORE_CORRECTIONS_SQL = f"""
WITH s AS (SELECT competition, Season AS season, Gamecode AS gamecode, pulled_at,
                  CAST(local.score AS INTEGER) AS h, CAST(road.score AS INTEGER) AS a
           FROM game_reports WHERE {_present_sql('local.score')} AND {_present_sql('road.score')}),
e AS (SELECT competition, season, gamecode, arg_min(h, pulled_at) AS first_home, arg_min(a, pulled_at) AS first_away,
             arg_max(h, pulled_at) AS last_home, arg_max(a, pulled_at) AS last_away
      FROM s GROUP BY competition, season, gamecode)
SELECT *, sign(first_home - first_away) <> sign(last_home - last_away) AS result_changed
FROM e WHERE first_home <> last_home OR first_away <> last_away
"""
