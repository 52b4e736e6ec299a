"""Reports to fact rows: normalise, unpivot, drop unplayed, outcome, dates.

A landed report holds one game with a home side (``local``) and an away side
(``road``). The fact holds one row per side that scored. The steps below are
narrow transformations only: together they form one scan and one stage with
no shuffle. The unpivot emits both sides from a single scan with ``inline``
rather than scanning twice and taking a union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import kickoff_local, score_int
from courtside.schemas import FACT_COLUMNS

GAME_KEYS = ["season", "gamecode", "round", "phase", "game_date"]
SIDE_COLUMNS = ["team", "team_code", "pts", "opp", "opp_code", "opp_pts", "venue"]


def normalize_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep and rename the eleven fields of a nested report; scores become INT.

    NaN and NULL scores become NULL. ``game_date`` is still the landed text.
    Columns named in ``keep`` (such as ``competition``) are carried along.
    """
    return reports.select(
        F.col("Season").alias("season"),
        F.col("Gamecode").alias("gamecode"),
        F.col("Round").alias("round"),
        F.col("phaseType.name").alias("phase"),
        F.col("date").alias("game_date"),
        F.col("local.club.code").alias("home_code"),
        F.col("local.club.name").alias("home_name"),
        score_int("local.score").alias("home_score"),
        F.col("road.club.code").alias("away_code"),
        F.col("road.club.name").alias("away_name"),
        score_int("road.score").alias("away_score"),
        *keep,
    )


def normalize_flat_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`normalize_reports` for flat reports (``local_club_code`` ...)."""
    return reports.select(
        F.col("Season").alias("season"),
        F.col("Gamecode").alias("gamecode"),
        F.col("Round").alias("round"),
        F.col("phase_type_name").alias("phase"),
        F.col("date").alias("game_date"),
        F.col("local_club_code").alias("home_code"),
        F.col("local_club_name").alias("home_name"),
        score_int("local_score").alias("home_score"),
        F.col("road_club_code").alias("away_code"),
        F.col("road_club_name").alias("away_name"),
        score_int("road_score").alias("away_score"),
        *keep,
    )


def _side(own: str, other: str, venue: str):
    return F.struct(
        F.col(f"{own}_name").alias("team"),
        F.col(f"{own}_code").alias("team_code"),
        F.col(f"{own}_score").alias("pts"),
        F.col(f"{other}_name").alias("opp"),
        F.col(f"{other}_code").alias("opp_code"),
        F.col(f"{other}_score").alias("opp_pts"),
        F.lit(venue).alias("venue"),
    )


def unpivot_sides(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A home row and an away row per game, own and opponent fields swapped."""
    return games.select(
        *GAME_KEYS,
        *keep,
        F.inline(F.array(_side("home", "away", "home"), _side("away", "home", "away"))),
    )


def drop_unplayed(sides: DataFrame) -> DataFrame:
    """Keep rows whose own score is present; a missing opponent score stays."""
    return sides.where(F.col("pts").isNotNull())


def with_outcome(sides: DataFrame) -> DataFrame:
    """Add ``win`` (1 only when strictly more points than a known opponent
    score) and ``margin`` (NULL when the opponent score is missing)."""
    pts, opp = F.col("pts"), F.col("opp_pts")
    return sides.withColumns(
        {
            "win": F.when(opp.isNotNull() & (pts > opp), 1).otherwise(0).cast("int"),
            "margin": (pts - opp).cast("int"),
        }
    )


def parse_game_dates(rows: DataFrame) -> DataFrame:
    """Rows whose date text is a real ``yyyy-MM-ddTHH:mm:ss``, with ``game_date``
    as local TIMESTAMP_NTZ. Other rows are left out; see :func:`date_rejects`."""
    parsed = rows.withColumn("game_date", kickoff_local("game_date"))
    return parsed.where(F.col("game_date").isNotNull())


def date_rejects(rows: DataFrame) -> DataFrame:
    """Rows :func:`parse_game_dates` leaves out, with the landed text in
    ``date_text`` and the reason, for the quarantine."""
    return (
        rows.where(kickoff_local("game_date").isNull())
        .withColumnRenamed("game_date", "date_text")
        .withColumn("reason", F.lit("bad_date"))
    )


def played_sides(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised games to played team rows with outcome; dates still text."""
    return with_outcome(drop_unplayed(unpivot_sides(games, keep)))


def fact_from_games(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalised games to fact rows, in fact column order, then ``keep``."""
    return parse_game_dates(played_sides(games, keep)).select(*FACT_COLUMNS, *keep)


def quarantine_from_games(games: DataFrame) -> DataFrame:
    """Played team rows of normalised games that cannot enter the fact."""
    return date_rejects(played_sides(games))


def sides_with_reason(games: DataFrame, keep: Sequence[str] = (), whole_games: bool = False) -> DataFrame:
    """All played team rows of normalised games, told apart by ``reason``: null for rows of
    the fact, ``bad_date`` for those whose date text (in ``date_text``) isn't a real one
    and, if the fact is to hold ``whole_games`` only, ``single_row`` for a lone side."""
    rows = played_sides(games, keep).withColumnRenamed("game_date", "date_text").withColumn("game_date", kickoff_local("date_text"))
    reason = F.when(F.col("game_date").isNull(), "bad_date")
    if whole_games:
        reason = reason.when(F.col("opp_pts").isNull(), "single_row")
    return rows.select(*FACT_COLUMNS, *keep, "date_text", reason.alias("reason"))


def fact_from_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nested landed reports to fact rows (every landed row counts)."""
    return fact_from_games(normalize_reports(reports, keep), keep)


def fact_from_flat_reports(reports: DataFrame) -> DataFrame:
    """Flat landed reports to fact rows (every landed row counts)."""
    return fact_from_games(normalize_flat_reports(reports))


def games_sql(source: str, flat: bool, keep: str = "") -> str:
    """DuckDB statement normalising one report table into games; ``keep`` names
    further columns."""
    if flat:
        fields = {
            "phase": "phase_type_name",
            "home_code": "local_club_code",
            "home_name": "local_club_name",
            "home_score": "local_score",
            "away_code": "road_club_code",
            "away_name": "road_club_name",
            "away_score": "road_score",
        }
    else:
        fields = {
            "phase": "phaseType.name",
            "home_code": "local.club.code",
            "home_name": "local.club.name",
            "home_score": "local.score",
            "away_code": "road.club.code",
            "away_name": "road.club.name",
            "away_score": "road.score",
        }

    def score(c):
        return f"CAST(CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE {c} END AS INTEGER)"

    return f"""SELECT Season AS season, Gamecode AS gamecode, Round AS round, {fields['phase']} AS phase,
       date AS game_date, {fields['home_code']} AS home_code, {fields['home_name']} AS home_name,
       {score(fields['home_score'])} AS home_score, {fields['away_code']} AS away_code,
       {fields['away_name']} AS away_name, {score(fields['away_score'])} AS away_score{keep and ", " + keep}
FROM {source}"""


def sides_sql(games: str, keep: str = "") -> str:
    """DuckDB statement giving a home and an away row per game."""
    more = keep and ", " + keep
    return f"""SELECT season, gamecode, round, phase, game_date, home_name AS team, home_code AS team_code,
       home_score AS pts, away_name AS opp, away_code AS opp_code, away_score AS opp_pts, 'home' AS venue{more} FROM {games}
UNION ALL
SELECT season, gamecode, round, phase, game_date, away_name, away_code, away_score, home_name, home_code,
       home_score, 'away'{more} FROM {games}"""


# The fact's columns as fields of a DuckDB struct, from a home or away row.
FACT_SQL_COLUMNS = """'season': season, 'gamecode': gamecode, 'round': round, 'phase': phase,
                    'game_date': CAST(strptime(game_date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP),
                    'team': team, 'team_code': team_code, 'pts': pts, 'opp': opp, 'opp_code': opp_code,
                    'opp_pts': opp_pts, 'venue': venue,
                    'win': CASE WHEN pts > opp_pts THEN 1 ELSE 0 END, 'margin': pts - opp_pts"""


_OUTCOME_SQL = """SELECT *, CASE WHEN opp_pts IS NOT NULL AND pts > opp_pts THEN 1 ELSE 0 END AS win,
       pts - opp_pts AS margin FROM played"""

_FACT_SQL = """SELECT season, gamecode, round, phase,
       CAST(strptime(game_date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS game_date,
       team, team_code, pts, opp, opp_code, opp_pts, venue, win, margin
FROM outcome
WHERE regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(game_date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL"""


def _chain_sql(games: str, last: str, prefix: str = "WITH ") -> str:
    return f"""{prefix}games AS ({games}),
sides AS ({sides_sql('games')}),
played AS (SELECT * FROM sides WHERE pts IS NOT NULL),
outcome AS ({_OUTCOME_SQL})
{last}"""


def fact_sql_over(games: str) -> str:
    """DuckDB tail turning a games statement into fact rows; continues a WITH list."""
    return _chain_sql(games, _FACT_SQL, prefix=", ")


NORMALIZE_REPORTS_SQL = games_sql("game_reports", flat=False)
UNPIVOT_SIDES_SQL = f"WITH games AS ({NORMALIZE_REPORTS_SQL})\n{sides_sql('games')}"
DROP_UNPLAYED_SQL = _chain_sql(NORMALIZE_REPORTS_SQL, "SELECT * FROM played")
WITH_OUTCOME_SQL = _chain_sql(NORMALIZE_REPORTS_SQL, "SELECT * FROM outcome")
FACT_FROM_REPORTS_SQL = _chain_sql(NORMALIZE_REPORTS_SQL, _FACT_SQL)
FACT_FROM_FLAT_REPORTS_SQL = _chain_sql(games_sql("game_reports_flat", flat=True), _FACT_SQL)
FACT_FROM_ALL_REPORTS_SQL = _chain_sql(
    games_sql("game_reports", flat=False) + "\nUNION ALL\n" + games_sql("game_reports_flat", flat=True), _FACT_SQL
)
