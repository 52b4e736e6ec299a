"""Analyses along each club's season: form, running record, margins, streaks.

All windows are partitioned by (team_code, season): a partition is one
club's season, bounded by its schedule, so partitions stay small and many.
Measures that walk the same ordering are computed in one ``select`` so Spark
sorts each partition once and evaluates them in a single Window operator.

Order: by round (nulls last) then gamecode, or by game date (nulls last)
then gamecode, as each question states. Row-level results are returned
unsorted by default; ``ordered=True`` adds the presentation sort, which is a
global range shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import pct
from courtside.operators.ranking import with_rank
from courtside.operators.scan import split_running, split_runs, split_trailing

TEAM_SEASON = ["team_code", "season"]


# Rows tied on the stated order (repeated loads, repeated keys) are further
# ordered by these columns so that results do not depend on row placement.
TIE_BREAK = ["venue", "pts", "opp_pts", "margin", "win", "team"]


def by_club_season(question: Callable[..., DataFrame], fact: DataFrame) -> DataFrame:
    """``question`` over every club-season. Rows without a club code form one
    group per season that no schedule bounds, so these are split across tasks."""
    coded = F.col("team_code").isNotNull()
    return question(fact.where(coded)).unionByName(question(fact.where(~coded), split_groups=True))


def _order(first: str, last: str) -> list:
    cols = [first, "gamecode", *TIE_BREAK, last]
    return [F.col(c).asc_nulls_last() for c in cols]


def by_round() -> list:
    """Round order: round (nulls last), then gamecode, then the tie-breakers."""
    return _order("round", "game_date")


def by_date() -> list:
    """Date order: game date (nulls last), then gamecode, then the tie-breakers."""
    return _order("game_date", "round")


def _team_season(order) -> Window:
    return Window.partitionBy(*TEAM_SEASON).orderBy(*order)


def _running(order) -> Window:
    return _team_season(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _form(n: int):
    w = _team_season(by_date()).rowsBetween(1 - n, 0)
    games = F.count(F.lit(1)).over(w)
    return pct(F.sum("win").over(w), games), games


def _split_form(rows: DataFrame, n: int):
    """Rows with ``_trail_sum`` and ``_trail_rows`` of the last ``n`` games,
    computed with club-seasons split across tasks."""
    return split_trailing(rows, TEAM_SEASON, by_date(), F.col("win"), n)


def rolling_form(
    fact: DataFrame, n: int = 5, season: int | None = 2024, ordered: bool = False, split_groups: bool = False
) -> DataFrame:
    """Win % over each game and the previous ``n - 1`` of the same club-season,
    by date. Early rows use the shorter window, never NULL. The season filter
    is applied before the window and reaches the Parquet scan.
    ``split_groups`` spreads a club-season over several tasks."""
    rows = fact if season is None else fact.where(F.col("season") == season)
    if split_groups:
        out = _split_form(rows, n).select(
            "team_code", "season", "gamecode", "game_date", "round", "win",
            pct("_trail_sum", "_trail_rows").alias("rolling_5_form"),
        )
        return out.orderBy("team_code", *by_date()) if ordered else out
    form, _ = _form(n)
    out = rows.select(
        "team_code", "season", "gamecode", "game_date", "round", "win", form.alias("rolling_5_form")
    )
    if ordered:
        out = out.orderBy("team_code", *by_date())
    return out


ROLLING_FORM_SQL = """
SELECT team_code, season, gamecode, game_date, round, win,
       CAST((200 * SUM(win) OVER w + COUNT(*) OVER w) // (2 * COUNT(*) OVER w) AS BIGINT) AS rolling_5_form
FROM team_games WHERE season = 2024
WINDOW w AS (PARTITION BY team_code, season ORDER BY game_date NULLS LAST, gamecode, venue NULLS LAST, pts NULLS LAST, opp_pts NULLS LAST, margin NULLS LAST, win NULLS LAST, team NULLS LAST, round NULLS LAST
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def form_over_time(
    fact: DataFrame,
    n: int = 5,
    hot: int = 80,
    cold: int = 20,
    ordered: bool = False,
    split_groups: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rolling ``n``-game form for every season, tagged 'hot', 'cold' or 'neutral'.

    A window shorter than ``n`` games is always 'neutral'. ``split_groups``
    spreads a club-season over several tasks. Columns named in ``keep`` are
    carried along.
    """
    if split_groups:
        rows = _split_form(fact, n)
        form, games = pct("_trail_sum", "_trail_rows"), F.col("_trail_rows")
    else:
        rows = fact
        form, games = _form(n)
    state = (
        F.when(games < n, "neutral")
        .when(form >= hot, "hot")
        .when(form <= cold, "cold")
        .otherwise("neutral")
    )
    out = rows.select(
        "team_code",
        "season",
        "gamecode",
        "game_date",
        "round",
        "win",
        form.alias("rolling_form"),
        state.alias("form_state"),
        *keep,
    )
    if ordered:
        out = out.orderBy("team_code", "season", *by_date())
    return out


FORM_OVER_TIME_SQL = """
WITH f AS (
  SELECT team_code, season, gamecode, game_date, round, win,
         CAST((200 * SUM(win) OVER w + COUNT(*) OVER w) // (2 * COUNT(*) OVER w) AS BIGINT) AS rolling_form,
         COUNT(*) OVER w AS n
  FROM team_games
  WINDOW w AS (PARTITION BY team_code, season ORDER BY game_date NULLS LAST, gamecode, venue NULLS LAST, pts NULLS LAST, opp_pts NULLS LAST, margin NULLS LAST, win NULLS LAST, team NULLS LAST, round NULLS LAST
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT team_code, season, gamecode, game_date, round, win, rolling_form,
       CASE WHEN n < 5 THEN 'neutral' WHEN rolling_form >= 80 THEN 'hot'
            WHEN rolling_form <= 20 THEN 'cold' ELSE 'neutral' END AS form_state
FROM f
"""


def running_record(fact: DataFrame, ordered: bool = False, split_groups: bool = False) -> DataFrame:
    """Cumulative wins and losses through each club's season in round order.

    Any non-win is a loss, ties included. ``team_name`` is the row's own name.
    With ``split_groups`` a club-season is not kept in one task: rows are
    range-partitioned along the order and chunk totals carried forward
    (``operators.scan``); the result is the same.
    """
    if split_groups:
        out = split_running(
            fact,
            TEAM_SEASON,
            by_round(),
            {"cumulative_wins": F.col("win").cast("long"), "_rows": F.lit(1).cast("long")},
        ).select(
            "team_code",
            F.col("team").alias("team_name"),
            "season",
            "round",
            "gamecode",
            "win",
            F.col("cumulative_wins").cast("long"),
            (F.col("_rows") - F.col("cumulative_wins")).cast("long").alias("cumulative_losses"),
        )
        return out.orderBy("team_code", "season", *by_round()) if ordered else out
    w = _running(by_round())
    wins = F.sum("win").over(w).cast("long")
    rows = F.count(F.lit(1)).over(w)
    out = fact.select(
        "team_code",
        F.col("team").alias("team_name"),
        "season",
        "round",
        "gamecode",
        "win",
        wins.alias("cumulative_wins"),
        (rows - wins).cast("long").alias("cumulative_losses"),
    )
    if ordered:
        out = out.orderBy("team_code", "season", *by_round())
    return out


RUNNING_RECORD_SQL = """
SELECT team_code, team AS team_name, season, round, gamecode, win,
       CAST(SUM(win) OVER w AS BIGINT) AS cumulative_wins,
       CAST(COUNT(*) OVER w - SUM(win) OVER w AS BIGINT) AS cumulative_losses
FROM team_games
WINDOW w AS (PARTITION BY team_code, season ORDER BY round NULLS LAST, gamecode, venue NULLS LAST, pts NULLS LAST, opp_pts NULLS LAST, margin NULLS LAST, win NULLS LAST, team NULLS LAST, game_date NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def margin_swings(fact: DataFrame, ordered: bool = False, split_groups: bool = False) -> DataFrame:
    """Previous game's margin, the change from it and the running point
    differential through each club's season, in round order.

    ``split_groups`` spreads a club-season over several tasks, as for
    :func:`running_record`.
    """
    if split_groups:
        scanned = split_running(
            fact,
            TEAM_SEASON,
            by_round(),
            {"cumulative_margin": F.col("margin").cast("long")},
            previous={"prev_margin": "margin"},
        )
        out = scanned.select(
            "team_code",
            "season",
            "round",
            "gamecode",
            "margin",
            "prev_margin",
            (F.col("margin") - F.col("prev_margin")).cast("int").alias("margin_change"),
            "cumulative_margin",
        )
        return out.orderBy("team_code", "season", *by_round()) if ordered else out
    prev = F.lag("margin").over(_team_season(by_round()))
    out = fact.select(
        "team_code",
        "season",
        "round",
        "gamecode",
        "margin",
        prev.alias("prev_margin"),
        (F.col("margin") - prev).cast("int").alias("margin_change"),
        F.sum("margin").over(_running(by_round())).cast("long").alias("cumulative_margin"),
    )
    if ordered:
        out = out.orderBy("team_code", "season", *by_round())
    return out


MARGIN_SWINGS_SQL = """
SELECT team_code, season, round, gamecode, margin,
       LAG(margin) OVER w0 AS prev_margin,
       margin - LAG(margin) OVER w0 AS margin_change,
       CAST(SUM(margin) OVER w AS BIGINT) AS cumulative_margin
FROM team_games
WINDOW w0 AS (PARTITION BY team_code, season ORDER BY round NULLS LAST, gamecode, venue NULLS LAST, pts NULLS LAST, opp_pts NULLS LAST, margin NULLS LAST, win NULLS LAST, team NULLS LAST, game_date NULLS LAST),
       w AS (PARTITION BY team_code, season ORDER BY round NULLS LAST, gamecode, venue NULLS LAST, pts NULLS LAST, opp_pts NULLS LAST, margin NULLS LAST, win NULLS LAST, team NULLS LAST, game_date NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- streaks -------------------------------------------------------------------


def _runs(fact: DataFrame) -> DataFrame:
    """Label each row with the run of equal ``win`` values it belongs to.

    One window sort per club-season: the change flag, the running run number
    and the row position all use the same ordering.
    """
    w = _team_season(by_round())
    changed = F.when(F.lag("win").over(w).eqNullSafe(F.col("win")), 0).otherwise(1)
    flagged = fact.select(
        *TEAM_SEASON, "round", "win", changed.alias("_new"), F.row_number().over(w).alias("_pos")
    )
    run = F.sum("_new").over(_running([F.col("_pos")]))
    return flagged.select(*TEAM_SEASON, "round", "win", "_pos", run.alias("_run"))


def _run_lengths(fact: DataFrame) -> DataFrame:
    """One row per run: its value, length and the round of its last row.

    ``max_by`` over whole-number columns keeps this a hash aggregate.
    """
    return _runs(fact).groupBy(*TEAM_SEASON, "_run").agg(
        F.first("win").alias("win"),
        F.count(F.lit(1)).alias("length"),
        F.max_by("round", "_pos").alias("last_round"),
    )


def _split_streaks(fact: DataFrame) -> DataFrame:
    ordered_rows = fact.select(*TEAM_SEASON, "round", "gamecode", "game_date", *TIE_BREAK)
    return split_runs(ordered_rows, TEAM_SEASON, by_round(), "win", "round")


def longest_win_streak(fact: DataFrame, split_groups: bool = False) -> DataFrame:
    """Longest run of consecutive wins and of consecutive non-wins per club-season,
    in round order; 0 when a club-season has no such row. ``split_groups``
    spreads a club-season over several tasks."""
    if split_groups:
        return _split_streaks(fact).select(
            *TEAM_SEASON,
            F.col("rows").cast("long").alias("games"),
            F.col("longest_win").cast("long").alias("longest_win_streak"),
            F.col("longest_other").cast("long").alias("longest_losing_streak"),
        )
    runs = _run_lengths(fact)
    return runs.groupBy(*TEAM_SEASON).agg(
        F.sum("length").cast("long").alias("games"),
        F.coalesce(F.max(F.when(F.col("win") == 1, F.col("length"))), F.lit(0)).cast("long").alias(
            "longest_win_streak"
        ),
        F.coalesce(F.max(F.when(F.col("win") != 1, F.col("length"))), F.lit(0)).cast("long").alias(
            "longest_losing_streak"
        ),
    )


def current_streak(fact: DataFrame, split_groups: bool = False) -> DataFrame:
    """Each club's streak at the end of its season by round: 'W' or 'L' and
    length. ``split_groups`` spreads a club-season over several tasks."""
    if split_groups:
        return _split_streaks(fact).select(
            *TEAM_SEASON,
            F.col("final_label").alias("last_round"),
            F.when(F.col("final_value") == 1, "W").otherwise("L").alias("streak_type"),
            F.col("final_length").cast("long").alias("streak_length"),
        )
    runs = _run_lengths(fact)
    last = runs.groupBy(*TEAM_SEASON).agg(
        F.max_by("last_round", "_run").alias("last_round"),
        F.max_by("win", "_run").alias("win"),
        F.max_by("length", "_run").alias("length"),
    )
    return last.select(
        *TEAM_SEASON,
        "last_round",
        F.when(F.col("win") == 1, "W").otherwise("L").alias("streak_type"),
        F.col("length").cast("long").alias("streak_length"),
    )


# --- postponed games ------------------------------------------------------------


def postponed_games(fact: DataFrame, split_groups: bool = False) -> DataFrame:
    """Team games whose position by date differs from their position by round.

    Rows equal in season, gamecode, team_code and venue count once. Both
    positions come from one pass over each club-season; with
    ``split_groups`` each position is a running count split across tasks.
    """
    games = fact.groupBy("season", "gamecode", "team_code", "venue").agg(
        F.min("round").alias("round"), F.min("game_date").alias("game_date")
    )
    if split_groups:
        gc, venue = F.col("gamecode").asc_nulls_last(), F.col("venue").asc_nulls_last()
        one = {"round_position": F.lit(1).cast("long")}
        by_r = split_running(games, TEAM_SEASON, [F.col("round").asc_nulls_last(), gc, venue], one)
        by_d = split_running(
            games, TEAM_SEASON, [F.col("game_date").asc_nulls_last(), gc, venue], {"date_position": F.lit(1).cast("long")}
        )
        keys = ["season", "gamecode", "team_code", "venue"]
        pos = by_r.join(
            by_d.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "date_position"),
            [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys],
        ).select("team_code", "season", "gamecode", "round", "game_date", "round_position", "date_position")
        return pos.where(F.col("round_position") != F.col("date_position"))
    gc, venue = F.col("gamecode").asc_nulls_last(), F.col("venue").asc_nulls_last()
    round_pos = F.row_number().over(_team_season([F.col("round").asc_nulls_last(), gc, venue]))
    date_pos = F.row_number().over(_team_season([F.col("game_date").asc_nulls_last(), gc, venue]))
    pos = games.select(
        "team_code",
        "season",
        "gamecode",
        "round",
        "game_date",
        round_pos.cast("long").alias("round_position"),
        date_pos.cast("long").alias("date_position"),
    )
    return pos.where(F.col("round_position") != F.col("date_position"))


POSTPONED_GAMES_SQL = """
WITH g AS (
  SELECT season, gamecode, team_code, venue, MIN(round) AS round, MIN(game_date) AS game_date
  FROM team_games GROUP BY season, gamecode, team_code, venue),
p AS (
  SELECT team_code, season, gamecode, round, game_date,
         CAST(ROW_NUMBER() OVER (PARTITION BY team_code, season ORDER BY round NULLS LAST, gamecode, venue) AS BIGINT) AS round_position,
         CAST(ROW_NUMBER() OVER (PARTITION BY team_code, season ORDER BY game_date NULLS LAST, gamecode, venue) AS BIGINT) AS date_position
  FROM g)
SELECT * FROM p WHERE round_position <> date_position
"""


# --- standings after every round --------------------------------------------------


def standings_by_round(fact: DataFrame) -> DataFrame:
    """Standings of every club after each round of its season.

    For each season, each round played in it and each club with rows in it:
    games and wins through that round, and the position (1 plus the number of
    clubs with strictly more wins). A club with no game yet shows 0 and 0.

    Rows are totalled per (club, season, round) first; the grid of rounds by
    clubs is the result's own size. Running totals walk each club-season;
    positions come from a histogram of win counts per (season, round).
    """
    rows = fact.where(F.col("round").isNotNull())
    per_round = rows.groupBy("season", "team_code", "round").agg(
        F.count(F.lit(1)).alias("g"), F.sum("win").cast("long").alias("w")
    )
    rounds = per_round.select("season", "round").distinct()
    clubs = per_round.select("season", "team_code").distinct()
    grid = clubs.join(rounds, "season", "inner")
    played = per_round.select(
        F.col("season").alias("_s"), F.col("team_code").alias("_t"), F.col("round").alias("_r"), "g", "w"
    )
    cond = [
        F.col("season") == F.col("_s"),
        F.col("round") == F.col("_r"),
        F.col("team_code").eqNullSafe(F.col("_t")),
    ]
    filled = grid.join(played, cond, "left").select(
        "season",
        "round",
        "team_code",
        F.coalesce(F.col("g"), F.lit(0)).alias("g"),
        F.coalesce(F.col("w"), F.lit(0)).alias("w"),
    )
    w = _running([F.col("round").asc()])
    totals = filled.select(
        "season",
        "round",
        "team_code",
        F.sum("g").over(w).cast("long").alias("games"),
        F.sum("w").over(w).cast("long").alias("wins"),
    )
    return with_rank(totals, ["season", "round"], "wins", descending=True, rank_col="position")


STANDINGS_BY_ROUND_SQL = """
WITH r AS (SELECT season, team_code, round, COUNT(*) AS g, SUM(win) AS w
           FROM team_games WHERE round IS NOT NULL GROUP BY season, team_code, round),
grid AS (SELECT c.season, c.team_code, d.round
         FROM (SELECT DISTINCT season, team_code FROM r) c
         JOIN (SELECT DISTINCT season, round FROM r) d ON c.season = d.season),
t AS (SELECT grid.season, grid.round, grid.team_code,
             CAST((SELECT COALESCE(SUM(g), 0) FROM r WHERE r.season = grid.season AND r.team_code IS NOT DISTINCT FROM grid.team_code AND r.round <= grid.round) AS BIGINT) AS games,
             CAST((SELECT COALESCE(SUM(w), 0) FROM r WHERE r.season = grid.season AND r.team_code IS NOT DISTINCT FROM grid.team_code AND r.round <= grid.round) AS BIGINT) AS wins
      FROM grid)
SELECT season, round, team_code, games, wins,
       CAST(RANK() OVER (PARTITION BY season, round ORDER BY wins DESC) AS BIGINT) AS position
FROM t
"""


# Runs of equal win values in round order, for the streak statements.
_RUNS_SQL = """
WITH o AS (
  SELECT team_code, season, round, win,
         ROW_NUMBER() OVER (PARTITION BY team_code, season ORDER BY round NULLS LAST, gamecode, venue NULLS LAST,
                            pts NULLS LAST, opp_pts NULLS LAST, margin NULLS LAST, win NULLS LAST, team NULLS LAST,
                            game_date NULLS LAST) AS pos
  FROM team_games),
g AS (SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY team_code, season, win ORDER BY pos) AS grp FROM o),
runs AS (SELECT team_code, season, win, grp, COUNT(*) AS len, MAX(pos) AS last_pos,
                arg_max_null(round, pos) AS last_round
         FROM g GROUP BY team_code, season, win, grp)
"""

LONGEST_WIN_STREAK_SQL = _RUNS_SQL + """
SELECT team_code, season, CAST(SUM(len) AS BIGINT) AS games,
       CAST(COALESCE(MAX(len) FILTER (WHERE win = 1), 0) AS BIGINT) AS longest_win_streak,
       CAST(COALESCE(MAX(len) FILTER (WHERE win <> 1), 0) AS BIGINT) AS longest_losing_streak
FROM runs GROUP BY team_code, season
"""

CURRENT_STREAK_SQL = _RUNS_SQL + """
SELECT team_code, season, arg_max_null(last_round, last_pos) AS last_round,
       CASE WHEN arg_max(win, last_pos) = 1 THEN 'W' ELSE 'L' END AS streak_type,
       CAST(arg_max(len, last_pos) AS BIGINT) AS streak_length
FROM runs GROUP BY team_code, season
"""
