"""One shared aggregate of fact rows per team (or team-season).

Every grouped analysis reads the same set of counts and sums, so they are
defined once here. Catalyst prunes the ones a caller does not select.

The representative team name is ``max(team)``, the greatest display name in
binary order. A string maximum cannot use Spark's hash aggregate and would
force a sort of every input row, so rows are first totalled per
``(keys, team)`` with a hash aggregate (map-side combine, few rows left), and
only then reduced per key with the name maximum over that small remainder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM_SEASON = ["team_code", "season"]
TEAM = ["team_code"]

# Close games are decided by at most this many points; a tie is close.
CLOSE_MARGIN = 5


def _counts(close_margin: int) -> dict:
    win = F.col("win") == 1
    home = F.col("venue") == "home"
    away = F.col("venue") == "away"
    margin = F.col("margin")
    has_margin = margin.isNotNull()
    close = has_margin & (F.abs(margin) <= close_margin)
    decided = has_margin & (F.abs(margin) > close_margin)
    has_opp = F.col("opp_pts").isNotNull()

    def n(cond):
        return F.count_if(cond)

    def total(value, cond=None):
        v = F.col(value) if isinstance(value, str) else value
        if cond is not None:
            v = F.when(cond, v)
        return F.coalesce(F.sum(v.cast("long")), F.lit(0).cast("long"))

    return {
        "games": F.count(F.lit(1)),
        "wins": total("win"),
        "home_games": n(home),
        "home_wins": n(home & win),
        "away_games": n(away),
        "away_wins": n(away & win),
        "close_games": n(close),
        "close_wins": n(close & win),
        "decided_games": n(decided),
        "decided_wins": n(decided & win),
        "margin_games": n(has_margin),
        "margin_sum": total("margin", has_margin),
        "home_margin_games": n(home & has_margin),
        "home_margin_sum": total("margin", home & has_margin),
        "away_margin_games": n(away & has_margin),
        "away_margin_sum": total("margin", away & has_margin),
        "pts_sum": total("pts"),
        "home_pts_sum": total("pts", home),
        "away_pts_sum": total("pts", away),
        "opp_pts_games": n(has_opp),
        "opp_pts_sum": total("opp_pts", has_opp),
        "scored_pts_sum": total("pts", has_opp),
    }


def tally(
    fact: DataFrame, keys: Sequence[str] = TEAM_SEASON, close_margin: int = CLOSE_MARGIN
) -> DataFrame:
    """Counts and sums of fact rows per ``keys``, with ``team_name = max(team)``.

    Every row counts, repeated loads included; a NULL key is a group of its own.
    Columns: keys, team_name, games, wins, home_games, home_wins, away_games,
    away_wins, close_games, close_wins, decided_games, decided_wins,
    margin_games, margin_sum, home/away margin games and sums, pts_sum,
    home/away pts sums, opp_pts_games, opp_pts_sum and scored_pts_sum (own
    points over rows with a known opponent score).
    """
    keys = list(keys)
    measures = _counts(close_margin)
    by_name = fact.groupBy(*keys, "team").agg(*[e.alias(k) for k, e in measures.items()])
    return by_name.groupBy(*keys).agg(
        F.max("team").alias("team_name"),
        *[F.sum(k).cast("long").alias(k) for k in measures],
    )
