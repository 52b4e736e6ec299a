"""Seasons played again, against plain numpy on the same games."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from courtside.jobs import reports
from tests.conftest import tables
from tests.oracle import duckdb_rows

GAMES_SQL = """
SELECT competition, Season, local.club.code, road.club.code, CAST(local.score - road.score AS INTEGER) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY competition, Season, Gamecode ORDER BY pulled_at DESC) AS rn FROM game_reports)
WHERE rn = 1 AND local.club.code IS NOT NULL AND road.club.code IS NOT NULL
  AND local.score IS NOT NULL AND road.score IS NOT NULL AND NOT isnan(local.score) AND NOT isnan(road.score)
"""


def replayed(games: list[tuple], rng) -> dict[str, tuple]:
    """Wins, expected wins, share and chance of finishing first in one league."""
    clubs = sorted({c for h, a, _ in games for c in (h, a)})
    at = {c: k for k, c in enumerate(clubs)}
    home, away = (np.array([at[g[k]] for g in games]) for k in (0, 1))
    margin = np.array([g[2] for g in games], float)
    sides = np.zeros((len(games), len(clubs)))
    np.add.at(sides, (np.arange(len(games)), home), 1)
    np.add.at(sides, (np.arange(len(games)), away), -1)
    # The solution of least length sums to zero among clubs linked by games.
    ratings = np.linalg.lstsq(sides, margin - margin.mean(), rcond=None)[0]
    expected = margin.mean() + sides @ ratings
    spread = max(1.0, math.sqrt(((margin - expected) ** 2).mean()))
    chance = np.array([0.5 * math.erfc(-x / spread / math.sqrt(2)) for x in expected])
    count = lambda w, h: np.bincount(home, h, len(clubs)) + np.bincount(away, w, len(clubs))
    wins, hope = count(margin < 0, margin > 0), count(1 - chance, chance)
    first = np.zeros(len(clubs))
    for _ in range(4000):
        won = rng.random(len(games)) < chance
        final = count(~won, won)
        first += (final == final.max()) / (final == final.max()).sum() / 4000
    share = (wins == wins.max()) / (wins == wins.max()).sum()
    return {c: (wins[k], hope[k], share[k], first[k]) for c, k in at.items()}


def test_replayed_seasons_match_plain_numpy(spark):
    leagues, rng = defaultdict(list), np.random.default_rng(1)
    for competition, season, *game in duckdb_rows(tables("sf0.001"), GAMES_SQL)[1]:
        leagues[competition, season].append(game)
    want = {(*league, club): row for league, games in leagues.items() for club, row in replayed(games, rng).items()}
    rows = {(r[0], r[1], r[2]): r[3:] for r in reports.season_replay(spark, tables("sf0.001")).collect()}
    assert rows.keys() == want.keys() and len(rows) > 50
    for club, (wins, hope, share, first) in want.items():
        assert rows[club][0] == wins and rows[club][1] == pytest.approx(hope, abs=1e-6)
        assert rows[club][2] == pytest.approx(share) and abs(rows[club][3] - first) < 0.05
