"""A club's mean of season rates is exact for long histories and large seasons."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

from courtside.plans.seasons import with_own_baseline


def away_from_zero(x: Fraction) -> int:
    return int(math.copysign(math.floor(abs(x) + Fraction(1, 2)), x))


def test_baseline_matches_exact_fractions(spark):
    rng = random.Random(7)
    clubs = {}
    for i in range(150):
        most = rng.choice([3, 40, 10**9])
        sizes = [rng.randint(1, most) for _ in range(rng.choice([1, 2, 5, 60]))]
        clubs[f"random{i}"] = [(rng.randint(0, n), n) for n in sizes]
    # Means that lie exactly on a half, or next to one, and thirds that add up to a whole.
    clubs["half"] = [(1, 200), (0, 7)] + [(1, 100), (0, 3)]
    clubs["tie"] = [(23, 40)] * 60
    clubs["thirds"] = [(1, 3), (2, 3), (1, 3), (2, 3)] * 15
    clubs["sevenths"] = [(1, 7), (2, 7), (4, 7), (1, 200), (199, 200), (1, 100)]
    big = 10**9 + 7
    clubs["near"] = [(115 * 10**7, 2 * 10**9), (1, big), (big - 1, big), (0, 1)]
    clubs["just_below"] = [(574999999, 10**9), (575000000, 10**9)]
    rows = [(c, w, n) for c, seasons in clubs.items() for w, n in seasons]
    got = defaultdict(list)
    for r in with_own_baseline(spark.createDataFrame(rows, "team_code STRING, wins BIGINT, games BIGINT")).collect():
        got[r.team_code].append((r.wins, r.games, r.career_avg_win_pct, r.diff_from_own_avg))
    for club, seasons in clubs.items():
        mean = sum(Fraction(w, n) for w, n in seasons) / len(seasons)
        expected = [(w, n, away_from_zero(100 * mean), away_from_zero(100 * (Fraction(w, n) - mean))) for w, n in seasons]
        assert sorted(got[club]) == sorted(expected), club
