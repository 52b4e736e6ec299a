"""Streak questions against a plain Python walk over each club-season."""

from __future__ import annotations

from collections import defaultdict

import pytest

from courtside.jobs import analyses
from courtside.plans.sequences import TIE_BREAK
from courtside.sources.tables import read_fact
from tests.conftest import tables


def _key(r):
    def k(v):
        return (v is None, v if v is not None else 0)

    return (k(r.round), k(r.gamecode), *[k(getattr(r, c)) for c in TIE_BREAK], k(r.game_date))


def _walk(spark, folder):
    seasons = defaultdict(list)
    for r in read_fact(spark, folder).collect():
        seasons[(r.team_code, r.season)].append(r)
    out = {}
    for key, rows in seasons.items():
        rows.sort(key=_key)
        runs = []
        for r in rows:
            if runs and runs[-1][0] == r.win:
                runs[-1][1] += 1
            else:
                runs.append([r.win, 1])
        longest_w = max([n for w, n in runs if w == 1], default=0)
        longest_l = max([n for w, n in runs if w != 1], default=0)
        last_w, last_n = runs[-1]
        out[key] = (len(rows), longest_w, longest_l, rows[-1].round, "W" if last_w == 1 else "L", last_n)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaks_match_a_walk(spark, scale):
    folder = tables(scale)
    expected = _walk(spark, folder)
    longest = {
        (r.team_code, r.season): (r.games, r.longest_win_streak, r.longest_losing_streak)
        for r in analyses.longest_win_streak(spark, folder).collect()
    }
    current = {
        (r.team_code, r.season): (r.last_round, r.streak_type, r.streak_length)
        for r in analyses.current_streak(spark, folder).collect()
    }
    assert set(longest) == set(expected) == set(current)
    for key, (games, lw, ll, last_round, kind, length) in expected.items():
        assert longest[key] == (games, lw, ll)
        assert current[key] == (last_round, kind, length)
