"""Golden values on a ten-game table built in the test.

The games are made up for the test. They cover a rename between seasons,
game codes reused across seasons, margins of exactly 5 and 6, a postponed
game, a tie, an unplayed game and a club-season with no away or close game.
Expected values were worked out by hand with exact fractions.
"""

from __future__ import annotations

import pytest

from courtside.operators import dims, reshape
from courtside.plans import seasons, sequences
from courtside.schemas import GAMES_SCHEMA

GAMES = [
    (2023, 1, 1, "Regular Season", "2023-10-05T20:00:00", "AAA", "Alpha", 80, "BBB", "Beta", 75),
    (2023, 2, 2, "Regular Season", "2023-10-12T20:00:00", "BBB", "Beta", 90, "AAA", "Alpha", 84),
    (2023, 3, 3, "Playoffs", "2023-10-19T20:00:00", "CCC", "Gamma", 60, "AAA", "Alpha", 80),
    (2024, 1, 1, "Regular Season", "2024-10-03T20:00:00", "AAA", "Acme Alpha", 88, "BBB", "Beta", 70),
    (2024, 2, 2, "Regular Season", "2024-11-20T20:00:00", "BBB", "Beta", 81, "AAA", "Acme Alpha", 80),
    (2024, 3, 3, "Regular Season", "2024-10-17T20:00:00", "AAA", "Acme Alpha", 77, "CCC", "Gamma", 77),
    (2024, 4, 4, "Regular Season", "2024-10-24T20:00:00", "CCC", "Gamma", 70, "AAA", "Acme Alpha", 73),
    (2024, 5, 5, "Regular Season", "2024-10-31T20:00:00", "AAA", "Acme Alpha", 95, "BBB", "Beta", 85),
    (2024, 6, 6, "Regular Season", "2024-11-07T20:00:00", "CCC", "Gamma", 82, "AAA", "Acme Alpha", 72),
    (2024, 7, 7, "Regular Season", "2024-11-28T20:00:00", "BBB", "Beta", None, "CCC", "Gamma", None),
]


@pytest.fixture(scope="module")
def fact(spark):
    games = spark.createDataFrame(GAMES, GAMES_SCHEMA)
    return reshape.fact_from_games(games).cache()


def by_key(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_fact_and_dimensions(fact):
    assert fact.count() == 18
    assert dims.team_aliases(fact).count() == 4
    names = {r.team_code: r.team_name for r in dims.team_dimension(fact).collect()}
    assert names == {"AAA": "Alpha", "BBB": "Beta", "CCC": "Gamma"}
    labels = {r.season: r.season_label for r in dims.season_dimension(fact).collect()}
    assert labels == {2023: "2023-24", 2024: "2024-25"}


def test_team_season_values(fact):
    q1 = by_key(seasons.win_pct_by_season_code(fact), "team_code", "season")
    q3 = by_key(seasons.venue_splits(fact), "team_code", "season")
    q8 = by_key(seasons.season_vs_baseline(fact), "team_code", "season")
    q10 = by_key(seasons.clutch_performance(fact), "team_code", "season")
    q4a = by_key(seasons.season_standings(fact), "team_code", "season")
    q4b = by_key(seasons.team_season_ranks(fact), "team_code", "season")
    expected = {
        # team, season: games, Q1, home, away, clutch, share, clutch win, base, diff, Q4a, Q4b
        ("AAA", 2023): (3, 66.7, 100, 50, 1, 33, 100, 58, 8, 1, 2),
        ("AAA", 2024): (6, 50.0, 67, 33, 3, 50, 33, 58, -8, 1, 1),
        ("BBB", 2023): (2, 50.0, 100, 0, 1, 50, 0, 42, 8, 2, 2),
        ("BBB", 2024): (3, 33.3, 100, 0, 1, 33, 100, 42, -8, 2, 1),
        ("CCC", 2023): (1, 0.0, 0, None, 0, 0, None, 17, -17, 3, 1),
        ("CCC", 2024): (3, 33.3, 50, 0, 2, 67, 0, 17, 17, 2, 2),
    }
    for key, (games, wp, home, away, cg, share, cw, base, diff, r4a, r4b) in expected.items():
        assert q10[key]["total_games"] == games
        assert q1[key]["win_percentage"] == wp
        assert (q3[key]["home_win_percentage"], q3[key]["away_win_percentage"]) == (home, away)
        assert (q10[key]["clutch_games"], q10[key]["clutch_pct_of_games"], q10[key]["clutch_win_pct"]) == (
            cg,
            share,
            cw,
        )
        assert (q8[key]["career_avg_win_pct"], q8[key]["diff_from_own_avg"]) == (base, diff)
        assert q4a[key]["season_rank"] == r4a
        assert q4b[key]["season_rank"] == r4b


def test_home_edge_rounds_before_subtracting(fact):
    assert seasons.home_edge(fact).count() == 0
    edges = by_key(seasons.home_edge(fact, more_than=2), "team_code", "season")
    assert len(edges) == 4
    assert edges[("AAA", 2024)]["home_edge"] == 34


def test_sequences_for_one_club_season(fact):
    aaa = one_club_season(fact, "AAA", 2024)
    form = {r.round: r.rolling_5_form for r in sequences.rolling_form(aaa).collect()}
    assert form == {1: 100, 2: 40, 3: 50, 4: 67, 5: 75, 6: 60}
    record = {r.round: (r.cumulative_wins, r.cumulative_losses) for r in sequences.running_record(aaa).collect()}
    assert record == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (2, 2), 5: (3, 2), 6: (3, 3)}
    swings = {r.round: (r.prev_margin, r.cumulative_margin) for r in sequences.margin_swings(aaa).collect()}
    assert swings == {1: (None, 18), 2: (18, 17), 3: (-1, 17), 4: (0, 20), 5: (3, 30), 6: (10, 20)}


def one_club_season(fact, code, season):
    return fact.where((fact.team_code == code) & (fact.season == season))


def test_points_for_against_with_alias_dimension(fact):
    aliases = dims.team_aliases(fact)
    rows = by_key(seasons.points_for_against(fact, aliases), "team_name")
    assert len(rows) == 4
    assert (rows["Alpha"]["average_points_scored"], rows["Alpha"]["average_points_allowed"]) == (81, 77)
    assert (rows["Acme Alpha"]["average_points_scored"], rows["Acme Alpha"]["average_points_allowed"]) == (81, 77)


def test_rounding_edge_cases(spark):
    # 23 home wins in 40 home games is 57.5 %, reported as 58.
    rows = [(2024, i, "AAA", "A", "home", 1 if i < 23 else 0) for i in range(40)]
    df = spark.createDataFrame(rows, "season INT, gamecode BIGINT, team_code STRING, team STRING, venue STRING, win INT")
    df = df.selectExpr("*", "CAST(NULL AS INT) AS margin", "80 AS pts", "CAST(NULL AS INT) AS opp_pts")
    out = seasons.venue_splits(df).collect()[0]
    assert out.home_win_percentage == 58
    # Seasons of 20/40 and 26/40 give a baseline of 58 and differences of -8 and 8.
    rows = [(2023, i, "AAA", "A", "home", 1 if i < 20 else 0) for i in range(40)]
    rows += [(2024, i, "AAA", "A", "home", 1 if i < 26 else 0) for i in range(40)]
    df = spark.createDataFrame(rows, "season INT, gamecode BIGINT, team_code STRING, team STRING, venue STRING, win INT")
    df = df.selectExpr("*", "CAST(NULL AS INT) AS margin", "80 AS pts", "CAST(NULL AS INT) AS opp_pts")
    base = {r.season: (r.career_avg_win_pct, r.diff_from_own_avg) for r in seasons.season_vs_baseline(df).collect()}
    assert base == {2023: (58, -8), 2024: (58, 8)}


def test_ties_share_a_rank(spark):
    rows = []
    for code, wins in [("A", 3), ("B", 3), ("C", 1)]:
        rows += [(2024, hash((code, i)) % 10**9, code, code, "home", 1 if i < wins else 0) for i in range(4)]
    df = spark.createDataFrame(rows, "season INT, gamecode BIGINT, team_code STRING, team STRING, venue STRING, win INT")
    df = df.selectExpr("*", "CAST(NULL AS INT) AS margin", "80 AS pts", "CAST(NULL AS INT) AS opp_pts")
    ranks = {r.team_code: r.season_rank for r in seasons.season_standings(df).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}
