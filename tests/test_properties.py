"""Invariants of the fact and the sequences on generated, fully scored games.

The games are made up by Hypothesis for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.operators.reshape import fact_from_games
from courtside.plans import sequences
from courtside.schemas import GAMES_SCHEMA

CLUBS = ["AAA", "BBB", "CCC", "DDD"]


@st.composite
def seasons_of_games(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    games = []
    for code in range(n):
        home, away = draw(st.permutations(CLUBS))[:2]
        season = draw(st.sampled_from([2023, 2024]))
        rnd = draw(st.integers(min_value=1, max_value=12))
        day = draw(st.integers(min_value=1, max_value=28))
        hs = draw(st.integers(min_value=50, max_value=110))
        as_ = draw(st.integers(min_value=50, max_value=110))
        games.append(
            (season, code, rnd, "Regular Season", f"{season}-11-{day:02d}T20:00:00", home, home, hs, away, away, as_)
        )
    return games


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=seasons_of_games(), reverse=st.booleans())
def test_fact_and_running_totals_invariants(spark, games, reverse):
    rows = list(reversed(games)) if reverse else games
    fact = fact_from_games(spark.createDataFrame(rows, GAMES_SCHEMA)).cache()
    n_games = len(games)
    untied = sum(1 for g in games if g[7] != g[10])

    assert fact.count() == 2 * n_games
    per_game = fact.groupBy("season", "gamecode").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("m"))
    assert per_game.where("n <> 2 OR m <> 0").count() == 0
    assert fact.agg(F.sum("win")).collect()[0][0] == untied

    record = sequences.running_record(fact)
    assert record.where("cumulative_wins + cumulative_losses <> 0").count() == 2 * n_games
    last = record.groupBy("team_code", "season").agg(
        F.max(F.col("cumulative_wins") + F.col("cumulative_losses")).alias("seen"), F.count(F.lit(1)).alias("n")
    )
    assert last.where("seen <> n").count() == 0

    swings = sequences.margin_swings(fact)
    totals = fact.groupBy("team_code", "season").agg(F.sum("margin").alias("total"))
    final = swings.groupBy("team_code", "season").agg(F.max_by("cumulative_margin", F.struct("round", "gamecode")).alias("last"))
    mismatch = totals.join(final, ["team_code", "season"]).where("total <> last")
    assert mismatch.count() == 0

    forward = fact_from_games(spark.createDataFrame(games, GAMES_SCHEMA))
    assert sorted(map(tuple, sequences.running_record(forward).collect())) == sorted(map(tuple, record.collect()))
    fact.unpersist()
