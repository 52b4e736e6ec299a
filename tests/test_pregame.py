"""Features known before each game, and form against the opponents' ratings."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtside.jobs import analyses
from courtside.plans.pregame import PREGAME_FEATURES_SQL, club_form_by_rating
from courtside.plans.ratings import team_ratings_least_squares
from courtside.sources.tables import read_fact
from tests.conftest import tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pregame_features_match_duckdb(spark, scale):
    assert_same_rows(analyses.pregame_features(spark, tables(scale)), tables(scale), PREGAME_FEATURES_SQL)


def test_form_by_rating_matches_plain_python(spark):
    fact = read_fact(spark, tables("sf0.001"))
    # A few clubs lose their code, to have rows without one.
    fact = fact.withColumn("team_code", F.when(F.crc32(F.col("team_code").cast("binary")) % 9 > 0, F.col("team_code")))
    rating = {(r.season, r.team_code): r.rating for r in team_ratings_least_squares(fact).collect()}
    seasons = defaultdict(list)
    for r in fact.collect():
        seasons[r.team_code, r.season].append(r)

    def last(value):
        return (value is None, value if value is not None else 0)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    want = defaultdict(list)
    for (code, season), rows in seasons.items():
        rows.sort(key=lambda r: (r.game_date is None, r.game_date and r.game_date.isoformat(), *[
            (v is None, "" if v is None else v) for v in (r.gamecode, r.venue, r.pts, r.opp_pts, r.margin, r.win, r.team, r.round)]))
        own = rating.get((season, code))
        for k in range(len(rows)):
            window = rows[max(0, k - 4) : k + 1]
            theirs = [rating.get((season, r.opp_code)) for r in window]
            above = [r.margin - own + o if None not in (r.margin, own, o) else None for r, o in zip(window, theirs)]
            wins = sum(r.win for r in window)
            form = (200 * wins + len(window)) // (2 * len(window))
            want[code, season, rows[k].gamecode, rows[k].game_date].append((form, mean(theirs), mean(above)))
    got = defaultdict(list)
    for r in club_form_by_rating(fact).collect():
        got[r.team_code, r.season, r.gamecode, r.game_date].append((r.rolling_form, r.opp_rating, r.above_rating))
    assert got.keys() == want.keys()
    for key, rows in want.items():
        order = sorted(rows, key=lambda v: [last(x and round(x, 2)) for x in v])
        found = sorted(got[key], key=lambda v: [last(x and round(x, 2)) for x in v])
        assert len(order) == len(found)
        for a, b in zip(found, order):
            assert a[0] == b[0] and a[1:] == tuple(v if v is None else pytest.approx(v, abs=0.002) for v in b[1:]), key
