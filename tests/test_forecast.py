"""The season forecast against DuckDB and against every possible ending of small leagues."""

from __future__ import annotations

import itertools
import random
import time
import timeit
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.jobs import reports
from courtside.plans.forecast import EXPECTED_WINS_SQL
from tests.conftest import tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_wins_match_duckdb_and_chances_add_up(spark, scale):
    found = reports.season_forecast(spark, tables(scale))
    assert_same_rows(found.drop("first_chance"), tables(scale), EXPECTED_WINS_SQL)
    totals = found.groupBy("competition").agg(F.sum("first_chance").alias("total")).collect()
    assert totals and all(abs(r.total - 1) < 1e-9 for r in totals)


def exact_chances(wins: dict[str, int], games: list[tuple]) -> dict[str, float]:
    """Each club's chance to finish first, over all results of ``games``."""
    chances = defaultdict(float)
    for results in itertools.product([True, False], repeat=len(games)):
        final, likely = dict(wins), 1.0
        for (_, home, away, chance), home_win in zip(games, results):
            final[home if home_win else away] += 1
            likely *= chance if home_win else 1 - chance
        first = [c for c in final if final[c] == max(final.values())]
        for club in first:
            chances[club] += likely / len(first)
    return chances
