"""Report, dimension and check questions against their DuckDB statements,
on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from courtside.jobs import analyses, checks, reports, star
from courtside.operators import checks as check_ops
from courtside.operators import dims
from courtside.plans import league
from courtside.plans import reports as report_plans
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (reports.latest_report_per_game, report_plans.LATEST_REPORT_PER_GAME_SQL),
    (reports.report_quarantine, report_plans.REPORT_QUARANTINE_SQL),
    (reports.duplicate_reports, report_plans.DUPLICATE_REPORTS_SQL),
    (reports.half_scored_games, report_plans.HALF_SCORED_GAMES_SQL),
    (reports.competition_season_summary, report_plans.COMPETITION_SEASON_SUMMARY_SQL),
    (reports.league_tables, report_plans.LEAGUE_TABLES_SQL),
    (reports.report_landing_lag, report_plans.REPORT_LANDING_LAG_SQL),
    (reports.reconcile_reports_to_fact, report_plans.RECONCILE_REPORTS_TO_FACT_SQL),
    (reports.competition_balance, report_plans.COMPETITION_BALANCE_SQL),
    (reports.score_corrections, report_plans.SCORE_CORRECTIONS_SQL),
    (analyses.rest_advantage, league.REST_ADVANTAGE_SQL),
    (star.team_aliases, dims.TEAM_ALIASES_SQL),
    (star.team_dimension, dims.TEAM_DIMENSION_SQL),
    (star.season_dimension, dims.SEASON_DIMENSION_SQL),
    (star.load_summary, dims.LOAD_SUMMARY_SQL),
    (checks.primary_key_violations, check_ops.PRIMARY_KEY_VIOLATIONS_SQL),
    (checks.foreign_key_violations, check_ops.FOREIGN_KEY_VIOLATIONS_SQL),
    (checks.grain_violations, check_ops.GRAIN_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), folder, sql)
