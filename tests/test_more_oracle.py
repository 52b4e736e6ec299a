"""Streaks, the wide team-season report, stream results and the row counts
of the writing jobs against DuckDB, on sf0.01 and the odd copy."""

from __future__ import annotations

import pytest

from courtside.jobs import analyses, reports, star, streams
from courtside.jobs import star as star_jobs
from courtside.plans import reports as report_plans
from courtside.plans import ratings, seasons, sequences
from courtside.streaming import reports as stream_sql
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (analyses.longest_win_streak, sequences.LONGEST_WIN_STREAK_SQL),
    (analyses.current_streak, sequences.CURRENT_STREAK_SQL),
    (analyses.team_season_report, seasons.TEAM_SEASON_REPORT_SQL),
    (reports.approx_top_competitions, report_plans.APPROX_TOP_COMPETITIONS_SQL),
    (streams.stream_latest_reports, report_plans.LATEST_REPORT_PER_GAME_SQL),
    (streams.stream_running_standings, report_plans.STREAM_RUNNING_STANDINGS_SQL),
    (streams.stream_landing_counts, stream_sql.STREAM_LANDING_COUNTS_SQL),
    (streams.stream_daily_results, stream_sql.STREAM_DAILY_RESULTS_SQL),
    (streams.stream_late_report_alerts, stream_sql.STREAM_LATE_REPORT_ALERTS_SQL),
    (star.export_star_csv, star_jobs.EXPORT_STAR_CSV_SQL),
    (star.load_star_database, star_jobs.LOAD_STAR_DATABASE_SQL),
    (star.save_star_tables, star_jobs.SAVE_STAR_TABLES_SQL),
    (star.run_analysis_suite, star_jobs.RUN_ANALYSIS_SUITE_SQL),
    (star.publish_dashboard_tables, star_jobs.PUBLISH_DASHBOARD_TABLES_SQL),
    (star.star_integrity_gate, star_jobs.STAR_INTEGRITY_GATE_SQL),
    (star.reload_seasons, star_jobs.RELOAD_SEASONS_SQL),
    (analyses.schedule_components, ratings.SCHEDULE_COMPONENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), folder, sql)
