"""Jobs that sort rows deal them out first, so that no task sorts a whole input split."""

from __future__ import annotations

import pytest

from courtside.jobs import reports, star
from courtside.operators import dims
from courtside.plans import star as star_plans
from courtside.sources import sinks
from courtside.sources.tables import read_fact
from tests.conftest import tables


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("job", [reports.latest_report_per_game, reports.fact_history, reports.reconcile_reports_to_fact])
def test_reports_are_dealt_out_by_game_before_they_are_sorted(spark, job):
    lines = plan(job(spark, tables("sf0.001")))
    scans = [k for k, line in enumerate(lines) if "Scan parquet" in line]
    # Below the lowest sort of each branch, next to the scan, lies an exchange.
    for scan in scans:
        above = [line for line in reversed(lines[:scan]) if "Exchange" in line or "Sort" in line]
        assert "Exchange" in above[0]


def test_history_shuffles_reports_once(spark):
    assert sum("Exchange" in line for line in plan(reports.fact_history(spark, tables("sf0.001")))) == 1


def test_rows_are_dealt_out_before_they_are_written_in_parts(spark, monkeypatch, scratch):
    dealt = []
    reason = star.reshape.sides_with_reason

    def seen(games, *args, **options):
        dealt.append(any("REBALANCE" in line for line in plan(games)))
        return reason(games, *args, **options)

    monkeypatch.setattr(star.reshape, "sides_with_reason", seen)
    monkeypatch.setattr(star_plans, "sides_with_reason", seen)
    star.reload_seasons(spark, tables("sf0.001"), folder=scratch)
    star.build_star_schema(spark, tables("sf0.001"))
    star.build_star_from_all_reports(spark, tables("sf0.001"))
    assert dealt == [True] * 3


def test_saved_fact_has_more_files_the_larger_it_is(spark, monkeypatch):
    used = []
    save = sinks.save_star_tables
    monkeypatch.setattr(star, "stored_bytes", lambda *_: 800 << 20)
    monkeypatch.setattr(sinks, "save_star_tables", lambda rows, folder, buckets: used.append(buckets) or save(rows, folder, buckets))
    star.save_star_tables(spark, tables("sf0.001"))
    assert used[0] >= 10


def test_names_of_clubs_are_combined_before_they_are_sorted(spark):
    lines = plan(dims.team_dimension(read_fact(spark, tables("sf0.001"))))
    scan = next(k for k, line in enumerate(lines) if "Scan parquet" in line)
    steps = [line for line in reversed(lines[:scan]) if "HashAggregate" in line or "Sort" in line]
    assert "HashAggregate" in steps[0]
