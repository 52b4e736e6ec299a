"""Plan shapes that results alone cannot show: one scan for the unpivot,
filters and column pruning reaching the scan, no Python in analysis plans,
and top-k without sorting rows. Also the star build written to a folder."""

from __future__ import annotations

from collections import Counter

import pytest

from courtside.jobs import analyses, reports
from courtside.operators.dims import season_dimension, team_aliases, team_dimension
from courtside.operators.reshape import fact_from_reports, normalize_reports
from courtside.plans.star import star_paths, write_star
from courtside.sources.tables import read_landed_reports
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_unpivot_scans_reports_once(spark):
    p = plan(reports.unpivot_sides(spark, tables("sf0.001")))
    assert p.count("FileScan") == 1
    assert "Union" not in p
    assert "Generate inline" in p


def test_season_filter_and_columns_reach_the_scan(spark):
    p = plan(analyses.rolling_form(spark, tables("sf0.001")))
    assert "EqualTo(season,2024)" in p
    p = plan(analyses.win_pct_by_season(spark, tables("sf0.001")))
    assert "ReadSchema: struct<season:int,team:string,win:int>" in p


ANALYSES_IN_SPARK = [
    name
    for name in dir(analyses)
    if not name.startswith("_")
    and callable(getattr(analyses, name))
    and getattr(getattr(analyses, name), "__module__", "") == analyses.__name__
    and name not in (
        "team_ratings_least_squares",
        "rating_vs_record",
        "schedule_components",
        "home_win_model",
        "next_season_win_model",
    )
]


@pytest.mark.parametrize("name", ANALYSES_IN_SPARK)
def test_analyses_run_without_python_workers(spark, name):
    p = plan(getattr(analyses, name)(spark, tables("sf0.001")))
    assert not any(node in p for node in PYTHON_NODES)


def test_top_k_ranks_a_histogram_not_rows(spark):
    df = analyses.biggest_wins_top_k(spark, tables("sf0.001"))
    p = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = p.index("Window [")
    below = p[window_at:]
    assert "Aggregate [season" in below


def test_star_build_writes_fact_dimensions_and_quarantine(spark, scratch):
    folder = tables("sf0.01")
    raw = read_landed_reports(spark, folder)
    fact = write_star(spark, normalize_reports(raw), scratch)
    expected = fact_from_reports(raw)
    assert bag(fact) == bag(expected)
    paths = star_paths(scratch)
    assert bag(spark.read.parquet(paths.aliases)) == bag(team_aliases(expected))
    assert bag(spark.read.parquet(paths.dim_team)) == bag(team_dimension(expected))
    assert bag(spark.read.parquet(paths.dim_season)) == bag(season_dimension(expected))
    summary = spark.read.parquet(paths.summary).collect()[0]
    assert summary.fact_rows == expected.count()
    quarantined = spark.read.parquet(paths.quarantine)
    assert quarantined.where("reason = 'bad_date'").count() == quarantined.count() > 0
    played = raw.selectExpr(
        "(local.score IS NOT NULL AND NOT isnan(local.score)) AS h",
        "(road.score IS NOT NULL AND NOT isnan(road.score)) AS a",
    )
    assert quarantined.count() + expected.count() == played.selectExpr("sum(int(h) + int(a))").collect()[0][0]
    assert fact.rdd.getNumPartitions() >= 1
    assert spark.read.parquet(paths.fact).inputFiles()
    assert all("season=" in f for f in spark.read.parquet(paths.fact).inputFiles())
