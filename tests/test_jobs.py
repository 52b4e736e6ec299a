"""Jobs without a SQL statement, checked against brute force, round trips or
held-out accuracy on the test tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.jobs import analyses, reports, star
from courtside.operators.reshape import fact_from_reports, normalize_reports, quarantine_from_games
from courtside.plans import models
from courtside.plans.star import integrity_checks
from courtside.schemas import DIM_SEASON_SCHEMA, DIM_TEAM_SCHEMA, FACT_SCHEMA, QUARANTINE_SCHEMA
from courtside.sources import sinks, snapshots
from courtside.sources.storage import job_dir
from courtside.sources.tables import read_dim_season, read_dim_team, read_fact, read_landed_reports
from tests.conftest import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


# --- schedule graph ------------------------------------------------------------------


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schedule_components_match_union_find(spark, scale):
    folder = tables(scale)
    rows = read_fact(spark, folder).where("team_code IS NOT NULL AND opp_code IS NOT NULL")
    edges = defaultdict(list)
    for r in rows.select("season", "team_code", "opp_code").collect():
        edges[r.season].append((r.team_code, r.opp_code))
    got = {(r.season, r.team_code): (r.component, r.component_size) for r in analyses.schedule_components(spark, folder).collect()}
    expected = {}
    for season, pairs in edges.items():
        for node, comp in _union_find_components(pairs).items():
            expected[(season, node)] = comp
    assert got == expected


def test_least_squares_ratings_match_dense_solve(spark):
    folder = tables("sf0.01")
    fact = read_fact(spark, folder)
    got = {(r.season, r.team_code): (r.rating, r.games) for r in analyses.team_ratings_least_squares(spark, folder).collect()}
    rows = fact.where("team_code IS NOT NULL AND opp_code IS NOT NULL AND margin IS NOT NULL").select(
        "season", "team_code", "opp_code", "margin"
    ).collect()
    by_season = defaultdict(list)
    for r in rows:
        by_season[r.season].append(r)
    for season, rs in by_season.items():
        clubs = sorted({r.team_code for r in rs} | {r.opp_code for r in rs})
        idx = {c: i for i, c in enumerate(clubs)}
        design = np.zeros((len(rs), len(clubs)))
        for i, r in enumerate(rs):
            design[i, idx[r.team_code]] += 1
            design[i, idx[r.opp_code]] -= 1
        y = np.array([r.margin for r in rs], dtype=float)
        sol = np.linalg.lstsq(design, y, rcond=None)[0]
        comp = _union_find_components([(r.team_code, r.opp_code) for r in rs])
        means = defaultdict(list)
        for c in clubs:
            means[comp[c][0]].append(sol[idx[c]])
        games = Counter(r.team_code for r in rs)
        for c in clubs:
            centred = sol[idx[c]] - np.mean(means[comp[c][0]])
            rating, n = got[(season, c)]
            assert rating == pytest.approx(centred, abs=1e-3)
            assert n == games.get(c, 0)


# --- models ---------------------------------------------------------------------------------


def test_home_win_model_beats_constant_rate(spark):
    folder = tables("sf0.01")
    fact = read_fact(spark, folder)
    pred = analyses.home_win_model(spark, folder)
    games = models.home_games(fact)
    base_rate = games.where("season < 2024").agg(F.avg("win")).collect()[0][0]
    labels = games.where("season = 2024").groupBy("season", "gamecode").agg(F.avg("win").alias("y"))
    rows = pred.join(labels, ["season", "gamecode"]).collect()
    assert len(rows) == labels.count() == pred.count()
    assert all(0.0 <= r.p_home_win <= 1.0 for r in rows)

    def loss(p, y):
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.p_home_win, r.y) for r in rows) / len(rows)
    base_loss = sum(loss(base_rate, r.y) for r in rows) / len(rows)
    assert model_loss < base_loss


def test_next_season_model_beats_persistence(spark):
    folder = tables("sf0.01")
    pred = analyses.next_season_win_model(spark, folder).collect()
    feats = models.season_features(read_fact(spark, folder))
    rate = {(r.team_code, r.season): r.rate for r in feats.collect()}
    assert pred and all(0.0 <= r.predicted_rate <= 1.0 and r.season == 2024 for r in pred)
    model_err = sum(abs(r.predicted_rate - rate[(r.team_code, 2024)]) for r in pred) / len(pred)
    keep_err = sum(abs(rate[(r.team_code, 2023)] - rate[(r.team_code, 2024)]) for r in pred) / len(pred)
    assert model_err < keep_err


# --- approximate questions ----------------------------------------------------------------


def test_approximate_answers_within_bounds(spark):
    folder = tables("sf0.01")
    reps = read_landed_reports(spark, folder)
    exact = {
        r.season: r.n
        for r in reps.select(F.col("Season").alias("season"), F.explode(F.array("local.club.code", "road.club.code")).alias("c"))
        .groupBy("season")
        .agg(F.count_distinct("c").alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_clubs_per_season(spark, folder).collect():
        assert abs(r.approx_clubs - exact[r.season]) <= 0.05 * exact[r.season]

    fact = read_fact(spark, folder)
    margins = defaultdict(list)
    for r in fact.where("margin IS NOT NULL").select("season", "margin").collect():
        margins[r.season].append(r.margin)
    for r in analyses.approx_margin_quantiles(spark, folder).collect():
        values = sorted(margins[r.season])
        n = len(values)
        assert r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n

    total = reps.count()
    counts = {r.competition: r.n for r in reps.groupBy("competition").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = {r.competition: r for r in reports.approx_top_competitions(spark, folder).collect()}
    for comp, n in counts.items():
        if n >= 0.011 * total:
            assert comp in top
        if n < 0.009 * total:
            assert comp not in top
    for comp, r in top.items():
        assert abs(r.approx_rows - counts[comp]) <= 0.001 * total


# --- sinks and reloads ------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def loaded(spark):
    folder = tables("sf0.001")
    return {
        "fact_team_game": read_fact(spark, folder),
        "dim_team": read_dim_team(spark, folder),
        "dim_season": read_dim_season(spark, folder),
    }


def test_csv_export_round_trips(spark, loaded, scratch):
    paths = sinks.write_star_csv(loaded, scratch)
    schemas = {"fact_team_game": FACT_SCHEMA, "dim_team": DIM_TEAM_SCHEMA, "dim_season": DIM_SEASON_SCHEMA}
    for name, df in loaded.items():
        assert bag(sinks.read_csv(spark, paths[name], schemas[name])) == bag(df)


def test_jdbc_load_round_trips_and_reruns(spark, loaded, scratch):
    url = f"jdbc:derby:memory:courtside_test_{abs(hash(scratch))};create=true"
    for _ in range(2):
        sinks.write_star_jdbc(loaded, url)
    for name, df in loaded.items():
        assert sinks.jdbc_count(spark, url, name) == df.count()
    back = spark.read.option("preferTimestampNTZ", "true").jdbc(url, "dim_team")
    assert bag(back) == bag(loaded["dim_team"])


def test_saved_tables_prune_by_season_and_team(spark, loaded, scratch):
    names = sinks.save_star_tables(loaded, scratch, buckets=4, prefix="test_")
    fact = spark.table(names["fact_team_game"])
    assert bag(fact.select(*loaded["fact_team_game"].columns)) == bag(loaded["fact_team_game"])
    code = loaded["fact_team_game"].where("team_code IS NOT NULL").first().team_code
    picked = fact.where((F.col("season") == 2023) & (F.col("team_code") == code))
    expected = loaded["fact_team_game"].where((F.col("season") == 2023) & (F.col("team_code") == code))
    assert bag(picked.select(*expected.columns)) == bag(expected)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan
    assert "EqualTo(team_code," in plan
    # Bucketed by club: a per-club aggregate reads buckets in place, with no shuffle.
    per_club = fact.groupBy("team_code").count()
    assert "Exchange" not in per_club._jdf.queryExecution().executedPlan().toString()
    assert bag(per_club) == bag(loaded["fact_team_game"].groupBy("team_code").count())


def test_reload_seasons_replaces_only_chosen_seasons(spark, scratch):
    folder = tables("sf0.001")
    first = {r.season: r.rows_written for r in star.reload_seasons(spark, folder, (2023,), scratch).collect()}
    again = {r.season: r.rows_written for r in star.reload_seasons(spark, folder, (2023, 1900), scratch).collect()}
    assert again == first | {1900: 0}
    rebuilt = fact_from_reports(read_landed_reports(spark, folder, seasons=[2023]))
    assert first[2023] == rebuilt.count()
    original = read_fact(spark, folder)
    for version in (2, 3):
        table = snapshots.read(spark, scratch, star.FACT, FACT_SCHEMA, version)
        assert bag(table.where("season = 2023")) == bag(rebuilt)
        assert bag(table.where("season <> 2023")) == bag(original.where("season <> 2023"))
    assert bag(snapshots.read(spark, scratch, star.FACT, FACT_SCHEMA, 1)) == bag(original)
    # Seasons that weren't chosen keep their files.
    parts = [snapshots.tables_of(spark, scratch, v)[star.FACT] for v in (1, 3)]
    assert {s for s in parts[0] if parts[0][s] == parts[1][s]} == set(parts[0]) - {"2023"}


@pytest.mark.parametrize("job", [star.reload_seasons, star.upsert_fact_from_reports, star.refresh_dashboard, star.repair_star])
def test_a_stop_before_publishing_leaves_the_old_tables(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(star, "job_dir", lambda *_: scratch)
    folder = tables("sf0.001")
    first = bag(job(spark, folder))
    version, held = snapshots.newest_version(spark, scratch), snapshots.tables_of(spark, scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "publish", stop)
        with pytest.raises(InterruptedError):
            job(spark, folder)
    assert snapshots.newest_version(spark, scratch) == version and snapshots.tables_of(spark, scratch) == held
    assert bag(job(spark, folder)) == first


def test_two_writers_cannot_publish_the_same_version(spark, scratch):
    assert snapshots.publish(spark, scratch, {"t": {}}, 0) == 1
    with pytest.raises(RuntimeError):
        snapshots.publish(spark, scratch, {"other": {}}, 0)
    assert snapshots.tables_of(spark, scratch) == {"t": {}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_star_passes_its_checks_and_stays(spark, scratch, monkeypatch, scale):
    monkeypatch.setattr(star, "job_dir", lambda _, job, source: f"{scratch}/{job}/{source == f'{scratch}/again'}")
    fact = bag(star.repair_star(spark, tables(scale)))
    folder, schemas = f"{scratch}/repair_star/False", {"dim_team": DIM_TEAM_SCHEMA, "dim_season": DIM_SEASON_SCHEMA}
    repaired = {name: snapshots.read(spark, folder, name, schema) for name, schema in schemas.items()}
    repaired["team_games"] = snapshots.read(spark, folder, star.FACT, FACT_SCHEMA)
    violations = integrity_checks(repaired["team_games"], repaired["dim_team"], repaired["dim_season"])
    assert all(found.isEmpty() for found in violations.values())
    whole = read_fact(spark, tables(scale)).distinct()
    aside = snapshots.read(spark, folder, star.QUARANTINE, FACT_SCHEMA)
    assert bag(whole) == fact + bag(aside) and not aside.isEmpty()
    for name, df in repaired.items():
        df.write.parquet(f"{scratch}/again/{name}.parquet")
    assert bag(star.repair_star(spark, f"{scratch}/again")) == fact
    for name, schema in schemas.items():
        assert bag(snapshots.read(spark, f"{scratch}/repair_star/True", name, schema)) == bag(repaired[name])


def test_refreshed_tables_come_from_one_fact(spark, scratch, monkeypatch):
    monkeypatch.setattr(star, "job_dir", lambda *_: scratch)
    board = bag(star.refresh_dashboard(spark, tables("sf0.001")))
    fact = snapshots.read(spark, scratch, star.FACT, FACT_SCHEMA)
    for name, df in star.dashboard_datasets(fact).items():
        published = snapshots.read(spark, scratch, name, df.schema)
        assert published.count() == df.count() > 0
    assert board == bag(star.dashboard_datasets(fact)["leaderboard"])
    reasons = {r.reason for r in snapshots.read(spark, scratch, star.QUARANTINE, QUARANTINE_SCHEMA).select("reason").distinct().collect()}
    assert reasons == {"bad_date", "single_row"}


def test_buckets_follow_the_size():
    assert [sinks.buckets_for(n << 30, 5) for n in (0, 1, 5, 6, 100_000)] == [1, 1, 1, 2, 20_000]


def test_saved_fact_has_one_file_per_season_and_bucket(spark, loaded, scratch):
    names = sinks.save_star_tables(loaded, scratch, buckets=4, prefix="files_")
    files = spark.table(names["fact_team_game"]).inputFiles()
    per_season = Counter(f.split("season=")[1].split("/")[0] for f in files)
    seasons = loaded["fact_team_game"].select("season").distinct().count()
    assert len(per_season) == seasons
    assert all(n <= 4 for n in per_season.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_points_within_bound(spark, scale):
    folder = tables(scale)
    points = defaultdict(list)
    for r in read_fact(spark, folder).select("team_code", "pts").collect():
        points[r.team_code].append(r.pts)
    got = {r.team_code: r.median_pts for r in analyses.approx_median_points_by_team(spark, folder).collect()}
    assert set(got) == set(points)
    for code, values in points.items():
        values.sort()
        n = len(values)
        lo = np.searchsorted(values, got[code], side="left") + 1
        hi = np.searchsorted(values, got[code], side="right")
        assert lo - (0.01 * n + 1) <= n / 2 <= hi + 0.01 * n + 1


def test_replace_partitions_touches_only_named_values(spark, scratch):
    path = f"{scratch}/t"
    schema = "id BIGINT, season INT"
    spark.createDataFrame([(i, 2020 + i % 4) for i in range(40)], schema).write.partitionBy("season").parquet(path)
    sinks.ensure_partitioned_table(spark, "replace_probe", path, spark.createDataFrame([], schema).schema, "season")
    staged_path = f"{scratch}/staged"
    spark.createDataFrame([(1000, 2021), (1001, 2021)], schema).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    sinks.replace_partitions(spark, staged, "replace_probe", path, "season", [2021, 2022])
    counts = dict(spark.table("replace_probe").groupBy("season").count().collect())
    assert counts == {2020: 10, 2021: 2, 2023: 10}
    spark.sql("DROP TABLE replace_probe")


def test_integrity_gate_publishes_only_clean_stars(spark, scratch):
    import os

    from courtside.operators.dims import season_dimension, team_dimension

    fact = read_fact(spark, tables("sf0.001")).where("team_code IS NOT NULL").dropDuplicates()
    pairs = fact.groupBy("season", "gamecode").count().where("count = 2").drop("count")
    clean = fact.join(pairs, ["season", "gamecode"])
    folder = os.path.join(scratch, "clean")
    clean.write.parquet(f"{folder}/team_games.parquet")
    team_dimension(clean).write.parquet(f"{folder}/dim_team.parquet")
    season_dimension(clean).write.parquet(f"{folder}/dim_season.parquet")

    result = {r.check_name: (r.violations, r.passed) for r in star.star_integrity_gate(spark, folder).collect()}
    assert all(passed for _, passed in result.values())
    published = job_dir(spark, "star_integrity_gate", folder) + "/published"
    assert spark.read.parquet(f"{published}/fact_team_game").count() == clean.count()

    # A repeated dimension key makes the next run fail; the published star stays.
    spark.read.parquet(f"{folder}/dim_season.parquet").limit(1).write.mode("append").parquet(f"{folder}/dim_season.parquet")
    result = {r.check_name: r.passed for r in star.star_integrity_gate(spark, folder).collect()}
    assert result["primary_key_violations"] is False
    assert spark.read.parquet(f"{published}/fact_team_game").count() == clean.count()


def test_regression_risk_flags_follow_their_rule(spark):
    rows = analyses.regression_risk_flags(spark, tables("sf0.01")).collect()
    flagged = [r for r in rows if r.risk_flag]
    assert flagged
    for r in flagged:
        assert r.win_pct > 50 and r.luck > 0.05
        assert r.avg_margin <= 1.0 or r.close_win_pct > 60


def test_components_of_a_long_chain_need_few_rounds(spark):
    from courtside.operators.graph import connected_components

    # A made-up chain of 300 clubs, each meeting the next, in one season.
    names = [f"C{i:04d}" for i in range(300)]
    rows = spark.createDataFrame(
        [(2024, names[i + 1], names[i]) for i in range(299)], "season INT, a STRING, b STRING"
    )
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    comps = connected_components(rows, ["season"], "a", "b").collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    assert len(comps) == 300
    assert {(r.component, r.component_size) for r in comps} == {("C0000", 300)}


def test_rating_vs_record_fits_a_line_per_season(spark):
    rows = analyses.rating_vs_record(spark, tables("sf0.01")).collect()
    by_season = defaultdict(list)
    for r in rows:
        by_season[r.season].append(r)
    for season, rs in by_season.items():
        x = np.array([r.rating for r in rs])
        y = np.array([r.win_rate for r in rs])
        slope, intercept = np.polyfit(x, y, 1)
        for r in rs:
            assert r.expected_win_rate == pytest.approx(intercept + slope * r.rating, abs=1e-6)
            assert r.luck == pytest.approx(r.win_rate - r.expected_win_rate, abs=1e-9)
