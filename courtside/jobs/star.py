"""Entry points that build, check, publish, export and reload the star.

Outputs go below the session's shared output folder (see
``sources.storage``), one folder per job and input folder, so a rerun over
the same input replaces its own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from courtside.operators import checks as check_ops
from courtside.operators import dims, latest, reshape
from courtside.plans import dashboard, repair, seasons, sequences
from courtside.plans.star import integrity_checks, write_star
from courtside.schemas import CHECK_RESULT_SCHEMA, FACT_COLUMNS, FACT_SCHEMA
from courtside.sources import sinks, snapshots
from courtside.sources.storage import cut_lineage, job_dir, source_key, stored_bytes
from courtside.sources.workers import run_together
from courtside.sources.tables import (
    read_dim_season,
    read_dim_team,
    read_fact,
    read_landed_flat_reports,
    read_landed_reports,
    table_path,
)

# Tables of the snapshot folders.
FACT, QUARANTINE = "fact_team_game", "quarantine"

COUNT_SCHEMA = StructType([StructField("name", StringType()), StructField("rows", LongType())])


def _counts(spark: SparkSession, pairs, name_col: str, rows_col: str) -> DataFrame:
    df = spark.createDataFrame([(n, int(r)) for n, r in pairs], COUNT_SCHEMA)
    return df.toDF(name_col, rows_col)


# --- building the star from landed reports -------------------------------------------


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested landed reports to the star; returns the written fact."""
    games = reshape.normalize_reports(read_landed_reports(spark, tables_dir))
    return write_star(spark, games, job_dir(spark, "build_star_schema", tables_dir))


def build_star_from_flat_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat landed reports to the star; returns the written fact."""
    games = reshape.normalize_flat_reports(read_landed_flat_reports(spark, tables_dir))
    return write_star(spark, games, job_dir(spark, "build_star_from_flat_reports", tables_dir))


def build_star_from_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both report sources stacked by column name into one star; returns the fact."""
    nested = reshape.normalize_reports(read_landed_reports(spark, tables_dir))
    flat = reshape.normalize_flat_reports(read_landed_flat_reports(spark, tables_dir))
    games = nested.unionByName(flat)
    return write_star(spark, games, job_dir(spark, "build_star_from_all_reports", tables_dir))


# --- dimensions and checks over the loaded star -------------------------------------


def team_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.team_aliases(read_fact(spark, tables_dir))


def team_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.team_dimension(read_fact(spark, tables_dir))


def season_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.season_dimension(read_fact(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.load_summary(read_fact(spark, tables_dir))


def _loaded_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "fact_team_game": read_fact(spark, tables_dir),
        "dim_team": read_dim_team(spark, tables_dir),
        "dim_season": read_dim_season(spark, tables_dir),
    }


def star_integrity_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the key, foreign-key and grain checks; publish the star only if all pass.

    The published copy lives in the job's ``published`` folder; when a check
    fails nothing is written, so the previously published star stays.
    """
    star = _loaded_star(spark, tables_dir)
    checks = integrity_checks(star["fact_team_game"], star["dim_team"], star["dim_season"])
    results = run_together(lambda item: (item[0], item[1].count()), checks.items())
    if all(n == 0 for _, n in results):
        folder = job_dir(spark, "star_integrity_gate", tables_dir) + "/published"
        for name, df in star.items():
            sinks.write_parquet(df, f"{folder}/{name}", partition_by="season" if name == "fact_team_game" else None)
    rows = [(name, int(n), n == 0) for name, n in results]
    return spark.createDataFrame(rows, CHECK_RESULT_SCHEMA)


# --- sinks ------------------------------------------------------------------------------


def export_star_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact and both dimensions as CSV folders with a header, replacing
    earlier output; one row per table with the rows written."""
    star = _loaded_star(spark, tables_dir)
    folder = job_dir(spark, "export_star_csv", tables_dir)

    def export(name):
        observed, obs = sinks.counted(star[name])
        sinks.write_csv(observed, f"{folder}/{name}")
        return name, sinks.rows_of(obs)

    # The three tables are written by independent jobs submitted together.
    written = run_together(export, sinks.STAR_TABLES)
    return _counts(spark, written, "table_name", "rows_written")


def derby_url(spark: SparkSession, tables_dir: str) -> str:
    """In-process database private to this Spark application (for single-JVM runs)."""
    return f"jdbc:derby:memory:courtside_{source_key(tables_dir)};create=true"


def load_star_database(spark: SparkSession, tables_dir: str, url: str | None = None, properties=None) -> DataFrame:
    """Replace dim_team, dim_season and fact_team_game in a database over JDBC.

    Without ``url`` an in-process database is used, reachable only by this
    application. Returns the row counts the database now holds.
    """
    url = url or derby_url(spark, tables_dir)
    star = _loaded_star(spark, tables_dir)
    sinks.write_star_jdbc(star, url, properties)
    order = ("dim_team", "dim_season", "fact_team_game")
    return _counts(spark, [(t, sinks.jdbc_count(spark, url, t, properties)) for t in order], "table_name", "rows_loaded")


def save_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fact as catalog table ``fact_team_game`` partitioned by season and
    bucketed by team code, and the dimensions beside it; rows per season."""
    star = _loaded_star(spark, tables_dir)
    size = stored_bytes(spark, table_path(tables_dir, "team_games"))
    buckets = sinks.buckets_for(size, len(sinks.distinct_values(star["fact_team_game"], "season")), sinks.FACT_FILE_BYTES)
    names = sinks.save_star_tables(star, job_dir(spark, "save_star_tables", tables_dir), buckets)
    fact = spark.table(names["fact_team_game"])
    return fact.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))


# --- suites ---------------------------------------------------------------------------------


def analysis_suite(fact: DataFrame, dim_team: DataFrame) -> dict[str, DataFrame]:
    """The ten analysis questions with default parameters."""
    return {
        "win_pct_by_season": seasons.win_pct_by_season(fact),
        "points_for_against": seasons.points_for_against(fact, dim_team),
        "venue_splits": seasons.venue_splits(fact),
        "season_standings": seasons.season_standings(fact),
        "rolling_form": sequences.by_club_season(sequences.rolling_form, fact),
        "running_record": sequences.by_club_season(sequences.running_record, fact),
        "margin_swings": sequences.by_club_season(sequences.margin_swings, fact),
        "season_vs_baseline": seasons.season_vs_baseline(fact),
        "home_edge": seasons.home_edge(fact),
        "clutch_performance": seasons.clutch_performance(fact),
    }


def run_analysis_suite(spark: SparkSession, tables_dir: str, parallel: int = 4) -> DataFrame:
    """Run the ten questions, write each answer as a CSV folder with a header
    (replacing earlier output) and return the rows of each.

    The ten writes are independent Spark jobs; up to ``parallel`` are
    submitted at once from driver threads so small jobs do not leave the
    executors idle between them.
    """
    folder = job_dir(spark, "run_analysis_suite", tables_dir)
    suite = analysis_suite(read_fact(spark, tables_dir), read_dim_team(spark, tables_dir))

    def write(item):
        name, df = item
        observed, obs = sinks.counted(df)
        sinks.write_csv(observed, f"{folder}/{name}")
        return name, sinks.rows_of(obs)

    counts = run_together(write, suite.items(), max(1, parallel))
    return _counts(spark, counts, "query_name", "rows")


def club_datasets(fact: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's datasets with one row per club."""
    return {
        "leaderboard": dashboard.leaderboard(fact),
        "home_vs_away": dashboard.home_vs_away(fact),
        "strength_vs_luck": dashboard.strength_vs_luck(fact),
    }


def dashboard_datasets(fact: DataFrame) -> dict[str, DataFrame]:
    """The datasets behind the dashboard's four views."""
    return club_datasets(fact) | {"form_over_time": sequences.by_club_season(sequences.form_over_time, fact)}


def publish_dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the four dashboard datasets as catalog tables of their names,
    replacing earlier versions; rows of each."""
    fact = read_fact(spark, tables_dir)
    folder = job_dir(spark, "publish_dashboard_tables", tables_dir)
    datasets = dashboard_datasets(fact)

    def save(item):
        name, df = item
        observed, obs = sinks.counted(df)
        sinks.save_table(observed, name, f"{folder}/{name}")
        return name, sinks.rows_of(obs)

    # Independent jobs, submitted together from driver threads.
    counts = run_together(save, datasets.items())
    return _counts(spark, counts, "dataset", "rows")


# --- partial reloads and merges -----------------------------------------------------------


def _store_sides(rows: DataFrame, folder: str) -> snapshots.Tables:
    """Write team rows with a ``reason`` in one pass, as parts of the fact by season and
    as the quarantine."""
    part = F.when(F.col("reason").isNull(), F.col("season").cast("string")).otherwise(QUARANTINE)
    parts = snapshots.store(rows, folder, FACT, part)
    return {
        FACT: snapshots.select_parts(parts, [QUARANTINE], inside=False),
        QUARANTINE: snapshots.select_parts(parts, [QUARANTINE]),
    }


def reload_seasons(
    spark: SparkSession, tables_dir: str, seasons_to_load=(2023, 2024), folder: str | None = None
) -> DataFrame:
    """Rebuild the fact for the chosen seasons from landed reports and replace only
    those seasons of the fact table (which starts as ``team_games``).

    The table lives in the snapshot folder ``folder`` (the job's own by default): the
    new seasons are written beside the old files and then take their place in one
    step, so a stop at any point leaves the last version whole. Other seasons keep
    their files. Rows without a valid date go to the table ``quarantine``.
    """
    folder = folder or job_dir(spark, "reload_seasons", tables_dir)
    chosen = [int(s) for s in seasons_to_load]
    version = snapshots.newest_version(spark, folder)
    if not version:
        first = snapshots.store(sinks.spread_games(read_fact(spark, tables_dir)), folder, FACT, F.col("season"))
        version = snapshots.publish(spark, folder, {FACT: first}, 0)
    games = reshape.normalize_reports(read_landed_reports(spark, tables_dir, seasons=chosen))
    made = _store_sides(reshape.sides_with_reason(sinks.spread_games(games)), folder)
    others = snapshots.select_parts(snapshots.tables_of(spark, folder, version)[FACT], chosen, inside=False)
    snapshots.publish(spark, folder, made | {FACT: others | made[FACT]}, version)
    counts = snapshots.open_parts(spark, made[FACT], FACT_SCHEMA).groupBy("season").count().collect()
    found = {int(r["season"]): int(r["count"]) for r in counts}
    rows = [(s, found.get(s, 0)) for s in chosen]
    return spark.createDataFrame(rows, "season INT, rows_written BIGINT")


def upsert_fact_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest report of each game into the job's fact table.

    A game is keyed by competition, season and gamecode, and each of its rows
    by that key and the venue. Rows of every game present in the reports are
    replaced by the game's latest version, and removed when the latest is
    unplayed; other rows stay. Only the seasons the reports cover are written,
    once, and take the place of the old ones in one step, so a stop at any point
    loses nothing and a rerun gives the same table. Rows without a valid date go to
    the table ``quarantine``. Returns the fact columns of the merged table.
    """
    folder = job_dir(spark, "upsert_fact_from_reports", tables_dir)
    keyed_schema = StructType(FACT_SCHEMA.fields + [StructField("competition", StringType())])
    version = snapshots.newest_version(spark, folder)
    held = snapshots.tables_of(spark, folder, version).get(FACT, {})
    # Written once: seasons, keys and team rows all come from it.
    newest = cut_lineage(latest.latest_report_per_game(read_landed_reports(spark, tables_dir)))
    touched = sinks.distinct_values(newest, "season")
    fresh = reshape.sides_with_reason(latest.latest_as_games(newest), keep=["competition"])
    current = snapshots.open_parts(spark, snapshots.select_parts(held, touched), keyed_schema)
    kept = current.join(newest.select("competition", "season", "gamecode"), ["competition", "season", "gamecode"], "left_anti")
    made = _store_sides(kept.unionByName(fresh, allowMissingColumns=True), folder)
    tables = made | {FACT: snapshots.select_parts(held, touched, inside=False) | made[FACT]}
    snapshots.publish(spark, folder, tables, version)
    return snapshots.read(spark, folder, FACT, keyed_schema).select(*FACT_COLUMNS)


# --- whole stars published in one step ----------------------------------------------------


def repair_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the loaded star repaired, as the job's next snapshot, with the rows of
    incomplete games in the table ``quarantine``; returns the repaired fact."""
    folder = job_dir(spark, "repair_star", tables_dir)
    version = snapshots.newest_version(spark, folder)
    star = _loaded_star(spark, tables_dir)
    made = _store_sides(repair.sides_by_completeness(star["fact_team_game"]), folder)
    fact = snapshots.open_parts(spark, made[FACT], FACT_SCHEMA)
    made["dim_team"] = snapshots.store(repair.complete_team_dimension(star["dim_team"], fact), folder, "dim_team")
    made["dim_season"] = snapshots.store(repair.complete_season_dimension(star["dim_season"], fact), folder, "dim_season")
    snapshots.publish(spark, folder, made, version)
    return snapshots.read(spark, folder, FACT, FACT_SCHEMA)


def _form_by_club(fact: DataFrame) -> DataFrame:
    """The form over time of a fact built from games, with the other columns that totals
    of clubs need. All rows of a club are dealt to one task, except those without a code.

    Only what can't be worked out again is dealt out: outcomes and venues are added after.
    """
    columns = ["team_code", "season", "gamecode", "game_date", "round", "team", "pts", "opp_pts"]
    rows = fact.select(*columns, (F.col("venue") == "home").alias("at_home"))
    total = fact.count()

    def form(part: DataFrame, split_groups: bool = False) -> DataFrame:
        dealt = part if split_groups else latest.deal_out(part, total, "team_code")
        sides = reshape.with_outcome(dealt.withColumn("venue", F.when(F.col("at_home"), "home").otherwise("away")))
        return sequences.form_over_time(sides, split_groups=split_groups, keep=["team", "venue", "pts", "opp_pts", "margin"])

    return sequences.by_club_season(form, rows)


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn all landed reports, nested and flat, into the star and the four dashboard
    datasets, and publish them together; returns the published leaderboard.

    Each game counts as last reported, and games of the two sources stay apart. Rows
    without a valid date and games with one scored side go to the table ``quarantine``.
    Everything is written to new files first. One version file then switches readers
    to all of it, so a stop at any point leaves the previous tables whole.
    """
    folder = job_dir(spark, "refresh_dashboard", tables_dir)
    version = snapshots.newest_version(spark, folder)
    nested = latest.latest_report_per_game(read_landed_reports(spark, tables_dir))
    flat = latest.latest_report_per_flat_game(read_landed_flat_reports(spark, tables_dir))
    games = latest.latest_as_games(nested.unionByName(flat))
    made = _store_sides(reshape.sides_with_reason(games, keep=["competition"], whole_games=True), folder)
    form = _form_by_club(snapshots.open_parts(spark, made[FACT], FACT_SCHEMA))
    made["form_over_time"] = snapshots.store(form, folder, "form_over_time")
    # The fact's rows again, but now a club's lie together: a task passes on one total for
    # each of its clubs, where tasks over the fact would each pass on one for every club.
    clubs = snapshots.open_parts(spark, made["form_over_time"], form.schema)
    tables = {"dim_team": dims.team_dimension(clubs), "dim_season": dims.season_dimension(clubs)} | club_datasets(clubs)
    parts = run_together(lambda item: snapshots.store(item[1], folder, item[0]), tables.items())
    snapshots.publish(spark, folder, made | dict(zip(tables, parts)), version)
    return snapshots.read(spark, folder, "leaderboard", tables["leaderboard"].schema)


# DuckDB statements of the row counts the writing jobs return.


def _count_rows_sql(label_col: str, rows_col: str, statements: dict[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS {label_col}, (SELECT COUNT(*) FROM ({sql.strip()})) AS {rows_col}"
        for name, sql in statements.items()
    ]
    return "\nUNION ALL\n".join(parts)


_STAR_TABLE_SQL = {
    "fact_team_game": "SELECT * FROM team_games",
    "dim_team": "SELECT * FROM dim_team",
    "dim_season": "SELECT * FROM dim_season",
}

EXPORT_STAR_CSV_SQL = _count_rows_sql("table_name", "rows_written", _STAR_TABLE_SQL)
LOAD_STAR_DATABASE_SQL = _count_rows_sql("table_name", "rows_loaded", _STAR_TABLE_SQL)
SAVE_STAR_TABLES_SQL = "SELECT season, COUNT(*) AS rows FROM team_games GROUP BY season"

RUN_ANALYSIS_SUITE_SQL = _count_rows_sql(
    "query_name",
    "rows",
    {
        "win_pct_by_season": seasons.WIN_PCT_BY_SEASON_SQL,
        "points_for_against": seasons.POINTS_FOR_AGAINST_SQL,
        "venue_splits": seasons.VENUE_SPLITS_SQL,
        "season_standings": seasons.SEASON_STANDINGS_SQL,
        "rolling_form": sequences.ROLLING_FORM_SQL,
        "running_record": sequences.RUNNING_RECORD_SQL,
        "margin_swings": sequences.MARGIN_SWINGS_SQL,
        "season_vs_baseline": seasons.SEASON_VS_BASELINE_SQL,
        "home_edge": seasons.HOME_EDGE_SQL,
        "clutch_performance": seasons.CLUTCH_PERFORMANCE_SQL,
    },
)

PUBLISH_DASHBOARD_TABLES_SQL = _count_rows_sql(
    "dataset",
    "rows",
    {
        "leaderboard": dashboard.LEADERBOARD_SQL,
        "home_vs_away": dashboard.HOME_VS_AWAY_SQL,
        "form_over_time": sequences.FORM_OVER_TIME_SQL,
        "strength_vs_luck": dashboard.STRENGTH_VS_LUCK_SQL,
    },
)

STAR_INTEGRITY_GATE_SQL = "SELECT check_name, violations, violations = 0 AS passed FROM (\n" + _count_rows_sql(
    "check_name",
    "violations",
    {
        "primary_key_violations": check_ops.PRIMARY_KEY_VIOLATIONS_SQL,
        "foreign_key_violations": check_ops.FOREIGN_KEY_VIOLATIONS_SQL,
        "grain_violations": check_ops.GRAIN_VIOLATIONS_SQL,
    },
) + "\n)"

RELOAD_SEASONS_SQL = f"""
SELECT s.season, COUNT(f.season) AS rows_written
FROM (VALUES (2023), (2024)) AS s(season)
LEFT JOIN ({reshape.FACT_FROM_REPORTS_SQL.strip()}) AS f ON f.season = s.season
GROUP BY s.season
"""

# The leaderboard over all landed reports, for DuckDB.
_NEWEST_SQL = """SELECT * FROM (
  SELECT {score} AS hs, {other} AS aws, {names}, date,
         ROW_NUMBER() OVER (PARTITION BY competition, Season, Gamecode ORDER BY pulled_at DESC) AS rn
  FROM {table}) WHERE rn = 1"""

REFRESH_DASHBOARD_SQL = f"""
WITH games AS (
  {_NEWEST_SQL.format(table="game_reports", score="local.score", other="road.score",
    names="local.club.code AS hc, local.club.name AS hn, road.club.code AS ac, road.club.name AS an")}
  UNION ALL
  {_NEWEST_SQL.format(table="game_reports_flat", score="local_score", other="road_score",
    names="local_club_code AS hc, local_club_name AS hn, road_club_code AS ac, road_club_name AS an")}),
played AS (
  SELECT * FROM games
  WHERE hs IS NOT NULL AND NOT isnan(hs) AND aws IS NOT NULL AND NOT isnan(aws)
    AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
team_games AS (
  SELECT hc AS team_code, hn AS team, CAST(hs > aws AS INTEGER) AS win FROM played
  UNION ALL SELECT ac, an, CAST(aws > hs AS INTEGER) FROM played)
{dashboard.LEADERBOARD_SQL.strip()}
"""
