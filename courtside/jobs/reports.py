"""Entry points over the landed reports of a table folder (``game_reports`` and
``game_reports_flat``): the reshaping steps one at a time, and report quality
and league questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import latest, reshape
from courtside.plans import forecast, history, luck, reports
from courtside.sources.sinks import write_parquet
from courtside.sources.storage import job_dir
from courtside.sources.tables import (
    DEFAULT_REPORT_SEASONS,
    flatten_reports,
    read_landed_flat_reports,
    read_landed_reports,
)
from courtside.sources.tables import union_seasons as stack_reports


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed nested reports of the default seasons, unchanged."""
    return read_landed_reports(spark, tables_dir, seasons=DEFAULT_REPORT_SEASONS)


def union_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat reports stacked with the nested ones flattened, by column name."""
    flat = read_landed_flat_reports(spark, tables_dir)
    nested = flatten_reports(read_landed_reports(spark, tables_dir))
    return stack_reports([flat, nested])


def normalize_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.normalize_reports(read_landed_reports(spark, tables_dir))


def unpivot_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.unpivot_sides(reshape.normalize_reports(read_landed_reports(spark, tables_dir)))


def drop_unplayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = reshape.normalize_reports(read_landed_reports(spark, tables_dir))
    return reshape.drop_unplayed(reshape.unpivot_sides(games))


def with_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = reshape.normalize_reports(read_landed_reports(spark, tables_dir))
    return reshape.played_sides(games)


def parse_game_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with parsed dates; rows whose date text does not parse are
    written to the job's quarantine folder with their report fields."""
    games = reshape.normalize_reports(read_landed_reports(spark, tables_dir))
    write_parquet(reshape.quarantine_from_games(games), job_dir(spark, "parse_game_dates", tables_dir) + "/quarantine")
    return reshape.fact_from_games(games)


def latest_report_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_report_per_game(read_landed_reports(spark, tables_dir))


def report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_quarantine(read_landed_reports(spark, tables_dir))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_reports(read_landed_reports(spark, tables_dir))


def half_scored_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.half_scored_games(read_landed_reports(spark, tables_dir))


def competition_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.competition_season_summary(read_landed_reports(spark, tables_dir))


def league_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.league_tables(read_landed_reports(spark, tables_dir))


def report_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_landing_lag(read_landed_reports(spark, tables_dir))


def approx_distinct_clubs_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_clubs_per_season(read_landed_reports(spark, tables_dir))


def approx_top_competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_competitions(read_landed_reports(spark, tables_dir))


def reconcile_reports_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_reports_to_fact(read_landed_reports(spark, tables_dir))


def competition_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.competition_balance(read_landed_reports(spark, tables_dir))


def score_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_corrections(read_landed_reports(spark, tables_dir))


def season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the season of 2024 may end for every club."""
    return forecast.season_forecast(read_landed_reports(spark, tables_dir))


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the fact's rows, with the time each was valid."""
    return history.fact_history(read_landed_reports(spark, tables_dir))


def season_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each club would finish first if its season were played again."""
    return luck.season_replay(read_landed_reports(spark, tables_dir))
