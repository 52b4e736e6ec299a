"""Entry points for the analyses: read the fact of a table folder, answer one question.

Each function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``team_games.parquet`` (and ``dim_team.parquet`` where named) and returns the
lazy result. Parameters keep their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import dashboard, league, luck, models, pregame, ratings, seasons, sequences
from courtside.sources.tables import read_dim_team, read_fact


def win_pct_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.win_pct_by_season(read_fact(spark, tables_dir))


def win_pct_by_season_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.win_pct_by_season_code(read_fact(spark, tables_dir))


def points_for_against(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.points_for_against(read_fact(spark, tables_dir), read_dim_team(spark, tables_dir))


def venue_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.venue_splits(read_fact(spark, tables_dir))


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.season_standings(read_fact(spark, tables_dir))


def team_season_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.team_season_ranks(read_fact(spark, tables_dir))


def season_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.season_vs_baseline(read_fact(spark, tables_dir))


def home_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.home_edge(read_fact(spark, tables_dir))


def home_edge_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.home_edge_ranking(read_fact(spark, tables_dir))


def clutch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.clutch_performance(read_fact(spark, tables_dir))


def team_season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.team_season_report(read_fact(spark, tables_dir))


def season_over_season_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.season_over_season_change(read_fact(spark, tables_dir))


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.rolling_form, read_fact(spark, tables_dir))


def form_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.form_over_time, read_fact(spark, tables_dir))


def running_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.running_record, read_fact(spark, tables_dir))


def margin_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.margin_swings, read_fact(spark, tables_dir))


def longest_win_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.longest_win_streak, read_fact(spark, tables_dir))


def current_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.current_streak, read_fact(spark, tables_dir))


def postponed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.by_club_season(sequences.postponed_games, read_fact(spark, tables_dir))


def standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.standings_by_round(read_fact(spark, tables_dir))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.leaderboard(read_fact(spark, tables_dir))


def home_vs_away(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.home_vs_away(read_fact(spark, tables_dir))


def strength_vs_luck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.strength_vs_luck(read_fact(spark, tables_dir))


def overstated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.overstated_records(read_fact(spark, tables_dir))


def home_advantage_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.home_advantage_exceptions(read_fact(spark, tables_dir))


def home_advantage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.home_advantage_by_season(read_fact(spark, tables_dir))


def home_advantage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.home_advantage_share(read_fact(spark, tables_dir))


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.season_summary(read_fact(spark, tables_dir))


def scoring_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.scoring_by_round(read_fact(spark, tables_dir))


def margin_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.margin_distribution(read_fact(spark, tables_dir))


def biggest_wins_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.biggest_wins_top_k(read_fact(spark, tables_dir))


def pythagorean_luck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.pythagorean_luck(read_fact(spark, tables_dir))


def close_game_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.close_game_record(read_fact(spark, tables_dir))


def venue_margin_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.venue_margin_splits(read_fact(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.head_to_head(read_fact(spark, tables_dir))


def strength_of_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.strength_of_schedule(read_fact(spark, tables_dir))


def rename_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.rename_history(read_fact(spark, tables_dir))


def shared_team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.shared_team_names(read_fact(spark, tables_dir))


def approx_margin_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.approx_margin_quantiles(read_fact(spark, tables_dir))


def approx_median_points_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.approx_median_points_by_team(read_fact(spark, tables_dir))


def schedule_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.schedule_components(read_fact(spark, tables_dir))


def team_ratings_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.team_ratings_least_squares(read_fact(spark, tables_dir))


def home_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.home_win_model(read_fact(spark, tables_dir))


def next_season_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.next_season_win_model(read_fact(spark, tables_dir))


def regression_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.regression_risk_flags(read_fact(spark, tables_dir))


def rating_vs_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_vs_record(read_fact(spark, tables_dir))


def rest_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.rest_advantage(read_fact(spark, tables_dir))


def skill_or_luck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return luck.skill_or_luck(read_fact(spark, tables_dir))


def pregame_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pregame.pregame_features(read_fact(spark, tables_dir))


def club_form_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pregame.club_form_by_rating(read_fact(spark, tables_dir))
