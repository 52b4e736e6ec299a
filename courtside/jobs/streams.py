"""Entry points for the streaming jobs: stream ``game_reports`` of a table folder
to completion of the files present, then return the maintained table.

Each job keeps its checkpoint and tables in its own output folder, so calling
it again resumes from the saved progress and changes nothing when no new
report files have landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.storage import job_dir as _job_dir
from courtside.streaming import reports as streams

# The streamed source is this file of the table folder; its path keys the
# job's checkpoint and tables.
SOURCE_FILE = "game_reports.parquet"


def _source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/{SOURCE_FILE}"


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return _job_dir(spark, job, _source(tables_dir))


def stream_reports_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_reports_to_fact(spark, tables_dir, job_dir(spark, "stream_reports_to_fact", tables_dir))


def stream_latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_latest_reports(spark, tables_dir, job_dir(spark, "stream_latest_reports", tables_dir))


def stream_running_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_running_standings(spark, tables_dir, job_dir(spark, "stream_running_standings", tables_dir))


def stream_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_landing_counts(spark, tables_dir, job_dir(spark, "stream_landing_counts", tables_dir))


def stream_daily_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_daily_results(spark, tables_dir, job_dir(spark, "stream_daily_results", tables_dir))


def stream_late_report_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_late_report_alerts(
        spark, tables_dir, job_dir(spark, "stream_late_report_alerts", tables_dir)
    )
