"""Readers for landed reports and star tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Reports are read with a fixed
schema so that a drifting feed fails loudly instead of changing types.
Everything here is lazy; filters and projections applied later are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import (
    DIM_SEASON_SCHEMA,
    DIM_TEAM_SCHEMA,
    FACT_SCHEMA,
    FLAT_REPORT_SCHEMA,
    REPORT_SCHEMA,
)

# Default seasons pulled by the ingest.
DEFAULT_REPORT_SEASONS = [2022, 2023, 2024]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with a fixed schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_fact(spark: SparkSession, folder: str, name: str = "team_games") -> DataFrame:
    """The loaded fact: one row per team per played game."""
    return read_table(spark, folder, name, FACT_SCHEMA)


def read_dim_team(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_team", DIM_TEAM_SCHEMA)


def read_dim_season(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_season", DIM_SEASON_SCHEMA)


def _only_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return df
    return df.where(F.col("Season").isin([int(s) for s in seasons]))


def read_reports(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    seasons: Iterable[int] | None = None,
    flat: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read landed reports of the chosen seasons (all when ``seasons`` is None).

    ``path`` is a file or folder of landed reports in ``format`` (Parquet,
    JSON or CSV for flat reports), read with reader ``options`` such as the
    feed's ``timestampFormat``. Rows and values are returned unchanged, NaN
    scores and text included. The season filter reaches the scan.
    """
    schema = FLAT_REPORT_SCHEMA if flat else REPORT_SCHEMA
    reader = spark.read.schema(schema).format(format)
    if format == "csv":
        reader = reader.option("header", True)
    reader = reader.options(**(options or {}))
    return _only_seasons(reader.load(path), seasons)


def read_landed_reports(
    spark: SparkSession, folder: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Nested landed reports of a table folder (``game_reports``)."""
    return read_reports(spark, table_path(folder, "game_reports"), seasons=seasons)


def read_landed_flat_reports(
    spark: SparkSession, folder: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Flat landed reports of a table folder (``game_reports_flat``)."""
    return read_reports(spark, table_path(folder, "game_reports_flat"), seasons=seasons, flat=True)


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Nested reports with each nested field as the flat column named by its path."""
    return reports.select(
        F.col("Season"),
        F.col("Gamecode"),
        F.col("Round"),
        F.col("phaseType.name").alias("phase_type_name"),
        F.col("date"),
        F.col("local.club.name").alias("local_club_name"),
        F.col("local.club.code").alias("local_club_code"),
        F.col("local.score").alias("local_score"),
        F.col("road.club.name").alias("road_club_name"),
        F.col("road.club.code").alias("road_club_code"),
        F.col("road.score").alias("road_score"),
        F.col("competition"),
        F.col("pulled_at"),
    )


def union_seasons(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack report batches by column name; keep repeats, fill absent columns with NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_seasons needs at least one batch")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


READ_REPORTS_SQL = "SELECT * FROM game_reports WHERE Season IN (2022, 2023, 2024)"

UNION_SEASONS_SQL = """
SELECT * FROM game_reports_flat
UNION ALL
SELECT Season, Gamecode, Round, phaseType.name, date, local.club.name, local.club.code, local.score,
       road.club.name, road.club.code, road.score, competition, pulled_at
FROM game_reports
"""
