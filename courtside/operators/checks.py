"""Integrity checks of the star, run as jobs that return the violations.

A database would enforce keys at write time; here each check is a
distributed aggregate and an empty result passes. Fact rows are reduced per
key with a map-side combine before any shuffle, so even a key holding a large
share of the rows costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values of ``df`` that repeat, and one row for NULL keys if any.

    Columns: table_name, key_value (as text, NULL for the NULL row), n_rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows").cast("long"),
    )


def primary_key_violations(dim_team: DataFrame, dim_season: DataFrame) -> DataFrame:
    """Repeated or NULL ``team_code`` in dim_team and ``season`` in dim_season."""
    return key_violations(dim_team, "team_code", "dim_team").unionByName(
        key_violations(dim_season, "season", "dim_season")
    )


def missing_keys(fact: DataFrame, dim: DataFrame, key: str, label: str) -> DataFrame:
    """Non-null fact values of ``key`` with no equal value in ``dim``, with row counts."""
    per_value = (
        fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return per_value.join(known, key, "left_anti").select(
        F.lit(label).alias("fk"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows").cast("long"),
    )


def foreign_key_violations(fact: DataFrame, dim_team: DataFrame, dim_season: DataFrame) -> DataFrame:
    """Fact team codes missing from dim_team and seasons missing from dim_season.

    NULL fact keys pass. Comparison is exact: case and spaces matter.
    """
    return missing_keys(fact, dim_team, "team_code", "team_code").unionByName(
        missing_keys(fact, dim_season, "season", "season")
    )


def grain_violations(fact: DataFrame) -> DataFrame:
    """Games (season, gamecode) without exactly two fact rows, with the count."""
    counts = fact.groupBy("season", "gamecode").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return counts.where(F.col("n_rows") != 2)


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'dim_team' AS table_name, team_code AS key_value, COUNT(*) AS n_rows FROM dim_team
GROUP BY team_code HAVING team_code IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_season', CAST(season AS VARCHAR), COUNT(*) FROM dim_season
GROUP BY season HAVING season IS NULL OR COUNT(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'team_code' AS fk, team_code AS key_value, COUNT(*) AS n_rows FROM team_games f
WHERE team_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_team d WHERE d.team_code = f.team_code)
GROUP BY team_code
UNION ALL
SELECT 'season', CAST(season AS VARCHAR), COUNT(*) FROM team_games f
WHERE season IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_season d WHERE d.season = f.season)
GROUP BY season
"""

GRAIN_VIOLATIONS_SQL = """
SELECT season, gamecode, COUNT(*) AS n_rows FROM team_games GROUP BY season, gamecode HAVING COUNT(*) <> 2
"""
