"""Entry points for the integrity checks of the loaded star of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import checks
from courtside.sources.tables import read_dim_season, read_dim_team, read_fact


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.primary_key_violations(read_dim_team(spark, tables_dir), read_dim_season(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.foreign_key_violations(
        read_fact(spark, tables_dir), read_dim_team(spark, tables_dir), read_dim_season(spark, tables_dir)
    )


def grain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.grain_violations(read_fact(spark, tables_dir))
