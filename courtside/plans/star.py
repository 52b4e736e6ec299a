"""Build, check and publish the star schema.

``build_star`` turns normalised games into the fact, the quarantine of rows
whose date text does not parse, and the dimensions. ``write_star`` reads the raw
reports once: all team rows go to one folder, partitioned by status (fact or
quarantine) and season. The dimensions and the load summary come from one
count of the written fact by season, club and name.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtside.operators.checks import foreign_key_violations, grain_violations, primary_key_violations
from courtside.operators.dims import load_summary, season_dimension, team_aliases, team_dimension
from courtside.operators.reshape import fact_from_games, quarantine_from_games, sides_with_reason
from courtside.schemas import FACT_COLUMNS, FACT_SCHEMA
from courtside.sources.sinks import spread_games, write_parquet
from courtside.sources.storage import cut_lineage
from courtside.sources.workers import run_together

log = logging.getLogger(__name__)


@dataclass
class StarPaths:
    sides: str
    fact: str
    quarantine: str
    aliases: str
    dim_team: str
    dim_season: str
    summary: str


def star_paths(folder: str) -> StarPaths:
    f = folder.rstrip("/")
    return StarPaths(
        sides=f"{f}/sides",
        fact=f"{f}/sides/status=fact",
        quarantine=f"{f}/sides/status=quarantine",
        aliases=f"{f}/team_aliases",
        dim_team=f"{f}/dim_team",
        dim_season=f"{f}/dim_season",
        summary=f"{f}/load_summary",
    )


def build_star(games: DataFrame) -> dict[str, DataFrame]:
    """Lazy star from normalised games: fact, quarantine, aliases, dim_team, dim_season."""
    fact = fact_from_games(games)
    return {
        "fact_team_game": fact,
        "quarantine": quarantine_from_games(games),
        "team_aliases": team_aliases(fact),
        "dim_team": team_dimension(fact),
        "dim_season": season_dimension(fact),
    }


def read_written_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a star that :func:`write_star` wrote to ``folder``."""
    schema = StructType([*FACT_SCHEMA.fields, StructField("status", StringType())])
    return spark.read.schema(schema).parquet(star_paths(folder).sides).where("status = 'fact'").select(*FACT_COLUMNS)


def write_star(spark: SparkSession, games: DataFrame, folder: str) -> DataFrame:
    """Write the star built from ``games`` below ``folder``; return the written fact.

    Writes the fact and the quarantine in one pass, then the alias table,
    the keyed team dimension, the season dimension and a one-row load
    summary (fact, alias and season rows), which is also logged.
    """
    paths = star_paths(folder)
    status = F.when(F.col("reason").isNull(), "fact").otherwise("quarantine")
    sides_with_reason(spread_games(games)).withColumn("status", status).write.mode("overwrite").partitionBy("status", "season").parquet(paths.sides)
    fact = read_written_fact(spark, folder)
    # A row for each club, name and season: all that the small tables need of the fact.
    names = cut_lineage(fact.groupBy("season", "team_code", "team").agg(F.count(F.lit(1)).alias("rows")))
    derived = [
        (team_aliases(names), paths.aliases),
        (team_dimension(names), paths.dim_team),
        (season_dimension(names), paths.dim_season),
        (load_summary(names, "rows"), paths.summary),
    ]
    run_together(lambda pair: write_parquet(*pair), derived)
    summary = spark.read.parquet(paths.summary).collect()[0]
    log.info("load summary: %s", summary.asDict())
    return fact


def integrity_checks(fact: DataFrame, dim_team: DataFrame, dim_season: DataFrame) -> dict[str, DataFrame]:
    """The three star checks, each a DataFrame of violations (empty passes)."""
    return {
        "primary_key_violations": primary_key_violations(dim_team, dim_season),
        "foreign_key_violations": foreign_key_violations(fact, dim_team, dim_season),
        "grain_violations": grain_violations(fact),
    }
