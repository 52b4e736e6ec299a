"""Fixed schemas of the landed reports and of the star tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CLUB = StructType([StructField("name", StringType()), StructField("code", StringType())])
SIDE = StructType([StructField("club", CLUB), StructField("score", DoubleType())])

# A landed game report as the league feed returns it, nested.
REPORT_SCHEMA = StructType(
    [
        StructField("Season", IntegerType()),
        StructField("Gamecode", LongType()),
        StructField("Round", IntegerType()),
        StructField("phaseType", StructType([StructField("name", StringType())])),
        StructField("date", StringType()),
        StructField("local", SIDE),
        StructField("road", SIDE),
        StructField("competition", StringType()),
        StructField("pulled_at", TimestampType()),
    ]
)

# The same report with every nested field flattened into a plain column.
FLAT_REPORT_SCHEMA = StructType(
    [
        StructField("Season", IntegerType()),
        StructField("Gamecode", LongType()),
        StructField("Round", IntegerType()),
        StructField("phase_type_name", StringType()),
        StructField("date", StringType()),
        StructField("local_club_name", StringType()),
        StructField("local_club_code", StringType()),
        StructField("local_score", DoubleType()),
        StructField("road_club_name", StringType()),
        StructField("road_club_code", StringType()),
        StructField("road_score", DoubleType()),
        StructField("competition", StringType()),
        StructField("pulled_at", TimestampType()),
    ]
)

# One typed row per game report, holding the eleven fields the star uses.
GAMES_SCHEMA = StructType(
    [
        StructField("season", IntegerType()),
        StructField("gamecode", LongType()),
        StructField("round", IntegerType()),
        StructField("phase", StringType()),
        StructField("game_date", StringType()),
        StructField("home_code", StringType()),
        StructField("home_name", StringType()),
        StructField("home_score", IntegerType()),
        StructField("away_code", StringType()),
        StructField("away_name", StringType()),
        StructField("away_score", IntegerType()),
    ]
)

# The fact: one row per team per played game.
FACT_SCHEMA = StructType(
    [
        StructField("season", IntegerType()),
        StructField("gamecode", LongType()),
        StructField("round", IntegerType()),
        StructField("phase", StringType()),
        StructField("game_date", TimestampNTZType()),
        StructField("team", StringType()),
        StructField("team_code", StringType()),
        StructField("pts", IntegerType()),
        StructField("opp", StringType()),
        StructField("opp_code", StringType()),
        StructField("opp_pts", IntegerType()),
        StructField("venue", StringType()),
        StructField("win", IntegerType()),
        StructField("margin", IntegerType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Team rows kept out of the fact: the same columns with the landed date text, and why.
QUARANTINE_SCHEMA = StructType(
    [StructField("date_text", StringType()) if f.name == "game_date" else f for f in FACT_SCHEMA.fields]
    + [StructField("reason", StringType())]
)

DIM_TEAM_SCHEMA = StructType(
    [StructField("team_code", StringType()), StructField("team_name", StringType())]
)

DIM_SEASON_SCHEMA = StructType(
    [StructField("season", IntegerType()), StructField("season_label", StringType())]
)

CHECK_RESULT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)

# Latest landed report of a game, flattened; scores keep DOUBLE with NaN as NULL.
LATEST_REPORT_SCHEMA = StructType(
    [
        StructField("competition", StringType()),
        StructField("season", IntegerType()),
        StructField("gamecode", LongType()),
        StructField("round", IntegerType()),
        StructField("phase", StringType()),
        StructField("date_text", StringType()),
        StructField("home_code", StringType()),
        StructField("home_name", StringType()),
        StructField("home_score", DoubleType()),
        StructField("away_code", StringType()),
        StructField("away_name", StringType()),
        StructField("away_score", DoubleType()),
        StructField("pulled_at", TimestampType()),
    ]
)

# Landed rows per game and landing hour.
LANDING_COUNTS_SCHEMA = StructType(
    [
        StructField("competition", StringType()),
        StructField("hour", TimestampType()),
        StructField("Season", IntegerType()),
        StructField("Gamecode", LongType()),
        StructField("rows", LongType()),
    ]
)
