"""Structured Streaming jobs over landed game reports.

The feed is a folder of report files; each query reads it as a stream with a
fixed schema and keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off. Two sink patterns are used:

- append to a Parquet file sink (exactly once through Spark's sink log):
  fact rows, quarantined rows and late-report alerts;
- ``foreachBatch`` ledgers: each micro-batch writes only its own rows (the
  newest pull of each of its games, or counts) under its batch id, and a
  replayed batch overwrites them; readers merge the ledger's entries, which are
  compacted from time to time. No batch rewrites what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import hours_between, kickoff_local, kickoff_utc, score_int, score_present
from courtside.operators.latest import flat_report_fields, latest_of
from courtside.operators.reshape import fact_from_reports, normalize_reports, quarantine_from_games
from courtside.plans.reports import standings_from_latest
from courtside.schemas import FACT_COLUMNS, FACT_SCHEMA, LANDING_COUNTS_SCHEMA, LATEST_REPORT_SCHEMA, REPORT_SCHEMA
from courtside.sources.ledger import add_entry, read_ledger


# The landed report table of a table folder.
REPORT_FILE = "game_reports.parquet"


def report_stream(
    spark: SparkSession, folder: str, pattern: str | None = REPORT_FILE, files_per_trigger: int = 64
) -> DataFrame:
    """The landed report table named ``pattern`` in ``folder`` (every file of
    ``folder`` when None, as in a landing folder) as a stream, oldest file first, with the
    fixed report schema. A micro-batch takes up to ``files_per_trigger``
    files, so a backlog is worked off in a few large batches."""
    reader = spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    # As a glob the table's path stands for a single file and for a folder of part files alike.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]" if pattern else folder)


def _drain(writer, checkpoint: str) -> None:
    """Run a query until the files present now are processed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- fact rows --------------------------------------------------------------------------


def stream_reports_to_fact(spark: SparkSession, source: str, out: str, pattern: str | None = REPORT_FILE) -> DataFrame:
    """Append fact rows of streamed reports to ``<out>/fact`` (partitioned by
    season) and rows with unparseable dates to ``<out>/quarantine``.

    Every landed row counts. Returns the fact as written so far.
    """
    reports = report_stream(spark, source, pattern)
    fact = fact_from_reports(reports)
    _drain(
        fact.writeStream.format("parquet").option("path", f"{out}/fact").partitionBy("season").outputMode("append"),
        f"{out}/_checkpoints/fact",
    )
    rejects = quarantine_from_games(normalize_reports(report_stream(spark, source, pattern)))
    _drain(
        rejects.writeStream.format("parquet").option("path", f"{out}/quarantine").outputMode("append"),
        f"{out}/_checkpoints/quarantine",
    )
    return spark.read.schema(FACT_SCHEMA).parquet(f"{out}/fact").select(*FACT_COLUMNS)


# --- latest report per game ------------------------------------------------------------------


def _newest_pulls(reports: DataFrame, out: str) -> DataFrame:
    """The newest row of each game among all streamed ``reports`` so far.

    Each micro-batch adds the newest pulls it holds to a ledger below ``out``, which
    is merged into one table from time to time; an older pull arriving late is
    added too, but never chosen.
    """
    folder = f"{out}/newest"
    record = lambda batch, batch_id: add_entry(latest_of(flat_report_fields(batch)), folder, batch_id)
    _drain(reports.writeStream.foreachBatch(record), f"{out}/_checkpoints/newest")
    return read_ledger(reports.sparkSession, folder, LATEST_REPORT_SCHEMA, latest_of)


def stream_latest_reports(spark: SparkSession, source: str, out: str, pattern: str | None = REPORT_FILE) -> DataFrame:
    """The newest report of each game, kept up to date as reports stream in."""
    return _newest_pulls(report_stream(spark, source, pattern), out)


def stream_running_standings(
    spark: SparkSession, source: str, out: str, pattern: str | None = REPORT_FILE
) -> DataFrame:
    """Live standings per competition and season as reports and corrections stream
    in: a corrected pull replaces the earlier version's effect."""
    return standings_from_latest(_newest_pulls(report_stream(spark, source, pattern), out))


# --- feed monitoring -------------------------------------------------------------------------


def stream_landing_counts(spark: SparkSession, source: str, out: str, pattern: str | None = REPORT_FILE) -> DataFrame:
    """Landed rows and distinct games per competition and landing hour (UTC).

    Each micro-batch adds its rows counted per (competition, hour, game) to a
    ledger. No row is dropped as late. Returns the totals over the ledger.
    """
    keys = ["competition", "hour", "Season", "Gamecode"]

    def record(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_micros(F.unix_micros("pulled_at") - F.pmod(F.unix_micros("pulled_at"), F.lit(3600 * 10**6)))
        counts = batch.withColumn("hour", hour).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        add_entry(counts, f"{out}/counts", batch_id)

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("rows").alias("rows"))

    _drain(report_stream(spark, source, pattern).writeStream.foreachBatch(record), f"{out}/_checkpoints/landing")
    return read_ledger(spark, f"{out}/counts", LANDING_COUNTS_SCHEMA, total).groupBy("competition", "hour").agg(
        F.sum("rows").cast("long").alias("landed_rows"), F.count(F.lit(1)).alias("games")
    )


def _on_time(reports: DataFrame, days: int) -> DataFrame:
    kickoff = kickoff_utc("date")
    return reports.where(
        kickoff.isNotNull() & (F.unix_micros("pulled_at") - F.unix_micros(kickoff) <= F.lit(days * 86400 * 10**6))
    )


def stream_daily_results(
    spark: SparkSession, source: str, out: str, days: int = 7, pattern: str | None = REPORT_FILE
) -> DataFrame:
    """Daily results per competition by game day, from reports landing within
    ``days`` days of kick-off (both read as UTC); later rows are dropped.

    The result counts each game's newest on-time report when both scores are present.
    """
    newest = _newest_pulls(_on_time(report_stream(spark, source, pattern), days), out)
    latest = newest.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    # The kick-off text is UTC wall-clock time, so its own date is the game day,
    # whatever the session time zone.
    day = F.to_date(kickoff_local("date_text"))
    hs, as_ = score_int("home_score"), score_int("away_score")
    return latest.groupBy("competition", day.alias("game_day")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(hs > as_).alias("home_wins"),
        F.sum(hs + as_).cast("long").alias("total_points"),
    )


def late_report_alerts(reports: DataFrame, hours: float = 72.0) -> DataFrame:
    """Scored reports landing more than ``hours`` after kick-off (UTC), with the lag."""
    kickoff = kickoff_utc("date")
    lag = hours_between("pulled_at", kickoff)
    scored = score_present("local.score") & score_present("road.score")
    return reports.where(kickoff.isNotNull() & scored & (lag > hours)).select(
        "competition",
        F.col("Season").alias("season"),
        F.col("Gamecode").alias("gamecode"),
        "pulled_at",
        lag.alias("lag_hours"),
    )


def stream_late_report_alerts(
    spark: SparkSession, source: str, out: str, pattern: str | None = REPORT_FILE
) -> DataFrame:
    """Flag scored reports landing over 72 hours after kick-off as they arrive.

    Repeats of an alert are dropped by streaming de-duplication (its state
    holds alert keys only), and the file sink writes each alert exactly once
    across restarts.
    """
    alerts = late_report_alerts(report_stream(spark, source, pattern)).dropDuplicates(
        ["competition", "season", "gamecode", "pulled_at"]
    )
    _drain(
        alerts.writeStream.format("parquet").option("path", f"{out}/alerts").outputMode("append"),
        f"{out}/_checkpoints/alerts",
    )
    return spark.read.parquet(f"{out}/alerts").select("competition", "season", "gamecode", "pulled_at", "lag_hours")


# DuckDB statements of what each stream holds once the whole table has been read.

STREAM_LANDING_COUNTS_SQL = """
SELECT competition, date_trunc('hour', pulled_at) AS hour, COUNT(*) AS landed_rows,
       COUNT(DISTINCT (Season, Gamecode)) AS games
FROM game_reports GROUP BY competition, date_trunc('hour', pulled_at)
"""

_VALID = (
    "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL"
)
_KICKOFF = "CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)"
_LAG_HOURS = f"(epoch_us(pulled_at) - epoch_us({_KICKOFF})) / 3.6e9"
_BOTH_SCORED = (
    "local.score IS NOT NULL AND NOT isnan(local.score) AND road.score IS NOT NULL AND NOT isnan(road.score)"
)

STREAM_LATE_REPORT_ALERTS_SQL = f"""
SELECT DISTINCT competition, Season AS season, Gamecode AS gamecode, pulled_at, {_LAG_HOURS} AS lag_hours
FROM game_reports
WHERE {_VALID} AND {_BOTH_SCORED} AND {_LAG_HOURS} > 72
"""

STREAM_DAILY_RESULTS_SQL = f"""
WITH on_time AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY competition, Season, Gamecode ORDER BY pulled_at DESC) AS rn
  FROM game_reports
  WHERE {_VALID} AND epoch_us(pulled_at) - epoch_us({_KICKOFF}) <= CAST(7 AS BIGINT) * 86400 * 1000000)
SELECT competition, CAST({_KICKOFF} AS DATE) AS game_day, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE local.score > road.score) AS home_wins,
       CAST(SUM(CAST(CASE WHEN isnan(local.score) THEN NULL ELSE local.score END AS INTEGER)
                + CAST(CASE WHEN isnan(road.score) THEN NULL ELSE road.score END AS INTEGER)) AS BIGINT) AS total_points
FROM on_time WHERE rn = 1 AND {_BOTH_SCORED}
GROUP BY competition, CAST({_KICKOFF} AS DATE)
"""
