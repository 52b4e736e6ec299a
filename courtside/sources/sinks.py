"""Writers for the star: Parquet folders, CSV exports, JDBC loads, catalog tables,
and replacement of single season partitions.

Writers never delete paths themselves: replacing data is left to Spark's
overwrite of the folder or partition being written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

STAR_TABLES = ("fact_team_game", "dim_team", "dim_season")

# CSV text round-trips unchanged: no trimming, timestamps without a 'T'.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "escape": '"',
}

# Text may hold line breaks. Only a field without quotes is null, so blank text,
# which is written in quotes, stays text; no field holds this control character.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\x01"}

# A file with line breaks in its text is read by one task, so files stay small.
CSV_ROWS_PER_FILE = 1_000_000


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, partitioned when asked."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def spread_games(rows: DataFrame) -> DataFrame:
    """``rows`` (with season and gamecode) dealt out in shares of the size the session
    advises. A write in parts sorts the rows of a task, so it then sorts little at once."""
    return rows.hint("rebalance", F.col("season"), F.col("gamecode"))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row, text unchanged."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count gathered while it is written (no second pass).

    Read the count with ``rows_of(observation)`` after the write.
    """
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def rows_of(obs: Observation) -> int:
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_star_csv(star: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each star table as a CSV folder ``<folder>/<table>``; returns paths."""
    paths = {}
    for name in STAR_TABLES:
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(star[name], path)
        paths[name] = path
    return paths


def write_star_jdbc(
    star: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 16,
    batch_rows: int = 10000,
) -> None:
    """Replace dim_team, then dim_season, then fact_team_game in a database.

    Tables are dropped and recreated without keys or constraints, so a rerun
    succeeds. Column types are the database dialect's own, which also bind
    NULL text correctly. At most ``connections`` tasks write at once (Spark
    coalesces to that many), each inserting ``batch_rows`` rows per batch, so
    a large fact does not open one connection per partition. Not atomic
    across the three tables.
    """
    props = dict(properties or {})
    for name in ("dim_team", "dim_season", "fact_team_game"):
        (
            star[name]
            .write.mode("overwrite")
            .option("truncate", "false")
            .option("numPartitions", connections)
            .option("batchsize", batch_rows)
            .jdbc(url, name, properties=props)
        )


def jdbc_count(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> int:
    """Row count of a database table, counted by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return int(reader.load().collect()[0][0])


def save_table(df: DataFrame, name: str, path: str, partition_by: str | None = None) -> None:
    """Save ``df`` as catalog table ``name`` stored at ``path``, replacing it."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)


# Files of the saved fact: a task sorts all rows of one, which take some 40 times the room there.
FACT_FILE_BYTES = 1 << 24


def buckets_for(size: int, parts: int, file_bytes: int = 1 << 30) -> int:
    """Buckets that give files of about ``file_bytes`` to a table of ``size`` bytes in
    ``parts`` partitions: a file for each bucket and partition."""
    return max(1, -(-size // (file_bytes * max(1, parts))))


def save_star_tables(
    star: Mapping[str, DataFrame], folder: str, buckets: int = 64, prefix: str = ""
) -> dict[str, str]:
    """Save the fact laid out for lookups by season, team and venue, and the dimensions.

    The fact is partitioned by season (season filters prune folders), bucketed
    by team_code (joins and aggregates on team_code read buckets in place,
    with no shuffle) and sorted by team_code then venue inside each file
    (team and venue filters skip row groups). :func:`buckets_for` derives ``buckets``
    from the size of the fact.

    Rows are first shuffled on (season, bucket id) over the session's
    shuffle partitions, the bucket id being Spark's own for bucketing, so
    every (season, bucket) is written by exactly one task as one file while
    the write stays spread over many tasks. Returns the table names.
    """
    names = {t: f"{prefix}{t}" for t in STAR_TABLES}
    fact = star["fact_team_game"]
    bucket_id = F.pmod(F.hash(F.col("team_code")), F.lit(buckets))
    (
        fact.repartition(F.col("season"), bucket_id)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", f"{folder.rstrip('/')}/fact_team_game")
        .partitionBy("season")
        .bucketBy(buckets, "team_code")
        .sortBy("team_code", "venue")
        .saveAsTable(names["fact_team_game"])
    )
    for t in ("dim_team", "dim_season"):
        save_table(star[t], names[t], f"{folder.rstrip('/')}/{t}")
    return names


def ensure_partitioned_table(spark: SparkSession, name: str, path: str, schema, partition_col: str) -> None:
    """Register the Parquet table at ``path`` in the catalog, creating it if new."""
    if not spark.catalog.tableExists(name):
        # An empty append creates the folder when it is new and leaves data alone.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_col).parquet(path)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
        )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def replace_partitions(
    spark: SparkSession,
    staged: DataFrame,
    table: str,
    path: str,
    partition_col: str,
    values: Iterable,
) -> None:
    """Replace partitions ``values`` of ``table`` (stored at ``path``) with the
    matching staged rows.

    Partitions that have staged rows are replaced in one write to the table's
    folder with dynamic partition overwrite (set on the write itself, so the
    session's mode does not matter); a value with no staged rows is emptied
    with a static partition overwrite. Every other partition is untouched.
    ``staged`` should be materialised (read from files) so that it does not
    read the table being replaced.
    """
    wanted = list(values)
    cols = [c for c in spark.table(table).columns if c != partition_col]
    present = set(distinct_values(staged.where(F.col(partition_col).isin(wanted)), partition_col))
    if present:
        rows = staged.where(F.col(partition_col).isin(sorted(present))).select(*cols, partition_col)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    empty = [v for v in wanted if v not in present]
    if empty:
        view = f"_staged_{table}"
        staged.createOrReplaceTempView(view)
        select = ", ".join(f"`{c}`" for c in cols)
        try:
            for v in empty:
                lit = int(v) if isinstance(v, int) else f"'{v}'"
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = {lit}) "
                    f"SELECT {select} FROM {view} WHERE `{partition_col}` = {lit}"
                )
        finally:
            spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (such as season), sorted."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
