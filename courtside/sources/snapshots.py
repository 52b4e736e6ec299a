"""Tables replaced as a whole, or in parts, without ever being half written.

A snapshot folder holds data files, which never change once written, and small
numbered version files. A version lists, for each of its tables, the folders that make
it up. A writer puts new data beside the old, then adds the next version: readers
see the tables before or after it, never in between, and a stop at any point leaves
the last version whole. Several tables published in one version change together.

Parts that a change doesn't touch are listed again, not rewritten. Nothing is deleted:
older versions stay readable by number, and removing data that no wanted version lists
is up to whoever runs the store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtside.sources.storage import child_names, read_text, write_text_once

# Folder names of parts: ``part=<value>``, or no such level for a table in one part.
PART = "part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"

# Names make up most of the tables, and this codec stores them in two thirds of the room.
CODEC = "zstd"

Tables = dict[str, dict[str, str]]


def newest_version(spark: SparkSession, folder: str) -> int:
    """Number of the last version, 0 if there is none yet."""
    return max((int(n) for n in child_names(spark, f"{folder}/versions") if n.isdigit()), default=0)


def tables_of(spark: SparkSession, folder: str, version: int | None = None) -> Tables:
    """The tables of a version (the last by default): part values and their folders."""
    version = newest_version(spark, folder) if version is None else version
    return json.loads(read_text(spark, f"{folder}/versions/{version}")) if version else {}


def store(df: DataFrame, folder: str, table: str, part_by: Column | None = None) -> dict[str, str]:
    """Write ``df`` as new files below ``folder``, in one part for each value of
    ``part_by`` (of few values), and return the parts. Readers don't see them
    before they are published."""
    path = f"{folder}/data/{table}/{uuid.uuid4().hex}"
    if part_by is None:
        df.write.parquet(path, compression=CODEC)
        return {"": path}
    df.withColumn(PART, part_by).write.partitionBy(PART).parquet(path, compression=CODEC)
    names = (n for n in child_names(df.sparkSession, path) if n.startswith(f"{PART}="))
    return {n.removeprefix(f"{PART}="): f"{path}/{n}" for n in names}


def publish(spark: SparkSession, folder: str, tables: Mapping[str, Mapping[str, str]], after: int) -> int:
    """Make ``tables`` the version that follows ``after``, all at once.

    Fails if another writer has published since ``after`` was read; nothing is
    changed then, and the caller may start again from the newer version.
    """
    if not write_text_once(spark, f"{folder}/versions/{after + 1}", json.dumps(tables)):
        raise RuntimeError(f"version {after + 1} of {folder} was published by another writer")
    return after + 1


def select_parts(parts: Mapping[str, str], values: Iterable, inside: bool = True) -> dict[str, str]:
    """The ``parts`` of ``values``, or all others."""
    wanted = {NULL_PART if v is None else str(v) for v in values}
    return {value: path for value, path in parts.items() if (value in wanted) == inside}


def open_parts(spark: SparkSession, parts: Mapping[str, str], schema: StructType) -> DataFrame:
    """The rows of ``parts``, published or not."""
    return spark.read.schema(schema).parquet(*parts.values()) if parts else spark.createDataFrame([], schema)


def read(spark: SparkSession, folder: str, table: str, schema: StructType, version: int | None = None) -> DataFrame:
    """A table as of a version, the last by default."""
    return open_parts(spark, tables_of(spark, folder, version).get(table, {}), schema)
