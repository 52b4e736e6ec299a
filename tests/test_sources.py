"""Landed reports read back the same from JSON and CSV, and batches stack by name."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from courtside.sources.tables import (
    flatten_reports,
    read_landed_flat_reports,
    read_landed_reports,
    read_reports,
    union_seasons,
)
from tests.conftest import tables


def bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def test_nested_reports_round_trip_through_json(spark, scratch):
    reports = read_landed_reports(spark, tables("sf0.001"))
    reports.write.mode("overwrite").options(**MICROS).json(f"{scratch}/json")
    back = read_reports(spark, f"{scratch}/json", format="json", options=MICROS)
    assert bag(back) == bag(reports)
    chosen = read_reports(spark, f"{scratch}/json", format="json", seasons=[2023], options=MICROS)
    assert chosen.count() == reports.where("Season = 2023").count()


def test_flat_reports_round_trip_through_csv(spark, scratch):
    flat = read_landed_flat_reports(spark, tables("sf0.001"))
    csv_options = {**MICROS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    flat.write.mode("overwrite").option("header", True).options(**csv_options).csv(f"{scratch}/csv")
    back = read_reports(spark, f"{scratch}/csv", format="csv", flat=True, options=csv_options)
    assert bag(back) == bag(flat)


def test_batches_stack_by_name_with_missing_columns(spark):
    nested = flatten_reports(read_landed_reports(spark, tables("sf0.001")))
    partial = nested.drop("competition").limit(5)
    stacked = union_seasons([nested, partial])
    assert stacked.count() == nested.count() + 5
    assert stacked.where(F.col("competition").isNull()).count() >= 5


def test_csv_text_reads_back_unchanged(spark, scratch):
    from courtside.sources import sinks

    # Made-up names with the marks that CSV readers trip over.
    names = ["", " padded ", 'a "quoted" name', "two\nlines", "comma, here", "back\\slash\\", None]
    rows = spark.createDataFrame(list(enumerate(names)), "id INT, name STRING")
    sinks.write_csv(rows, f"{scratch}/names")
    back = sinks.read_csv(spark, f"{scratch}/names", rows.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(names))
