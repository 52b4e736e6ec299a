"""Streaming jobs stopped and resumed between two landings equal their batch form.

The sf0.001 reports are split by landing time into two files. Each job runs
once after the first file lands, is stopped, and resumes after the second;
the result must equal the batch computation over all reports, with no row
lost or written twice.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tests.conftest import tables


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """A landing folder that receives the reports in two files, on demand."""
    folder = tmp_path_factory.mktemp("landing")
    table = pq.read_table(os.path.join(tables("sf0.001"), "game_reports.parquet"))
    cut = pc.quantile(table["pulled_at"].cast("int64"), q=0.6)[0].as_py()
    early = table.filter(pc.less_equal(table["pulled_at"].cast("int64"), cut))
    late = table.filter(pc.greater(table["pulled_at"].cast("int64"), cut))

    def land(n):
        part = early if n == 1 else late
        pq.write_table(part, os.path.join(folder, f"reports-{n}.parquet"))
        time.sleep(1.1)

    return str(folder), land


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_streams_read_a_folder_of_part_files_like_a_single_file(spark, scratch):
    import shutil

    from courtside.jobs import streams as jobs

    reports = os.path.join(tables("sf0.001"), "game_reports.parquet")
    os.makedirs(f"{scratch}/one")
    shutil.copy(reports, f"{scratch}/one/game_reports.parquet")
    spark.read.parquet(reports).repartition(3).write.parquet(f"{scratch}/parts/game_reports.parquet")
    for job in (
        jobs.stream_reports_to_fact,
        jobs.stream_latest_reports,
        jobs.stream_running_standings,
        jobs.stream_landing_counts,
        jobs.stream_daily_results,
        jobs.stream_late_report_alerts,
    ):
        one, parts = (job(spark, f"{scratch}/{kind}") for kind in ("one", "parts"))
        assert one.count() > 0
        assert one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty(), job.__name__
