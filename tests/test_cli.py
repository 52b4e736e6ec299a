"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

from courtside.__main__ import available_jobs, main
from tests.conftest import tables


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "season_standings" in listed and "stream_latest_reports" in listed
    assert len(listed) == len(available_jobs()) >= 87


def test_writes_a_result(spark, scratch):
    out = f"{scratch}/standings"
    assert main(["season_standings", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
