"""Running totals split across tasks equal the single-window results, also
when one club-season is made to hold most of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtside.plans import sequences
from courtside.sources.tables import read_fact
from tests.conftest import tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_equals_window(spark, scale):
    fact = read_fact(spark, tables(scale))
    assert bag(sequences.running_record(fact, split_groups=True)) == bag(sequences.running_record(fact))
    assert bag(sequences.margin_swings(fact, split_groups=True)) == bag(sequences.margin_swings(fact))
    assert bag(sequences.rolling_form(fact, split_groups=True)) == bag(sequences.rolling_form(fact))
    assert bag(sequences.form_over_time(fact, split_groups=True)) == bag(sequences.form_over_time(fact))
    assert bag(sequences.longest_win_streak(fact, split_groups=True)) == bag(sequences.longest_win_streak(fact))
    assert bag(sequences.current_streak(fact, split_groups=True)) == bag(sequences.current_streak(fact))
    assert bag(sequences.postponed_games(fact, split_groups=True)) == bag(sequences.postponed_games(fact))


def test_split_form_with_many_small_chunks(spark):
    # About one row per chunk, so a window reaches back over several chunks.
    fact = read_fact(spark, tables("sf0.001")).where("season = 2024")
    spark.conf.set("spark.sql.shuffle.partitions", str(fact.count()))
    try:
        split = sequences.form_over_time(fact, n=5, split_groups=True)
        assert bag(split) == bag(sequences.form_over_time(fact, n=5))
        for streaks in (sequences.longest_win_streak, sequences.current_streak):
            assert bag(streaks(fact, split_groups=True)) == bag(streaks(fact))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_one_hot_club_season_is_spread_over_tasks(spark):
    # Every row is relabelled to one club and season, so the group is the whole table.
    fact = read_fact(spark, tables("sf0.01")).withColumn("team_code", F.lit("HOT")).withColumn("season", F.lit(2024))
    split = sequences.running_record(fact, split_groups=True)
    assert bag(split) == bag(sequences.running_record(fact))
    assert bag(sequences.form_over_time(fact, split_groups=True)) == bag(sequences.form_over_time(fact))
    assert bag(sequences.current_streak(fact, split_groups=True)) == bag(sequences.current_streak(fact))
    assert bag(sequences.longest_win_streak(fact, split_groups=True)) == bag(sequences.longest_win_streak(fact))
    chunks = (
        fact.repartitionByRange(8, "team_code", "season", *sequences.by_round())
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert chunks > 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_split_the_rows_without_a_club_code(spark, scale):
    from courtside.jobs import analyses

    fact = read_fact(spark, tables(scale))
    for name in ("running_record", "form_over_time", "current_streak", "postponed_games"):
        assert bag(getattr(analyses, name)(spark, tables(scale))) == bag(getattr(sequences, name)(fact)), name
