"""Column expressions shared by the operators and analyses."""

from courtside.functions.rounding import (
    floor_div,
    floor_of_sum,
    fraction,
    pct,
    pct1,
    round_ratio,
    rounded_mean,
)
from courtside.functions.values import (
    clean_score,
    hours_between,
    kickoff_local,
    kickoff_utc,
    score_int,
    score_present,
    season_label,
)

__all__ = [
    "clean_score",
    "floor_div",
    "floor_of_sum",
    "fraction",
    "hours_between",
    "kickoff_local",
    "kickoff_utc",
    "pct",
    "pct1",
    "round_ratio",
    "rounded_mean",
    "score_int",
    "score_present",
    "season_label",
]
