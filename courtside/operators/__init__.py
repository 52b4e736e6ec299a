"""Reusable DataFrame -> DataFrame steps: reshape, dimensions, checks, latest
report, ranking, team tallies and schedule graphs."""
