"""courtside: team-game analytics for head-to-head sports results on Spark.

Landed game reports (one row per game, as a league feed returns them) are
reshaped into a star schema with one fact row per team per game, checked,
published, and analysed: win rates, scoring, venue splits, standings, form,
streaks, close games, ratings and dashboard datasets.

Layout:

- ``functions``  column expressions: exact rounding, scores, date parsing
- ``sources``    readers and writers of reports, star tables and exports
- ``operators``  reusable DataFrame -> DataFrame steps (reshape, dimensions,
                 checks, latest report, ranking, team-season tallies, graphs)
- ``plans``      the analyses, one function per question, fact -> result
- ``streaming``  Structured Streaming jobs over landed reports
- ``jobs``       entry points ``(spark, tables_dir) -> DataFrame`` that read
                 the tables of a folder and run one question end to end
"""

__version__ = "0.1.0"
