"""Predictive views: home-win probability before tip-off, next-season win rate,
and clubs whose record is likely to fall back.

Features are built with Spark aggregates and windows over club histories;
models are fitted with Spark MLlib, so training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import pct, pct1
from courtside.operators.tally import TEAM_SEASON, tally
from courtside.sources.storage import cut_lineage

# Pseudo-games added to every prior record (half won), so clubs with little
# history start near an even rate instead of at 0 or 1.
PRIOR_GAMES = 4.0


def club_history(fact: DataFrame) -> DataFrame:
    """Per club and kick-off time: totals over all of its rows strictly earlier.

    Rows are first totalled per (club, kick-off); a running sum over those
    totals, excluding the current one, gives what was known before that
    time. Partitions are single clubs.
    """
    dated = fact.where(F.col("team_code").isNotNull() & F.col("game_date").isNotNull())
    home = F.col("venue") == "home"
    per_time = dated.groupBy("team_code", "game_date").agg(
        F.count(F.lit(1)).alias("g"),
        F.sum("win").alias("w"),
        F.coalesce(F.sum("margin"), F.lit(0)).alias("m"),
        F.count("margin").alias("mg"),
        F.count_if(home).alias("hg"),
        F.count_if(home & (F.col("win") == 1)).alias("hw"),
        F.count_if(~home).alias("ag"),
        F.count_if(~home & (F.col("win") == 1)).alias("aw"),
    )
    before = Window.partitionBy("team_code").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    cols = {c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double") for c in ["g", "w", "m", "mg", "hg", "hw", "ag", "aw"]}
    return per_time.select("team_code", "game_date", *[v.alias(f"prior_{k}") for k, v in cols.items()])


def _smoothed(wins: str, games: str):
    return (F.col(wins) + PRIOR_GAMES / 2) / (F.col(games) + PRIOR_GAMES)


def _logit(p):
    return F.log(p / (1 - p))


def home_games(fact: DataFrame) -> DataFrame:
    """Distinct home rows with a known opponent score: one labelled game each."""
    return (
        fact.where((F.col("venue") == "home") & F.col("opp_pts").isNotNull())
        .select("season", "gamecode", "game_date", "team_code", "opp_code", "win")
        .distinct()
    )


def home_win_features(fact: DataFrame) -> DataFrame:
    """Each labelled home game with what was known about both clubs before it."""
    hist = club_history(fact)
    games = home_games(fact)
    h = hist.select(
        F.col("team_code").alias("team_code"),
        F.col("game_date").alias("game_date"),
        *[F.col(c).alias(f"h_{c}") for c in hist.columns if c.startswith("prior_")],
    )
    a = hist.select(
        F.col("team_code").alias("opp_code"),
        F.col("game_date").alias("game_date"),
        *[F.col(c).alias(f"a_{c}") for c in hist.columns if c.startswith("prior_")],
    )
    joined = games.join(h, ["team_code", "game_date"], "left").join(a, ["opp_code", "game_date"], "left")
    joined = joined.fillna(0.0, subset=[c for c in joined.columns if c.startswith(("h_prior_", "a_prior_"))])
    h_rate = _smoothed("h_prior_w", "h_prior_g")
    a_rate = _smoothed("a_prior_w", "a_prior_g")
    h_home = _smoothed("h_prior_hw", "h_prior_hg")
    a_away = _smoothed("a_prior_aw", "a_prior_ag")
    h_margin = F.col("h_prior_m") / (F.col("h_prior_mg") + PRIOR_GAMES)
    a_margin = F.col("a_prior_m") / (F.col("a_prior_mg") + PRIOR_GAMES)
    return joined.select(
        "season",
        "gamecode",
        "team_code",
        F.col("win").cast("double").alias("label"),
        (_logit(h_rate) - _logit(a_rate)).alias("rate_gap"),
        (_logit(h_home) - _logit(a_away)).alias("venue_gap"),
        (h_margin - a_margin).alias("margin_gap"),
    )


HOME_WIN_FEATURES = ["rate_gap", "venue_gap", "margin_gap"]

# Solver iterations for the home-win fit; three features converge quickly.
MAX_ITER = 50


def home_win_model(fact: DataFrame, train_seasons=(2020, 2021, 2022, 2023), score_season: int = 2024) -> DataFrame:
    """Chance that the home club wins, learned on earlier seasons and scored
    on ``score_season``, from the two clubs' records before tip-off.

    Logistic regression on the gap in prior win rate (all games and by
    venue, smoothed) and in prior mean margin. One row per game of the scored
    season: season, gamecode, home team_code, p_home_win.
    """
    # One row per game: checkpointed once, read by both the fit and the scoring.
    feats = cut_lineage(home_win_features(fact))
    assembler = VectorAssembler(inputCols=HOME_WIN_FEATURES, outputCol="features")
    train = assembler.transform(feats.where(F.col("season").isin(list(train_seasons))))
    model = LogisticRegression(maxIter=MAX_ITER, regParam=0.001).fit(train)
    scored = model.transform(assembler.transform(feats.where(F.col("season") == score_season)))
    p = vector_to_array("probability")[1]
    per_game = scored.groupBy("season", "gamecode").agg(
        F.min("team_code").alias("team_code"), F.avg(p).alias("p_home_win")
    )
    return per_game.select("season", "gamecode", "team_code", "p_home_win")


def season_features(fact: DataFrame) -> DataFrame:
    """Per club-season: rate, mean margin, Pythagorean expectation and close-game rate."""
    ts = tally(fact, TEAM_SEASON)
    pf, pa = F.col("scored_pts_sum").cast("double"), F.col("opp_pts_sum").cast("double")
    expected = F.when(pf + pa == 0, F.lit(0.5)).when(pf == 0, F.lit(0.0)).otherwise(
        1.0 / (1.0 + F.pow(pa / pf, F.lit(14.0)))
    )
    return ts.select(
        "team_code",
        "team_name",
        "season",
        "games",
        "wins",
        (F.col("wins") / F.col("games")).alias("rate"),
        F.coalesce(F.col("margin_sum") / F.when(F.col("margin_games") > 0, F.col("margin_games")), F.lit(0.0)).alias(
            "avg_margin"
        ),
        expected.alias("expected_rate"),
        ((F.col("close_wins") + 1.0) / (F.col("close_games") + 2.0)).alias("close_rate"),
        F.col("close_games"),
        F.col("close_wins"),
    )


NEXT_SEASON_FEATURES = ["rate", "avg_margin", "expected_rate", "close_rate"]


def next_season_win_model(fact: DataFrame, last_label_season: int = 2023, predict_season: int = 2024) -> DataFrame:
    """Next-season win rate from the current season's record and point margin.

    Trained on clubs present in seasons s and s + 1 with s + 1 up to
    ``last_label_season``; predicts ``predict_season`` for clubs present in it
    and in the season before. A linear model on rate, mean margin,
    Pythagorean expectation and close-game rate captures regression to the
    mean. Predictions are clipped to [0, 1].
    """
    feats = season_features(fact).where(F.col("team_code").isNotNull())
    nxt = feats.select("team_code", (F.col("season") - 1).alias("season"), F.col("rate").alias("label"))
    pairs = feats.join(nxt, ["team_code", "season"], "inner")
    assembler = VectorAssembler(inputCols=NEXT_SEASON_FEATURES, outputCol="features")
    train = assembler.transform(pairs.where(F.col("season") + 1 <= last_label_season))
    model = LinearRegression(regParam=0.0).fit(train)
    present = feats.where(F.col("season") == predict_season).select("team_code")
    base = feats.where(F.col("season") == predict_season - 1).join(present, "team_code", "inner")
    scored = model.transform(assembler.transform(base))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.select("team_code", F.lit(predict_season).alias("season"), clipped.alias("predicted_rate"))


def regression_risk_flags(fact: DataFrame, luck_threshold: float = 0.05) -> DataFrame:
    """Club-seasons whose record overstates their strength.

    Flagged when the club won more than half its games, its win rate beats
    its Pythagorean expectation by more than ``luck_threshold``, and its
    points say less than its record (mean margin at most 1, or a close-game
    win rate above 60 %). Shows the next season's win % and the change where
    the data has it, to see whether the fall came.
    """
    feats = season_features(fact)
    luck = F.col("rate") - F.col("expected_rate")
    close_pct = pct("close_wins", "close_games")
    flag = (
        (2 * F.col("wins") > F.col("games"))
        & (luck > luck_threshold)
        & ((F.col("avg_margin") <= 1.0) | (close_pct > 60))
    )
    nxt = feats.select(
        "team_code", (F.col("season") - 1).alias("season"), pct1("wins", "games").alias("next_win_pct")
    ).where(F.col("team_code").isNotNull())
    out = feats.select(
        "team_code",
        "team_name",
        "season",
        pct1("wins", "games").alias("win_pct"),
        (100.0 * F.col("expected_rate")).alias("expected_win_pct"),
        luck.alias("luck"),
        F.col("avg_margin"),
        close_pct.alias("close_win_pct"),
        flag.alias("risk_flag"),
    )
    joined = out.join(nxt, ["team_code", "season"], "left")
    return joined.withColumn("next_change", F.col("next_win_pct") - F.col("win_pct")).orderBy(
        F.col("risk_flag").desc(), F.col("luck").desc()
    )
