"""Ratings, repaired names, brackets and replays, on small made-up seasons and the landing tables."""

import datetime as dt

import numpy as np

from courtside import queries as q
from courtside.operators.team_stats import LATEST_SNAPSHOT_COLUMNS, team_stats_before
from tests.conftest import data_dir

FOLDER = "sf0.001"
DAY = dt.date(2020, 1, 5)


def test_statistics_known_before_a_day(spark):
    rows = q.team_season_rows(spark, data_dir(FOLDER), lineage=True).limit(1)
    team = rows.select("team", "college_season").first()
    at = [dt.datetime(2020, 1, 4, 23, 59), dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 1)]
    copies = rows.drop("file_modified_at").join(spark.createDataFrame([(t,) for t in at], "file_modified_at timestamp"))
    sides = spark.createDataFrame([(*team, DAY), (*team, DAY), (*team, dt.date(2020, 1, 1))], "team string, college_season int, game_date date")
    known = team_stats_before(copies, sides).collect()
    assert [(r.game_date, r.file_modified_at) for r in known] == [(DAY, at[0])]
    assert set(LATEST_SNAPSHOT_COLUMNS) <= set(known[0].asDict())


def test_replay_uses_only_earlier_statistics(spark):
    games = q.pregame_prediction_backtest(spark, data_dir(FOLDER))
    assert games.count() > 0
    assert games.where("greatest(statistics_a_at, statistics_b_at) >= game_date").count() == 0


def test_both_feature_sets_meet_the_same_games(spark):
    r = q.feature_set_comparison(spark, data_dir(FOLDER)).first()
    assert r.test_games > 0
    gap = (r.only_difference_right - r.only_wide_right) / r.test_games
    assert abs(r.difference_accuracy - r.wide_accuracy - gap) < 1e-9
